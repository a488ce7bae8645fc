"""Split a corpus into reference shards and route each passage to the single shard it must be matched against.

Matching every passage against every shard would be quadratic. Instead, each window of words is keyed by the minimum
hash of its anchors (shorter word n-grams), so equal windows have equal keys. The first passage with a key, in id order,
adds its windows with that key to its shard, and all later ones are routed there. Most windows have a key that occurs
in only one passage and are skipped. Keys are used only for routing: word equality is never decided by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from batchgauge.llm.suffixes.scratch import ScratchSpace
from batchgauge.llm.udfs import from_byte_buffers, to_byte_buffers

# A slice of a document beginning at word offset `start`. `origin` distinguishes the texts of rows that share an id.
PASSAGE_SCHEMA = pa.schema(
    {"doc_id": "int64", "origin": "binary", "start": "int64", "text": "binary"}
)

KEYS_PER_TASK = 2**19

# For all size limits, a very long word counts as one word per this many bytes.
WORD_BYTES = 16

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "passages": pa.list_(pa.struct(PASSAGE_SCHEMA)),
        "keys": pa.binary(),
    }
)
_EXCERPT_SCHEMA = pa.schema(
    [("shard", "int64"), ("is_reference", "bool"), ("size", "int64"), *PASSAGE_SCHEMA]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Keying:
    """Computes routing keys for windows. Short anchors let adjacent windows share a key, so fewer keys are shuffled."""

    window_words: int
    anchor_words: int
    seed: int

    def stretches(self, passages: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """Return the key, passage index, start window and exclusive end window of each run of windows with equal keys."""
        words = chain.from_iterable(passages)
        keys = self._window_keys(
            np.fromiter(map(xxh3_64_intdigest, words, repeat(self.seed)), np.uint64)
        )
        window_counts = (
            np.array([len(passage) for passage in passages]) - self.window_words + 1
        )
        passage_ids = np.repeat(np.arange(len(passages)), window_counts)
        keys = keys[np.arange(len(passage_ids)) + passage_ids * (self.window_words - 1)]
        run_starts = np.flatnonzero(
            np.append(
                True, (keys[1:] != keys[:-1]) | (passage_ids[1:] != passage_ids[:-1])
            )
        )
        offsets = (np.cumsum(window_counts) - window_counts)[passage_ids[run_starts]]
        return (
            keys[run_starts],
            passage_ids[run_starts],
            run_starts - offsets,
            np.append(run_starts[1:], len(keys)) - offsets,
        )

    def _window_keys(self, word_hashes: np.ndarray) -> np.ndarray:
        anchors = np.zeros(len(word_hashes) - self.anchor_words + 1, np.uint64)
        for offset in range(self.anchor_words):
            anchors ^= word_hashes[offset : offset + len(anchors)]
            anchors *= _HASH_MULTIPLIER
            anchors ^= anchors >> 32
        for _ in range(self.window_words - self.anchor_words):
            anchors = np.minimum(anchors[:-1], anchors[1:])
        # Minimum hashes are skewed towards low values, so rehash to spread them over the full range.
        return anchors * _HASH_MULTIPLIER


def route(
    scratch: ScratchSpace, passages: DataFrame, keying: Keying, shard_words: int
) -> DataFrame:
    """Return excerpts of the passages, each with its target `shard` and its `size`.

    Excerpts with `is_reference` set make up the shard, and the rest are to be matched against it. Every window in an
    excerpt is routed to that shard, and a shard contains a window only as part of the first passage with its key.
    """
    sort_cols = ["doc_id", "origin", "start"]
    sorted_df = passages.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    blocks = scratch.store(
        sorted_df.mapInArrow(
            partial(_build_blocks, keying, shard_words),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )
    (key_count,) = blocks.selectExpr("coalesce(sum(length(keys)), 0) DIV 8").first()

    def build_excerpts(block: pa.Table, lookup: pa.Table) -> pa.Table:
        key_block_pairs = (
            to_byte_buffers(lookup["pairs"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(-1, 2)
        )
        return pa.Table.from_pylist(
            list(_extract_excerpts(block.to_pylist()[0], key_block_pairs, keying)),
            _EXCERPT_SCHEMA,
        )

    bucket_keys = partial(_partition_keys, max(1, ceil(key_count / KEYS_PER_TASK)))
    keys_df = blocks.select("block", "keys").mapInArrow(
        bucket_keys, "bucket long, asker long, keys binary"
    )
    lookup_df = scratch.store(
        keys_df.groupBy("bucket").applyInArrow(
            _find_first_blocks, "asker long, pairs binary"
        )
    )
    cogrouped = blocks.drop("keys").groupBy("block").cogroup(lookup_df.groupBy("asker"))
    excerpts = scratch.store(
        cogrouped.applyInArrow(build_excerpts, from_arrow_schema(_EXCERPT_SCHEMA))
    )
    scratch.release(blocks, lookup_df)
    return excerpts


def slice_passage(passage: dict, words: list[bytes], start: int, end: int) -> dict:
    """Return `words[start:end]` as a new passage, including its `size`."""
    text = b" ".join(words[start:end])
    return passage | {
        "start": passage["start"] + start,
        "text": text,
        "size": _passage_size(end - start, text),
    }


def _passage_size(word_count: int, text: bytes) -> int:
    return max(word_count, len(text) // WORD_BYTES)


def _split_passages(
    batches: Iterator[pa.RecordBatch], window_words: int, most: int
) -> Iterator[tuple[dict, list[bytes]]]:
    """Yield each passage that contains at least one window, along with its words.

    Long passages are split into chunks of up to `most` windows, so that each window is in exactly one chunk.
    """
    for batch in batches:
        for passage in chain.from_iterable(
            batch[offset : offset + 64].to_pylist()
            for offset in range(0, len(batch), 64)
        ):
            words = passage["text"].split()
            for start in range(0, len(words) - window_words + 1, most):
                chunk = words[start : start + most + window_words - 1]
                yield (
                    passage
                    if len(chunk) == len(words)
                    else slice_passage(passage, words, start, start + len(chunk))
                ), chunk


def _build_blocks(
    keying: Keying, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive passages into blocks of about `most` words, each with its distinct keys.

    Block ids increase with document ids.
    """

    def build_block() -> pa.RecordBatch:
        keys = np.sort(keying.stretches(words)[0])
        distinct = keys[np.append(True, keys[1:] != keys[:-1])]
        return pa.RecordBatch.from_pylist(
            [{"block": block_id, "passages": passages, "keys": distinct.tobytes()}],
            _BLOCK_SCHEMA,
        )

    block_id, passages, words, block_size = (
        TaskContext.get().partitionId() << 32,
        [],
        [],
        0,
    )
    for chunk, chunk_words in _split_passages(batches, keying.window_words, most):
        chunk_size = _passage_size(len(chunk_words), chunk["text"])
        if passages and block_size + chunk_size > most:
            yield build_block()
            block_id, passages, words, block_size = block_id + 1, [], [], 0
        passages.append(chunk)
        words.append(chunk_words)
        block_size += chunk_size
    if passages:
        yield build_block()


def _partition_keys(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's keys into equal-width buckets.

    A key is shuffled once per block, regardless of how many documents contain it.
    """
    bounds = np.arange(buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)
    for batch in batches:
        for block_id, packed_keys in zip(batch["block"].to_pylist(), batch["keys"]):
            keys = np.frombuffer(packed_keys.as_py(), np.uint64)
            offsets = np.append(np.searchsorted(keys, bounds), len(keys))
            columns = {
                "bucket": np.arange(buckets),
                "asker": np.full(buckets, block_id),
                "keys": from_byte_buffers(keys, offsets),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _find_first_blocks(questions: pa.Table) -> pa.Table:
    """For each block that shares keys with other blocks, return (shared key, first block containing it) pairs."""
    data, offsets = to_byte_buffers(questions["keys"].combine_chunks())
    keys, offsets = data.view(np.uint64), offsets // 8
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    counts = np.diff(run_starts, append=len(keys))
    block_ids = np.repeat(questions["asker"].to_numpy(), np.diff(offsets))
    first_blocks = np.empty(len(keys), np.int64)
    first_blocks[order] = np.repeat(
        np.where(counts > 1, np.minimum.reduceat(block_ids[order], run_starts), -1),
        counts,
    )

    shared = np.flatnonzero(first_blocks >= 0)
    pairs = np.column_stack([keys[shared], first_blocks[shared].view(np.uint64)])
    pair_offsets = np.searchsorted(shared, offsets)
    lookup = pa.table(
        {
            "asker": questions["asker"],
            "pairs": from_byte_buffers(pairs.ravel(), 2 * pair_offsets),
        }
    )
    return lookup.filter(np.diff(pair_offsets) > 0)


def _extract_excerpts(
    block: dict, key_block_pairs: np.ndarray, keying: Keying
) -> Iterator[dict]:
    """Yield an excerpt for each run of routed windows with the same passage, shard and `is_reference` flag."""
    passages = block["passages"]
    words = [passage["text"].split() for passage in block["passages"]]
    keys, passage_ids, starts, ends = keying.stretches(words)
    distinct_keys, first_indices, key_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    shards = np.full(len(distinct_keys), block["block"])
    is_shared = np.zeros(len(distinct_keys), bool)
    cross_block_key_ids = np.searchsorted(distinct_keys, key_block_pairs[:, 0])
    shards[cross_block_key_ids], is_shared[cross_block_key_ids] = (
        key_block_pairs[:, 1],
        True,
    )
    is_first = (shards[key_ids] == block["block"]) & (
        passage_ids == passage_ids[first_indices][key_ids]
    )
    is_shared[key_ids[~is_first]] = True

    group_keys = np.stack([passage_ids, shards[key_ids], is_first, is_shared[key_ids]])
    run_starts = np.flatnonzero(np.append(True, np.diff(group_keys).any(axis=0)))
    runs = np.vstack(
        [
            group_keys[:3, run_starts],
            starts[run_starts],
            ends[np.append(run_starts[1:], len(keys)) - 1],
        ]
    )
    for passage_id, shard, is_reference, start, end in runs.T[
        is_shared[key_ids[run_starts]]
    ].tolist():
        excerpt = slice_passage(
            passages[passage_id],
            words[passage_id],
            start,
            end + keying.window_words - 1,
        )
        yield excerpt | {"shard": shard, "is_reference": bool(is_reference)}
