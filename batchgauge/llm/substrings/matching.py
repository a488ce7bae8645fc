"""Match excerpts against the suffix automata of their reference shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchgauge.functions.sql import named_columns
from batchgauge.llm.substrings.automaton import SuffixAutomaton
from batchgauge.llm.substrings.shards import PASSAGE_SCHEMA, slice_passage
from batchgauge.llm.suffixes.scratch import ScratchSpace
from batchgauge.session import broadcast_if_small

MAX_BROADCAST_SHARDS = 64

_MATCH_RESULT_SCHEMA = PASSAGE_SCHEMA.append(pa.field("end", pa.int64()))


def match(
    scratch: ScratchSpace,
    excerpts: DataFrame,
    window_words: int,
    broadcast_words: int,
    task_words: int,
) -> DataFrame:
    """Return spans (`start`, `end`) found in an earlier document, and passages (`text`) not found in their shard.

    The automata of the hottest shards, typically boilerplate and heavily duplicated text, are broadcast up to a total
    of `broadcast_words`, so their excerpts are matched without a shuffle. All other excerpts are shuffled to tasks that
    build the automata locally. Skewed shards are salted across as many tasks as needed, each with its own automaton.
    """
    size_aggs = named_columns(
        held="sum(if(is_reference, size, 0))", asked="sum(if(is_reference, 0, size))"
    )
    shard_stats = scratch.store(excerpts.groupBy("shard").agg(*size_aggs))
    broadcast_shards = _select_broadcast_shards(shard_stats, broadcast_words)
    is_broadcast = F.col("shard").isin(broadcast_shards)
    reference_rows = (
        excerpts.where(is_broadcast & F.col("is_reference")).toArrow().to_pylist()
    )
    automata = excerpts.sparkSession.sparkContext.broadcast(
        {
            shard: _build_automaton(
                row for row in reference_rows if row["shard"] == shard
            )
            for shard in broadcast_shards
        }
    )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                r
                for row in batch.to_pylist()
                for r in _match_passage(row, automata.value[row["shard"]], window_words)
            ]
            yield pa.RecordBatch.from_pylist(results, _MATCH_RESULT_SCHEMA)

    def match_shuffled(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        automaton = _build_automaton(row for row in rows if row["is_reference"])
        results = [
            r
            for row in rows
            if not row["is_reference"]
            for r in _match_passage(row, automaton, window_words)
        ]
        return pa.Table.from_pylist(results, _MATCH_RESULT_SCHEMA)

    skewed_df = broadcast_if_small(
        shard_stats.selectExpr("shard", f"ceil(asked / {task_words}) AS lanes").where(
            "lanes > 1"
        )
    )
    salt = F.expr(
        "explode(if(is_reference, sequence(0, lanes - 1), array(pmod(hash(doc_id, origin, start), lanes))))"
    )
    salted_df = (
        excerpts.where(~is_broadcast)
        .join(skewed_df, "shard", "left")
        .fillna(1, "lanes")
        .withColumn("lane", salt)
    )
    schema = from_arrow_schema(_MATCH_RESULT_SCHEMA)
    map_side_df = excerpts.where(is_broadcast & ~F.col("is_reference")).mapInArrow(
        match_broadcast, schema
    )
    results_df = scratch.store(
        map_side_df.union(
            salted_df.groupBy("shard", "lane").applyInArrow(match_shuffled, schema)
        )
    )
    automata.destroy()
    scratch.release(shard_stats)
    return results_df


def _select_broadcast_shards(shard_stats: DataFrame, word_budget: int) -> list[int]:
    selected = []
    for shard, reference_words, _ in shard_stats.orderBy(
        F.expr("held / asked"), "shard"
    ).take(MAX_BROADCAST_SHARDS):
        if reference_words <= word_budget:
            selected.append(shard)
            word_budget -= reference_words
    return selected


def _build_automaton(references: Iterable[dict]) -> SuffixAutomaton:
    return SuffixAutomaton((row["doc_id"], row["text"].split()) for row in references)


def _match_passage(
    passage: dict, automaton: SuffixAutomaton, window_words: int
) -> Iterator[dict]:
    """Yield the duplicate spans of a passage, then its unmatched slices.

    A window whose match in the shard comes from the same document has no earlier occurrence, so it is skipped.
    """
    words = passage["text"].split()
    lengths, source_ids = (
        stats[window_words - 1 :] for stats in automaton.matching_statistics(words)
    )
    for start, end in _covered_word_spans(
        (lengths >= window_words) & (source_ids < passage["doc_id"]), window_words
    ):
        yield passage | {
            "start": passage["start"] + start,
            "end": passage["start"] + end,
            "text": None,
        }
    for start, end in _covered_word_spans(lengths < window_words, window_words):
        yield slice_passage(passage, words, start, end)


def _covered_word_spans(window_mask: np.ndarray, window_words: int) -> list[list[int]]:
    """Return the word span covered by each run of consecutive windows selected by `window_mask`."""
    padded = np.concatenate([[False], window_mask, [False]])
    return (
        np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2) + [0, window_words - 1]
    ).tolist()
