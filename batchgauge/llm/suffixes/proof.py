"""Verify the candidate duplicate windows from the suffix sort by comparing their bytes.

Adjacent suffixes are compared by hash, which gives no false negatives but may give false positives. Every occurrence of
a repeated window is marked, and all occurrences have the same anchor. Marked windows are therefore shuffled as
fragments (runs of consecutive windows that share an anchor) and counted within the fragments of that anchor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchgauge.functions.sql import named_columns
from batchgauge.llm.suffixes.sample_sort import iter_blocks
from batchgauge.llm.suffixes.scratch import ScratchSpace

# `start` is the fragment's byte offset in its block's symbols; `first` is its first window's index among the sorted windows.
_LOCATION_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("start", "u4"),
        ("first", "u4"),
        ("windows", "u4"),
        ("copies", "u1"),
    ]
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "anchor": "int64",
        "data": "binary",
        "copies": "int64",
        "first": "int64",
        "block": "int64",
    }
)

_MAX_BUFFERED_FRAGMENTS = 2**15
_FRAGMENTS_PER_BATCH = 2**12

# Maximum windows per fragment. Only periodic text has longer runs with the same anchor.
_MAX_WINDOWS = 64


def encode_fragment_locations(
    is_marked: np.ndarray, starts: np.ndarray, anchors: np.ndarray, is_known: np.ndarray
) -> bytes:
    """Encode a block's `fragments` column from each sorted window's mark, start, anchor and known-duplicate flag."""
    indices = np.flatnonzero(is_marked)
    is_head = np.ones(len(indices), bool)
    is_head[1:] = (
        (np.diff(anchors[indices]) != 0)
        | (np.diff(starts[indices]) != 1)
        | np.diff(is_known[indices])
    )
    is_head |= (indices - np.maximum.accumulate(indices * is_head)) % _MAX_WINDOWS == 0
    heads = indices[is_head]
    sizes = np.diff(np.flatnonzero(is_head), append=len(indices))
    return np.rec.fromarrays(
        [anchors[heads], starts[heads], heads, sizes, 1 + is_known[heads]],
        _LOCATION_DTYPE,
    ).tobytes()


def with_false_positives(
    scratch: ScratchSpace, blocks: DataFrame, length: int
) -> DataFrame:
    """Add `false_marks`, the indices of marked windows that occur only once (or null), to blocks with `symbols` and `fragments`.

    A streaming pass verifies nearly all anchors in bounded batches of fragments, with skewed anchors spread over several
    tasks. The remaining anchors fall back to an exact distributed count of their windows. Fragments are deduplicated
    first, so a passage is exploded into windows only once, regardless of how many blocks contain it.
    """
    extract = partial(_extract_fragments, length)
    fragments = blocks.select("block", "symbols", "fragments").mapInArrow(
        extract, from_arrow_schema(_FRAGMENT_SCHEMA)
    )
    partitioned = fragments.select("anchor", "data", "copies").repartitionByRange(
        "anchor", F.xxhash64("data")
    )
    by_anchor = partitioned.sortWithinPartitions("anchor")
    unverified_anchors = scratch.store(
        by_anchor.mapInArrow(partial(_find_unverified_anchors, length), "anchor long")
    )
    if unverified_anchors.isEmpty():
        return blocks.selectExpr("*", "CAST(NULL AS array<long>) AS false_marks")
    false_positives = (
        fragments.join(unverified_anchors, "anchor", "semi")
        .groupBy("data")
        .agg(
            *named_columns(copies="sum(copies)", block="min(block)", first="min(first)")
        )
        .selectExpr("*", f"explode(sequence(0, length(data) - {length})) AS shift")
        .groupBy(*named_columns(bytes=f"substring(data, shift + 1, {length})"))
        .agg(
            *named_columns(
                copies="sum(copies)", block="min(block)", number="min(first + shift)"
            )
        )
        .where("copies = 1")
    )
    return blocks.join(
        false_positives.groupBy("block").agg(
            *named_columns(false_marks="collect_list(number)")
        ),
        "block",
        "left",
    )


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks' fragments, deduplicated within a bounded per-task buffer to reduce shuffle size."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*buffer.values()))), schema=_FRAGMENT_SCHEMA
        )

    buffer = {}
    for block in iter_blocks(batches):
        symbols = block["symbols"]
        block_id = block["block"]
        for anchor, start, first_window, num_windows, copies in np.frombuffer(
            block["fragments"], _LOCATION_DTYPE
        ).tolist():
            data = symbols[start : start + num_windows + length - 1]
            buffer[data] = (
                anchor,
                data,
                2 if data in buffer else copies,
                first_window,
                block_id,
            )
        if len(buffer) >= _MAX_BUFFERED_FRAGMENTS:
            yield build_batch()
            buffer.clear()
    if buffer:
        yield build_batch()


def _find_unverified_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch]
        for batch in batches
    )
    for anchor, fragments in groupby(
        (row for batch in columns for row in zip(*batch)), itemgetter(0)
    ):
        if not all(
            _all_windows_recur(chunk, length)
            for chunk in batched(fragments, _FRAGMENTS_PER_BATCH)
        ):
            yield pa.record_batch({"anchor": [anchor]})


def _all_windows_recur(
    fragments: Iterable[tuple[int, bytes, int]], length: int
) -> bool:
    repeat_flags = {}
    for _, data, copies in fragments:
        repeat_flags[data] = copies > 1 or data in repeat_flags
    for data in (data for data, is_repeated in repeat_flags.items() if not is_repeated):
        # A unique fragment usually ends a passage that continues in another occurrence, so try a substring check first.
        if not any(data in other for other in repeat_flags if other is not data):
            counts = Counter(
                window
                for other in repeat_flags
                for window in _sliding_windows(other, length)
            )
            return all(
                repeat_flags[fragment]
                or min(map(counts.get, _sliding_windows(fragment, length))) > 1
                for fragment in repeat_flags
            )
    return True


def _sliding_windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]
