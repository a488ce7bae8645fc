"""Exact substring deduplication: find and remove every passage that occurs more than once in a corpus.

Texts are compared as UTF-8 bytes. A byte is repeated if it lies in a substring of `min_bytes` that also occurs elsewhere,
in the same text or another. Overlapping occurrences count, and no substring spans two texts. All occurrences are removed.

Null and empty texts, and those shorter than `min_bytes`, are left unchanged. Identical texts, including duplicate rows,
count as repeated in full. Only the `text` column is compared, and an empty input gives an empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.joins import skew_join
from batchgauge.llm.suffixes import blocks as layout
from batchgauge.llm.suffixes.difference_cover import (
    BLOCK_SCHEMA,
    block_columns,
    find_equal_neighbours,
)
from batchgauge.llm.suffixes.proof import (
    encode_fragment_locations,
    with_false_positives,
)
from batchgauge.llm.suffixes.sample_sort import Block, SampleSort, iter_blocks
from batchgauge.llm.suffixes.scratch import ScratchSpace

# The sorts run dozens of stages with little work per byte. With small tasks, Python startup would cost as much as the work.
_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_CANDIDATE_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, size long, {layout.PIECES_FIELD}, suspects binary, known binary, anchors binary, shares binary"
_MARKED_BLOCK_SCHEMA = f"block long, symbols binary, {layout.PIECES_FIELD}, suspects binary, known binary, marks binary, fragments binary"
_SPAN_SCHEMA = "digest binary, copies long, start long, end long"


@dataclass(frozen=True)
class SuffixSettings:
    """Match threshold and partitioning settings. Only `min_bytes` affects the result.

    Attributes:
        min_bytes: Minimum length of a repeated substring, in bytes.
        block_bytes: Bytes of text that a task holds in memory at a time.
        range_size: Number of suffixes that a task sorts at a time.
        wave_share: Disk budget for shuffle files at any one time, as a multiple of the distinct texts' total size.
        least_wave_bytes: Minimum disk budget for shuffle files, regardless of corpus size.
    """

    min_bytes: int = 200
    block_bytes: int = 2**21
    range_size: int = 2**19
    wave_share: float = 1.35
    least_wave_bytes: int = 2**29


def find_repeated_spans(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Add `spans`, the maximal repeated spans as byte offsets (`start`, `end`), and `kept`, the bytes outside them.

    Existing columns with these names are replaced.
    """
    remaining_bytes = F.coalesce(_concat_outside_spans(b"".join, "binary"), F.lit(b""))
    row = (
        F.col("row")
        .withField("spans", F.coalesce("spans", F.array()))
        .withField("kept", remaining_bytes)
    )
    return _attach_spans(documents, settings).select(row.alias("row")).select("row.*")


def remove_repeats(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove repeated spans from `text`, including characters split by a span boundary. Drop fully repeated rows."""
    text = _concat_outside_spans(
        lambda parts: "".join(part.decode(errors="ignore") for part in parts), "string"
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    retained_rows = _attach_spans(documents, settings).filter(
        F.isnull("spans") | (removed_bytes < F.octet_length("row.text"))
    )
    return retained_rows.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _attach_spans(documents: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Join each input `row` to its `spans` (null if none). Short and heavily duplicated texts are not shuffled."""
    digest = F.when(
        F.octet_length("text") >= settings.min_bytes, F.unhex(F.sha2("text", 256))
    )
    rows = documents.select(F.struct("*").alias("row"), digest.alias("digest"))
    return skew_join(
        rows, _find_spans_by_digest(documents, settings), "digest", "copies"
    )


def _find_spans_by_digest(documents: DataFrame, settings: SuffixSettings) -> DataFrame:
    length = settings.min_bytes
    if length < 1:
        raise ValueError("A repeat must be at least one byte long")
    texts = documents.select(F.col("text").cast("binary").alias("data")).filter(
        F.length("data") >= length
    )
    distinct_texts = texts.groupBy("data").agg(F.count("*").alias("copies"))

    with ScratchSpace(documents.sparkSession, _TASK_SIZE_CONF) as scratch:
        blocks = scratch.store(
            layout.build_text_blocks(distinct_texts, length, settings.block_bytes)
        )
        window_count, anchor_count = _compute_totals(
            blocks, "aggregate(pieces.windows, 0L, (a, b) -> a + b)", "length(shares)"
        )
        wave_bytes = max(
            settings.least_wave_bytes, int(settings.wave_share * window_count)
        )
        sorter = SampleSort(scratch, settings.range_size, wave_bytes)

        shared_anchors = sorter.ask(
            blocks.select("block", "anchors"), layout.SharedAnchors(), anchor_count
        )
        candidates = sorter.deliver(
            shared_anchors,
            blocks,
            partial(_filter_candidate_windows, length),
            _CANDIDATE_BLOCK_SCHEMA,
        )
        scratch.release(blocks)

        (total_size,) = _compute_totals(candidates, "size")
        matches = find_equal_neighbours(
            sorter, candidates.select("block", "symbols", "wanted"), total_size, length
        )
        marked = sorter.deliver(
            matches, candidates, _mark_duplicate_windows, _MARKED_BLOCK_SCHEMA
        )
        scratch.release(candidates)

        verified = with_false_positives(scratch, marked, length).drop(
            "symbols", "fragments"
        )
        return scratch.keep(
            _merge_overlapping_spans(
                verified.mapInArrow(partial(_expand_to_spans, length), _SPAN_SCHEMA)
            )
        )


def _filter_candidate_windows(
    length: int, block: Block, routes: np.ndarray, shared: np.ndarray
) -> dict:
    """Reduce a block to the bytes of its candidate windows (`suspects`), those with a shared anchor.

    Identical fragments within the block are deduplicated, and their windows are flagged as `known` duplicates.
    """
    start_mask = layout.window_start_mask(block["pieces"], length)
    run_lengths = np.frombuffer(block["shares"], np.uint8)
    needs_sort, is_repeated = layout.deduplicate_fragments(
        block["data"], start_mask, run_lengths, shared | (routes & 1 == 1), length
    )
    is_candidate = np.zeros_like(start_mask)
    is_known = layout.copied_window_mask(block["pieces"], length)
    is_candidate[start_mask] = np.repeat(needs_sort, run_lengths)
    is_known[start_mask] |= np.repeat(is_repeated, run_lengths)
    is_covered = layout.covered_byte_mask(is_candidate, length)
    columns = block_columns(
        block["block"],
        np.frombuffer(block["data"], np.uint8)[is_covered],
        is_candidate[is_covered],
        length,
    )
    return columns | {
        "size": [len(columns["symbols"][0])],
        "pieces": [block["pieces"]],
        "suspects": [np.packbits(is_candidate).tobytes()],
        "known": [np.packbits(is_known).tobytes()],
        "anchors": [np.frombuffer(block["anchors"], np.int64)[needs_sort].tobytes()],
        "shares": [run_lengths[needs_sort].tobytes()],
    }


def _mark_duplicate_windows(
    block: Block, routes: np.ndarray, equal: np.ndarray
) -> dict:
    """Add `marks` for the candidate windows that match a neighbour in suffix order, along with their `fragments`."""
    marks = equal | (routes & 1 == 1)
    starts = np.flatnonzero(_unpack_bits(block["wanted"]))
    anchors = np.repeat(
        np.frombuffer(block["anchors"], np.int64),
        np.frombuffer(block["shares"], np.uint8),
    )
    fragments = encode_fragment_locations(
        marks,
        starts,
        anchors,
        _unpack_bits(block["known"])[_unpack_bits(block["suspects"])],
    )
    passthrough_columns = {
        name: [block[name]]
        for name in ("block", "symbols", "pieces", "suspects", "known")
    }
    return passthrough_columns | {
        "marks": [np.packbits(marks).tobytes()],
        "fragments": [fragments],
    }


def _expand_to_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text spans covered by known or verified duplicate windows."""
    for block in iter_blocks(batches):
        is_repeated = _unpack_bits(block["known"])
        is_candidate = _unpack_bits(block["suspects"])
        marks = _unpack_bits(block["marks"], np.count_nonzero(is_candidate))
        marks[block["false_marks"] or []] = False
        is_repeated[is_candidate] |= marks
        if is_repeated.any():
            yield pa.record_batch(
                layout.text_spans(block["pieces"], is_repeated, length)
            )
    # Release memory left over from the sorts, since Spark reuses this worker for downstream stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _unpack_bits(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _compute_totals(df: DataFrame, *exprs: str) -> tuple[int, ...]:
    return df.selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in exprs)).first()


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. Spans are never nested, so sorting by start also sorts by end."""
    window_spec = "OVER (PARTITION BY digest ORDER BY start)"
    boundaries = spans.selectExpr(
        "digest",
        "copies",
        f"if(lag(end) {window_spec} >= start, NULL, start) AS start",
        f"if(lead(start) {window_spec} <= end, NULL, end) AS end",
    )
    agg_exprs = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    merged = boundaries.groupBy("digest", "copies").agg(*agg_exprs)
    return merged.select(
        "digest", "copies", F.arrays_zip("start", "end").alias("spans")
    )


def _concat_outside_spans(
    concat_fn: Callable[[list[bytes]], object], return_type: str
) -> Column:
    """Concatenate the parts of a row's text outside its spans. Texts without spans stay in the JVM."""

    def remove_spans(text: bytes, spans: list[dict]) -> object:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return concat_fn(
            [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )

    @F.arrow_udf(return_type)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [
                remove_spans(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            return_type,
        )

    text = F.col("row.text")
    return F.coalesce(
        remove_spans_udf(F.when(F.isnotnull("spans"), text.cast("binary")), "spans"),
        text.cast(return_type),
    )
