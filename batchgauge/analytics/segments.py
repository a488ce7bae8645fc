"""Split each batch and channel at its mean shifts using binary segmentation.

A segment is split where `n1 * n2 * (m1 - m2) ** 2` is maximized, provided the two means differ by more than a quarter
of the tolerance. Both parts are then split recursively. A segment that fits in one chunk is finalized in a single task.
Longer segments are split by iterative Spark passes over their chunks until each part fits or cannot be split further.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import WEEK, floor_to
from batchgauge.functions.quality import EPSILON
from batchgauge.functions.sql import (
    ROWS_BEFORE_CURRENT,
    double_literal,
    explode_variants,
    named_columns,
    over,
)
from batchgauge.operators.capability import CHANNEL_KEY, bucket_start
from batchgauge.operators.ordered import Series, running_sum, scan
from batchgauge.operators.series import SAMPLES_PER_CHUNK, build_valid_chunks
from batchgauge.session import materialize, materialize_as_parquet
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

MIN_SEGMENT_SAMPLES = 12

# A segment is identified by its starting sample offset within the batch.
_SEGMENT_KEYS = (*CHANNEL_KEY, "segment")
_PART_COLUMNS = (*_SEGMENT_KEYS, "chunk", "min_shift", "sample_seconds", "readings")


def segment_by_mean_shift(
    channel_segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    samples_per_chunk: int = SAMPLES_PER_CHUNK,
) -> DataFrame:
    """Split each channel at its mean shifts and return one row per final segment, numbered in time order.

    Takes the output of `capability.build_channel_segments`.
    """
    chunks = materialize(
        build_valid_chunks(channel_segments, samples_per_chunk)
        .select(
            "*",
            *named_columns(
                segment="0L", min_shift=f"(usl - lsl) / 4 + {double_literal(EPSILON)}"
            ),
        )
        .select(*_PART_COLUMNS, "is_whole")
    )
    finalized = [_finalize_segments(chunks.where("is_whole"))]
    pending = chunks.where("NOT is_whole").select(*_PART_COLUMNS)
    while not pending.isEmpty():
        with_splits = materialize_as_parquet(
            _with_best_split(pending, samples_per_chunk)
        )
        long_segments = with_splits.where(f"sample_count > {samples_per_chunk}")
        short_segments = with_splits.where(f"sample_count <= {samples_per_chunk}")
        finalized.append(
            materialize(
                _finalize_segments(_gather(short_segments)).unionByName(
                    _summarize(long_segments.where("cut IS NULL"))
                )
            )
        )
        pending = _split_segments(long_segments.where("cut IS NOT NULL"))

    segments = materialize(reduce(DataFrame.unionByName, finalized))
    segment_series = Series(
        CHANNEL_KEY, ["first_second"], floor_to("first_second", WEEK)
    )
    return scan(segments, segment_series, segment_no=running_sum("1")).select(
        *CHANNEL_KEY,
        *named_columns(
            segment_no="CAST(segment_no AS INT)",
            first_dt=bucket_start("first_second", settings),
            last_dt=bucket_start("last_second", settings),
        ),
        "sample_count",
        "mean",
    )


def _finalize_segments(segments: DataFrame) -> DataFrame:
    """Fully split segments that are each held in a single row, returning one row per final segment."""
    split_udf = F.pandas_udf(
        _split_fully, "start array<int>, stop array<int>, mean array<double>"
    )
    segment_structs = """transform(arrays_zip(parts.start, parts.stop, parts.mean), part -> struct(
        sample_seconds[part.start] AS first_second,
        sample_seconds[part.stop - 1] AS last_second,
        CAST(part.stop - part.start AS BIGINT) AS sample_count,
        part.mean AS mean
    ))"""
    return segments.withColumn("parts", split_udf("readings", "min_shift")).selectExpr(
        *CHANNEL_KEY, f"inline({segment_structs})"
    )


def _with_best_split(parts: DataFrame, samples_per_chunk: int) -> DataFrame:
    """Add each part's offset within its segment, and the segment's best split offset as `cut`.

    `cut` is null unless the segment is longer than one chunk and the mean shift at that split exceeds `min_shift`.
    """
    segment_window = over(_SEGMENT_KEYS)
    preceding_window = over(_SEGMENT_KEYS, ["chunk"], ROWS_BEFORE_CURRENT)
    part_stats = materialize(
        parts.select(
            "*",
            *named_columns(
                size="size(readings)", total="aggregate(readings, 0D, (a, b) -> a + b)"
            ),
        )
        .select(
            "*",
            *named_columns(
                sample_count=f"sum(size) {segment_window}",
                mean=f"sum(total) {segment_window} / sum(size) {segment_window}",
            ),
        )
        .select(
            *_SEGMENT_KEYS,
            "chunk",
            "sample_count",
            "mean",
            *named_columns(
                samples_before=f"coalesce(sum(size) {preceding_window}, 0)",
                excess_before=f"coalesce(sum(total - size * mean) {preceding_window}, 0)",
            ),
        )
    )
    parts_with_stats = parts.join(part_stats, [*_SEGMENT_KEYS, "chunk"])

    propose_splits_udf = F.pandas_udf(
        _propose_splits, "cut array<bigint>, gain array<double>, shift array<double>"
    )
    best_splits = (
        parts_with_stats.where(f"sample_count > {samples_per_chunk}")
        .withColumn(
            "best",
            propose_splits_udf(
                "readings", "mean", "sample_count", "samples_before", "excess_before"
            ),
        )
        .selectExpr(
            *_SEGMENT_KEYS,
            "min_shift",
            "inline(arrays_zip(best.cut, best.gain, best.shift))",
        )
        .select("*", *named_columns(top_gain=f"max(gain) {segment_window}"))
        .where(f"gain >= top_gain * {double_literal(1 - EPSILON)}")
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            *named_columns(cut="min_by(CASE WHEN shift > min_shift THEN cut END, cut)")
        )
    )
    return parts.join(
        part_stats.join(best_splits, list(_SEGMENT_KEYS), "left"),
        [*_SEGMENT_KEYS, "chunk"],
    )


def _split_segments(parts: DataFrame) -> DataFrame:
    halves = (
        {"half": "segment", "start": "1", "length": "left_size"},
        {
            "half": "segment + cut",
            "start": "left_size + 1",
            "length": "size(readings) - left_size",
        },
    )
    return (
        parts.select(
            "*",
            *named_columns(
                left_size="CAST(least(greatest(cut - samples_before, 0), size(readings)) AS INT)"
            ),
        )
        .select("*", explode_variants(halves))
        .where("length > 0")
        .select(
            *CHANNEL_KEY,
            "chunk",
            "min_shift",
            *named_columns(
                segment="half",
                sample_seconds="slice(sample_seconds, start, length)",
                readings="slice(readings, start, length)",
            ),
        )
    )


def _gather(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*_SEGMENT_KEYS, "min_shift")
        .agg(
            *named_columns(
                parts="sort_array(collect_list(struct(chunk, sample_seconds, readings)))"
            )
        )
        .select(
            "*",
            *named_columns(
                sample_seconds="flatten(parts.sample_seconds)",
                readings="flatten(parts.readings)",
            ),
        )
    )


def _summarize(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*_SEGMENT_KEYS, "sample_count", "mean")
        .agg(
            *named_columns(
                first_second="min(sample_seconds[0])",
                last_second="max(element_at(sample_seconds, -1))",
            )
        )
        .drop("segment")
    )


def _find_best_splits(
    readings: np.ndarray,
    mean: float,
    sample_count: int,
    samples_before: int = 0,
    excess_before: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, gains and mean shifts of the splits tied for the highest gain in this slice of a segment."""
    split_offsets = samples_before + np.arange(1, len(readings) + 1)
    is_valid = (split_offsets >= MIN_SEGMENT_SAMPLES) & (
        split_offsets <= sample_count - MIN_SEGMENT_SAMPLES
    )
    split_offsets = split_offsets[is_valid]
    cusum = (excess_before + np.cumsum(readings - mean))[is_valid]
    weights = split_offsets * (float(sample_count) - split_offsets)
    shifts = np.abs(cusum) * sample_count / weights
    gains = weights * shifts**2
    is_best = (gains > 0) & (gains >= gains.max(initial=0) * (1 - EPSILON))
    return split_offsets[is_best], gains[is_best], shifts[is_best]


def _propose_splits(
    readings: pd.Series,
    means: pd.Series,
    counts: pd.Series,
    samples_before: pd.Series,
    excess_before: pd.Series,
) -> pd.DataFrame:
    parts = zip(readings, means, counts, samples_before, excess_before, strict=True)
    return pd.DataFrame(
        [_find_best_splits(*part) for part in parts], columns=["cut", "gain", "shift"]
    )


def _split_fully(segments: pd.Series, min_shifts: pd.Series) -> pd.DataFrame:
    results = []
    for readings, min_shift in zip(segments, min_shifts, strict=True):
        pending, finalized = [(0, len(readings))], []
        while pending:
            start, stop = pending.pop()
            mean = readings[start:stop].mean()
            split_offsets, _, shifts = _find_best_splits(
                readings[start:stop], mean, stop - start
            )
            if len(split_offsets) and shifts[0] > min_shift:
                pending += [
                    (start + split_offsets[0], stop),
                    (start, start + split_offsets[0]),
                ]
            else:
                finalized.append((start, stop, mean))
        results.append([list(column) for column in zip(*finalized, strict=True)])
    return pd.DataFrame(results, columns=["start", "stop", "mean"])
