"""Bootstrap confidence intervals for a batch's Cpk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from batchgauge.functions.sql import named_columns
from batchgauge.operators.capability import CHANNEL_KEY, compute_channel_stats
from batchgauge.operators.series import build_valid_chunks
from batchgauge.session import prepare_lookup_table, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

MIN_SAMPLES = 30

# About four days of samples. Chunks are expensive to process and independent, so small ones improve parallelism.
SAMPLES_PER_CHUNK = 2**15

# Maximum number of multinomial counts drawn at once, to bound memory usage per task.
_COUNTS_PER_BATCH = 2**22

# Sums per output Arrow batch. Even a short chunk produces kilobytes of sums, so they are flushed at this limit.
_SUMS_PER_BATCH = 2**18


def compute_cpk_intervals(
    channel_segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    confidence: float = 0.9,
    resamples: int = 500,
    samples_per_chunk: int = SAMPLES_PER_CHUNK,
) -> DataFrame:
    """Compute each channel's Cpk with a bootstrap percentile interval, `cpk_low` to `cpk_high`.

    Takes the output of `capability.build_channel_segments`. Every resample draws exactly `valid_count` samples,
    regardless of how the batch is chunked. Seeds are derived from the batch key, so results are reproducible.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.arrow_udf("array<double>")
    def compute_bounds(chunk_sums: pa.Array, half_tolerances: pa.Array) -> pa.Array:
        totals = (
            sum(sums.values.to_numpy() for sums in row.values).reshape(-1, 3)
            for row in chunk_sums
        )
        batches = zip(
            totals, half_tolerances.to_numpy(zero_copy_only=False), strict=True
        )
        return pa.array(
            [
                _percentile_interval(sums, half_tol, quantiles)
                for sums, half_tol in batches
            ],
            pa.list_(pa.float64()),
        )

    channel_segments = materialize(channel_segments)
    intervals = (
        resample_chunks(channel_segments, resamples, samples_per_chunk)
        .groupBy(*CHANNEL_KEY, "half_tolerance")
        .agg(*named_columns(parts="sort_array(collect_list(sums))"))
        .select(*CHANNEL_KEY, compute_bounds("parts", "half_tolerance").alias("bounds"))
    )
    return (
        compute_channel_stats(channel_segments, settings)
        .filter(f"valid_count >= {MIN_SAMPLES} AND sigma > 0")
        .join(intervals, list(CHANNEL_KEY))
        .selectExpr(
            *CHANNEL_KEY,
            "valid_count",
            "cpk",
            "bounds[0] AS cpk_low",
            "bounds[1] AS cpk_high",
        )
    )


def resample_chunks(
    channel_segments: DataFrame, resamples: int, samples_per_chunk: int
) -> DataFrame:
    """Compute each chunk's partial aggregates as `sums`: a count, sum and sum of squares per resample of its batch.

    A single multinomial allocates a resample's draws across chunks. Each chunk recomputes it from the same seed.
    """

    def resample_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = max(1, _SUMS_PER_BATCH // (3 * resamples))
        for batch_slice in (
            batch.slice(start, step)
            for batch in record_batches
            for start in range(0, len(batch), step)
        ):
            chunks = zip(
                batch_slice["readings"], batch_slice["context"].to_pylist(), strict=True
            )
            sums = [
                _chunk_sums(readings.values.to_numpy(), resamples, **context)
                for readings, context in chunks
            ]
            yield batch_slice.drop_columns(["readings", "context"]).append_column(
                "sums", pa.array(sums)
            )

    chunks = materialize(build_valid_chunks(channel_segments, samples_per_chunk))
    layout_expr = "sort_array(collect_list(struct(chunk, size(readings) AS n)))"
    chunk_layouts = chunks.groupBy(*CHANNEL_KEY).agg(*named_columns(layout=layout_expr))
    seed_expr = f"xxhash64({', '.join(CHANNEL_KEY)}) AS seed"
    context = F.expr(
        f"struct(standard, chunk, layout.chunk AS chunks, layout.n AS sizes, {seed_expr})"
    )
    udf_input = chunks.join(
        prepare_lookup_table(chunk_layouts), list(CHANNEL_KEY)
    ).select(
        *CHANNEL_KEY,
        *named_columns(half_tolerance="(usl - lsl) / 2"),
        "readings",
        context.alias("context"),
    )
    return udf_input.mapInArrow(
        resample_partition,
        udf_input.drop("readings", "context").schema.add(
            "sums", ArrayType(DoubleType())
        ),
    )


def _chunk_sums(
    readings: np.ndarray,
    resamples: int,
    standard: float,
    chunk: int,
    chunks: list[int],
    sizes: list[int],
    seed: int,
) -> np.ndarray:
    total = sum(sizes)
    chunk_index = chunks.index(chunk)
    draw_counts = np.random.default_rng(abs(seed)).multinomial(
        total, np.divide(sizes, total), resamples
    )
    return _resample(
        readings - standard,
        draw_counts[:, chunk_index],
        np.random.default_rng([abs(seed), chunk_index + 1]),
    ).ravel()


def _resample(
    deviations: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return one row per resample with its count, sum and sum of squares.

    Gauge readings have low cardinality, so this draws a count per distinct value instead of individual samples.
    """
    values, counts = np.unique(deviations, return_counts=True)
    powers = np.column_stack([np.ones_like(values), values, values**2])
    groups = np.array_split(sizes, 1 + len(sizes) * len(values) // _COUNTS_PER_BATCH)
    return np.vstack(
        [rng.multinomial(group, counts / len(deviations)) @ powers for group in groups]
    )


def _percentile_interval(
    sums: np.ndarray, half_tolerance: float, quantiles: list[float]
) -> np.ndarray | None:
    count, total, sum_squares = sums.T
    mean = total / count
    mean_square = sum_squares / count
    variance = mean_square - mean**2
    has_variance = variance > 1e-14 * mean_square
    if not has_variance.any():
        return None
    return np.quantile(
        (half_tolerance - np.abs(mean[has_variance]))
        / (3 * np.sqrt(variance[has_variance])),
        quantiles,
    )
