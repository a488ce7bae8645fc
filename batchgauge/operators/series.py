"""Valid samples per batch and channel from `capability.build_channel_segments`, as rows, segments or chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.sql import named_columns
from batchgauge.operators.capability import CHANNEL_KEY, IS_VALID, TARGET_COLUMNS
from batchgauge.session import get_capped_partition_count

# About a month of ten-second samples, or four megabytes.
SAMPLES_PER_CHUNK = 2**18


def explode_valid_samples(segments: DataFrame) -> DataFrame:
    """Return one row per valid sample, with its `sample_no`, `second`, `value` and batch limits."""
    return (
        segments.selectExpr(
            "*",
            "posexplode(arrays_zip(sample_seconds, readings)) AS (position, sample)",
        )
        .select(
            *CHANNEL_KEY,
            "spec",
            "block",
            *TARGET_COLUMNS,
            *named_columns(
                sample_no="samples_before + position",
                second="sample.sample_seconds",
                value="sample.readings",
            ),
        )
        .filter(IS_VALID)
    )


def filter_valid_readings(segments: DataFrame) -> DataFrame:
    """Filter each segment's `sample_seconds` and `readings` arrays to the samples within the validity limits."""
    valid_expr = "filter(arrays_zip(sample_seconds, readings), s -> s.readings >= lsl_valid AND s.readings <= usl_valid)"
    return segments.select("*", *named_columns(valid=valid_expr)).select(
        *CHANNEL_KEY,
        "block",
        "samples_before",
        "batch_samples",
        *TARGET_COLUMNS,
        "valid.sample_seconds",
        "valid.readings",
    )


def build_valid_chunks(
    segments: DataFrame, samples_per_chunk: int = SAMPLES_PER_CHUNK
) -> DataFrame:
    """Concatenate the valid samples of consecutive segments into chunks of up to about `samples_per_chunk`.

    Chunks are numbered by `chunk`. `is_whole` flags a chunk known to contain its entire batch, which is the case for
    all but the longest batches.
    """
    # Chunks are small but expensive to process, so set the partition count to stop Spark from coalescing by size.
    num_partitions = get_capped_partition_count(segments.sparkSession, per_core=4)
    return (
        filter_valid_readings(segments)
        .select("*", *named_columns(chunk=f"samples_before DIV {samples_per_chunk}"))
        .repartition(num_partitions, *CHANNEL_KEY, "chunk")
        .groupBy(*CHANNEL_KEY, "chunk")
        .agg(
            *named_columns(
                **{name: f"any_value({name})" for name in TARGET_COLUMNS},
                is_whole=f"any_value(batch_samples) <= {samples_per_chunk}",
                parts="sort_array(collect_list(struct(block, sample_seconds, readings)))",
            )
        )
        .select(
            *CHANNEL_KEY,
            "chunk",
            "is_whole",
            *TARGET_COLUMNS,
            *named_columns(
                sample_seconds="flatten(parts.sample_seconds)",
                readings="flatten(parts.readings)",
            ),
        )
        .filter("size(readings) > 0")
    )
