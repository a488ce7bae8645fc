"""Hilbert curve sharding over several metadata columns, enabling data skipping for filters on any of them.

Uses only native DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.ordering import (
    bucket_index,
    with_running_totals,
    collect_sorted_literal,
)
from batchgauge.operators.ordered import number_rows
from batchgauge.session import materialize

MAX_BITS = 16


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Sort rows by Hilbert index and split them into contiguous shards whose row counts differ by at most one.

    Adds `curve_index`, `shard` and `slot` (the sequential position within the shard), replacing input columns of the
    same names. Nulls are treated as the dimension's minimum. Duplicate rows each get a slot, and rows in the same
    grid cell may be split across shards. Empty input produces empty output.

    Args:
        dimensions: Orderable columns. Each is quantised by rank, so skewed columns still use the full axis range.
        ties: Tie-breaker columns within a cell. The result is deterministic if they distinguish all distinct rows.
        bits: Bits per dimension, giving `2 ** bits` quantisation levels.
    """
    if (
        num_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"Need a shard, a dimension, 1 to {MAX_BITS} bits, and at most 63 bits over all dimensions"
        )
    axes = {f"x{axis}": F.col(name) for axis, name in enumerate(dimensions)}
    axis_columns = [column.alias(axis) for axis, column in axes.items()]
    tie_breaker = F.struct(*ties, F.monotonically_increasing_id()).alias("tie")
    materialized_df = materialize(
        df.select(F.struct("*").alias("row"), tie_breaker, *axis_columns)
    )
    quantised_df = materialized_df.withColumns(
        {
            axis: _quantile_level(df.select(*axis_columns), axis, 2**bits)
            for axis in axes
        }
    )
    ranked_df = number_rows(
        with_hilbert_index(quantised_df, list(axes), bits),
        ["curve_index", "tie"],
        "number",
    )

    row_count = max(1, materialized_df.count())
    shard_sql = f"((number - 1) * {num_shards} div {row_count})"
    row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.expr(f"int{shard_sql}"))
        .withField(
            "slot",
            F.expr(
                f"number - 1 - ({shard_sql} * {row_count} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of `assign_shards` as Parquet in Hilbert order. Multiple tasks may write to one shard."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard statistics for data skipping: the `rows` count and each dimension's `low` and `high` bounds."""
    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates below `2 ** bits` with `curve_index` (Skilling, "Programming the Hilbert curve", 2004)."""
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        bit_mask, lower_mask = 1 << bit, (1 << bit) - 1
        for axis in axes:
            # If the bit is set, invert the lower bits of the first axis; otherwise swap them with this axis's.
            swap_mask = f"({first_axis} ^ {axis}) & {lower_mask}"
            df = df.withColumns(
                {
                    axis: F.expr(
                        f"{axis} ^ if(({axis} & {bit_mask}) = 0, {swap_mask}, 0)"
                    ),
                    first_axis: F.expr(
                        f"{first_axis} ^ if(({axis} & {bit_mask}) = 0, {swap_mask}, {lower_mask})"
                    ),
                }
            )

    interleaved_bits = [
        f"bigint(getbit({axis}, {bit}))"
        for bit in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft({bit_sql}, {position})"
        for position, bit_sql in enumerate(interleaved_bits)
    )
    df = df.withColumn("curve_index", F.expr(gray_code)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return df


def _quantile_level(df: DataFrame, axis: str, num_levels: int) -> Column:
    """Map each value to a quantile level by its mid-rank. Only each level's lower bound is collected to the driver."""
    counts_df = materialize(df.filter(F.col(axis).isNotNull()).groupBy(axis).count())
    level = F.expr(f"(2 * before + count) * {num_levels} div (2 * total)").alias(
        "level"
    )
    bounds_df = (
        with_running_totals(counts_df, [axis], F.col("count"))
        .groupBy(level)
        .agg(F.min(axis).alias("lowest"))
    )
    bounds = collect_sorted_literal(bounds_df.select(F.struct("level", "lowest")))
    return F.coalesce(
        F.get(
            bounds["level"], bucket_index(F.col(axis), bounds["lowest"], num_levels) - 1
        ),
        F.lit(0),
    )
