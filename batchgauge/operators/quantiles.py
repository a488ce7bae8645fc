"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchgauge.functions.sql import named_columns
from batchgauge.operators.ordered import Series, running_sum, scan, series_sum

# Log-scale buckets, each about 1% wide, numbered in ascending order. Adding 1075 makes every exponent positive.
_VALUE_BUCKET_EXPR = (
    "coalesce(CAST(signum(_value) AS INT) * floor(64 * (log2(abs(_value)) + 1075)), 0)"
)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Return the median of each group that has a non-null value, averaging the middle two for an even count.

    Spark's `median` collects a group's distinct values in one task. This ranks them bucket by bucket instead. Keys
    must not be null, and the input is read twice.
    """
    counts_df = (
        df.filter(f"{value_expr} IS NOT NULL")
        .groupBy(*keys, *named_columns(_value=f"CAST({value_expr} AS DOUBLE)"))
        .agg(*named_columns(_count="count(*)"))
    )
    return (
        scan(
            counts_df,
            Series(keys, ["_value"], _VALUE_BUCKET_EXPR),
            _rank=running_sum("_count"),
            _total=series_sum("_count"),
        )
        .filter("2 * _rank >= _total AND 2 * (_rank - _count) <= _total")
        .groupBy(*keys)
        .agg(*named_columns(**{output_col: "(min(_value) + max(_value)) / 2"}))
    )
