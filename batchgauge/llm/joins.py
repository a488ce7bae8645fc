"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgauge.functions.sql import named_columns
from batchgauge.session import broadcast_if_small, prepare_lookup_table

# A key with more rows than this is hot, which bounds the number of hot keys at total rows / threshold.
HOT_KEY_THRESHOLD = 1024


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Left join to a materialized lookup table with one row per key and that key's row count in `count_column`.

    Lookup rows for hot keys are broadcast if their measured size allows, in which case rows with a hot or null key are
    never shuffled. `df` is read twice, and `count_column` is dropped from the result.
    """
    hot_df = broadcast_if_small(lookup.where(F.col(count_column) > HOT_KEY_THRESHOLD))
    has_key = F.isnotnull(key)
    hot_or_null_df = df.join(hot_df, key, "left").where(
        F.isnotnull(count_column) | ~has_key
    )
    return hot_or_null_df.unionByName(
        df.where(has_key).join(hot_df, key, "anti").join(lookup, key, "left")
    ).drop(count_column)


def cogroup_by_cell(
    index: DataFrame,
    queries: DataFrame,
    cell_keys: Sequence[str],
    max_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both inputs by `cell_keys` and apply `func` to each pair of groups. Both inputs are read twice.

    A cell with over `max_rows` rows on either side is salted into buckets of about that size by hashing the long
    columns, and each bucket is paired with every bucket of the other side. `func` never receives an empty table.
    """

    def count_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*cell_keys).agg(F.ceil(F.count("*") / max_rows).alias(alias))

    def add_salt(df: DataFrame, salt: str, other_salt: str) -> DataFrame:
        hash_columns = ", ".join(
            column for column in df.columns if dict(df.dtypes)[column] == "bigint"
        )
        salt_exprs = {
            salt: f"pmod(xxhash64({hash_columns}), {salt}s)",
            other_salt: f"explode(sequence(0, {other_salt}s - 1))",
        }
        with_counts_df = df.join(skewed_cells_df, list(cell_keys), "left").fillna(
            1, [f"{salt}s", f"{other_salt}s"]
        )
        return with_counts_df.select(*df.columns, *named_columns(**salt_exprs))

    def apply_if_nonempty(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right) if len(left) and len(right) else empty_result

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    group_keys = [*cell_keys, "held_part", "asked_part"]
    bucket_counts_df = (
        count_buckets(index, "held_parts")
        .join(count_buckets(queries, "asked_parts"), list(cell_keys), "full")
        .fillna(1)
    )
    skewed_cells_df = prepare_lookup_table(
        bucket_counts_df.where("held_parts * asked_parts > 1")
    )
    salted_dfs = add_salt(index, "held_part", "asked_part"), add_salt(
        queries, "asked_part", "held_part"
    )
    index_groups, query_groups = (
        df.toDF(*df.columns).groupBy(*group_keys) for df in salted_dfs
    )
    return index_groups.cogroup(query_groups).applyInArrow(apply_if_nonempty, schema)
