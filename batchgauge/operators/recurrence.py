"""Exact evaluation of sequential recurrences over chunked series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.sql import named_columns, over
from batchgauge.session import prepare_lookup_table, materialize, materialize_as_parquet


def apply_recurrence(
    chunks_df: DataFrame, keys: Sequence[str], initial_state: str, step: Column
) -> DataFrame:
    """Apply a recurrence to each series, given one row per chunk, ordered by the `chunk` column.

    `step` processes one chunk, starting from the state in the `entry` column. It returns a struct, added as
    `result`, whose `exit` field is the chunk's final state. Each series starts from `initial_state`.

    All chunks first run in parallel from the initial state. Chunks whose entry state differs from the previous
    chunk's exit state are recomputed until none remain, so the result matches a sequential run. Recurrences that
    depend only on recent input converge in two or three passes; at worst, each pass resolves one chunk per series.
    """
    chunk_keys = [*keys, "chunk"]
    expected_entry_expr = (
        f"coalesce(lag(result.exit) {over(keys, ['chunk'])}, {initial_state})"
    )

    def find_stale_chunks(df: DataFrame) -> DataFrame:
        return (
            df.select(
                *chunk_keys, "entry", *named_columns(handed_over=expected_entry_expr)
            )
            .filter("NOT entry <=> handed_over")
            .selectExpr(*chunk_keys, "handed_over AS entry")
        )

    first_pass_df = materialize(
        chunks_df.withColumn("entry", F.expr(initial_state)).withColumn("result", step)
    )
    stale_df = materialize(find_stale_chunks(first_pass_df))
    if stale_df.isEmpty():
        return first_pass_df

    unconverged_keys_df = prepare_lookup_table(stale_df.select(*keys).distinct())
    result_df = first_pass_df.join(unconverged_keys_df, list(keys), "left_semi")
    while not stale_df.isEmpty():
        recomputed_df = (
            result_df.drop("entry", "result")
            .join(stale_df, chunk_keys)
            .withColumn("result", step)
        )
        result_df = materialize_as_parquet(
            result_df.join(stale_df, chunk_keys, "left_anti").unionByName(recomputed_df)
        )
        stale_df = materialize(find_stale_chunks(result_df))
    return first_pass_df.join(unconverged_keys_df, list(keys), "left_anti").unionByName(
        result_df
    )
