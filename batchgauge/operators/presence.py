"""Compress per-second rows into presence bitmasks before the first shuffle, preserving the second of every change.

A cell represents all rows that share a short time interval and the same labels, such as the spec. `cell` is the
interval's first epoch second, and bit `i` of `seconds` is set if a row exists `i` seconds later. Building cells is
a plain aggregation, so Spark does most of it map-side, and duplicate rows only set the same bit again.
Merging cells is idempotent and order-independent, so streaming jobs also use them as state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import DAY, MINUTE, floor_to
from batchgauge.functions.sql import ROWS_THROUGH_CURRENT, named_columns, over
from batchgauge.session import repartition_by_row_count

# A cell typically represents several rows, so a task can cover more input rows as cells than it could uncompressed.
_ROWS_PER_CELL = 4


def get_cell_width(bucket_seconds: int) -> int:
    """Return the longest interval, up to a minute, that evenly divides a bucket. Its bitmask fits in a long."""
    return max(width for width in range(1, MINUTE + 1) if bucket_seconds % width == 0)


def cell_exprs(second_expr: str, width: int) -> dict[str, str]:
    """Return the `cell` and `seconds` column expressions for a single epoch second."""
    return {
        "cell": floor_to(second_expr, width),
        "seconds": f"shiftleft(1L, CAST(pmod({second_expr}, {width}) AS INT))",
    }


def first_offset(bitmask: str) -> str:
    """Return an expression for the position of the lowest set bit."""
    return f"bit_count(({bitmask} & -{bitmask}) - 1)"


def last_offset(bitmask: str) -> str:
    """Return an expression for the position of the highest set bit."""
    return f"(length(bin({bitmask})) - 1)"


def merge_cells(
    cells_df: DataFrame, first_of: Sequence[str] = (), any_of: Sequence[str] = ()
) -> DataFrame:
    """Merge cells that match on every column except `seconds`, `first_of` and `any_of`.

    Columns in `first_of` take the earliest row's value, even if null. Flags in `any_of` are true if set on any row.
    """
    keys = [
        column
        for column in cells_df.columns
        if column not in ("seconds", *first_of, *any_of)
    ]
    return cells_df.groupBy(*keys).agg(
        *named_columns(
            seconds="bit_or(seconds)",
            **{column: f"min_by({column}, seconds & -seconds)" for column in first_of},
            **{column: f"bool_or({column} <=> true)" for column in any_of},
        )
    )


def stretches(
    cells_df: DataFrame,
    labels: Sequence[str],
    bucket_seconds: int,
    max_gap_seconds: int | None = None,
    frame_rows: int = 0,
) -> DataFrame:
    """Collapse each line's consecutive cells with the same labels into one row, called a stretch.

    A stretch ends at a label change, at a gap longer than `max_gap_seconds`, or at the end of its `block`, which
    spans about a day and partitions the result. A cell that shares its bucket with another forms its own stretch.
    The `cells` array holds the remaining cell columns in time order; `last_second` and `row_count` summarize it.

    Pass `frame_rows`, the number of rows the cells represent, to keep task size bounded as a line's history grows.
    """
    block_seconds = bucket_seconds * max(1, DAY // bucket_seconds)
    block_keys = ["line_id", "block"]
    window = over(block_keys, ["cell"])
    labels_struct = f"struct({', '.join(labels)})"
    last_second_expr = f"cell + {last_offset('seconds')}"
    boundary_conditions = [
        f"NOT lag({labels_struct}) {window} <=> {labels_struct}",
        f"lead(bucket) {window} = bucket",
        f"lag(bucket) {window} IN (bucket, lag(bucket, 2) {window})",
    ]
    if max_gap_seconds is not None:
        boundary_conditions.append(
            f"cell + {first_offset('seconds')} - lag({last_second_expr}) {window} > {max_gap_seconds}"
        )

    value_columns = [
        column
        for column in cells_df.columns
        if column not in ("line_id", "cell", *labels)
    ]
    time_columns = named_columns(
        block=floor_to("cell", block_seconds), bucket=floor_to("cell", bucket_seconds)
    )
    # Pack each cell's values into a struct up front so the sort, windows and aggregation copy them as one unit.
    packed_columns = named_columns(content=f"struct(cell, {', '.join(value_columns)})")
    bucketed_df = cells_df.select(
        "line_id", "cell", "seconds", *labels, *time_columns, *packed_columns
    )
    return (
        repartition_by_row_count(bucketed_df, frame_rows / _ROWS_PER_CELL, *block_keys)
        .select("*", *named_columns(breaks=" OR ".join(boundary_conditions)))
        .select(
            "*",
            *named_columns(
                stretch=f"count_if(breaks) {over(block_keys, ['cell'], ROWS_THROUGH_CURRENT)}"
            ),
        )
        .groupBy(*block_keys, "stretch", *labels)
        .agg(
            *named_columns(
                cells="sort_array(collect_list(content))",
                last_second=f"max(cell) + {last_offset('max_by(seconds, cell)')}",
                row_count="sum(bit_count(seconds))",
            )
        )
        .drop("stretch")
    )


def build_moments(
    df: DataFrame, keys: Sequence[str], bucket_seconds: int, any_of: Sequence[str] = ()
) -> DataFrame:
    """Convert `stretches` output to non-overlapping rows that can be ordered by their first epoch `second`.

    Cells that share a bucket may interleave, so they are split into one row per second. `seconds` is the bitmask of
    the row's first cell, relative to `second`. Flags in `any_of` are aggregated over that cell's whole bucket.
    """
    bucket_window = over([*keys, "block", "bucket"])
    flag_exprs = {flag: f"bool_or(cells[0].{flag}) {bucket_window}" for flag in any_of}
    first_bit = first_offset("seconds")
    split_exprs = {
        "second": "cell + shift",
        "seconds": "if(shared, 1L, shiftright(seconds, shift))",
        "last_second": "if(shared, cell + shift, last_second)",
        "row_count": "if(shared, 1, row_count)",
    }
    return (
        df.selectExpr("*", "cells[0].cell AS cell", "cells[0].seconds AS seconds")
        .select("*", *named_columns(bucket=floor_to("cell", bucket_seconds)))
        .select(
            "*", *named_columns(shared=f"count(*) {bucket_window} > 1", **flag_exprs)
        )
        .select(
            "*",
            *named_columns(
                shift=f"explode(sequence({first_bit}, if(shared, {last_offset('seconds')}, {first_bit})))"
            ),
        )
        .filter("getbit(seconds, shift) = 1")
        .withColumns(
            {name: F.expr(expression) for name, expression in split_exprs.items()}
        )
        .drop("cell", "shared", "shift")
    )


def explode_seconds(df: DataFrame) -> DataFrame:
    """Explode the `seconds` bitmask into one row per set bit, treating bit positions as offsets from `second`."""
    return (
        df.select(
            "*", *named_columns(shift=f"explode(sequence(0, {last_offset('seconds')}))")
        )
        .filter("getbit(seconds, shift) = 1")
        .withColumn("second", F.expr("second + shift"))
        .drop("seconds", "shift")
    )
