"""Running aggregates and run numbering over series that are too large for one task.

A window partitioned only by line puts that line's entire history into a single task. These operators split each
series into blocks, such as days, and apply windows per block. Only one summary row per block goes through a
series-wide window, which computes the value each block carries over from the others.

`scan` and `number_runs` read their input twice, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import DAY, floor_to
from batchgauge.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    named_columns,
    over,
    record,
)
from batchgauge.session import prepare_lookup_table, materialize


@dataclass(frozen=True)
class Series:
    """Rows partitioned by non-null `keys` and sorted ascending by the `order` columns, which must have no ties.

    `block` is a SQL expression that is non-decreasing in that order and has a bounded number of rows per value.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str

    @property
    def position(self) -> str:
        """The sort key as a single comparable expression."""
        return (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )

    def within_block(self, frame: str = "") -> str:
        """Return the window clause over the rows of one block."""
        return over([*self.keys, "_block"], self.order, frame)

    def across_blocks(self, frame: str = "") -> str:
        """Return the window clause over the block summaries of one series."""
        return over(self.keys, ["_block"], frame)


@dataclass(frozen=True)
class ScanAggregate:
    """SQL templates that define one output column of `scan`.

    `summary` aggregates a block's values. `window` is applied to rows using `row_frame`, and to block summaries
    using `block_frame`. `merge` combines the two window results.
    """

    value: str
    summary: str
    window: str
    merge: str = "coalesce({local}, {carried})"
    row_frame: str = ROWS_THROUGH_CURRENT
    block_frame: str = ROWS_BEFORE_CURRENT


def running_sum(value: str) -> ScanAggregate:
    """Build an aggregate for the cumulative sum up to and including each row."""
    return ScanAggregate(
        value,
        "sum({value})",
        "sum({value}) {window}",
        "coalesce({local}, 0) + coalesce({carried}, 0)",
    )


def series_sum(value: str) -> ScanAggregate:
    """Build an aggregate for the sum over the whole series."""
    return ScanAggregate(
        value,
        "sum({value})",
        "sum({value}) {window}",
        "{carried}",
        block_frame=ROWS_UNBOUNDED,
    )


def series_max(value: str) -> ScanAggregate:
    """Build an aggregate for the maximum over the whole series."""
    return ScanAggregate(
        value,
        "max({value})",
        "max({value}) {window}",
        "{carried}",
        block_frame=ROWS_UNBOUNDED,
    )


def preceding_max(value: str) -> ScanAggregate:
    """Build an aggregate for the maximum over all preceding rows."""
    return ScanAggregate(
        value,
        "max({value})",
        "max({value}) {window}",
        "greatest({local}, {carried})",
        row_frame=ROWS_BEFORE_CURRENT,
    )


def lag_value(value: str) -> ScanAggregate:
    """Build an aggregate for the previous row's value. The value must never be null."""
    return ScanAggregate(
        value,
        "max_by({value}, {position})",
        "lag({value}) {window}",
        row_frame="",
        block_frame="",
    )


def lead_value(value: str) -> ScanAggregate:
    """Build an aggregate for the next row's value. The value must never be null."""
    return ScanAggregate(
        value,
        "min_by({value}, {position})",
        "lead({value}) {window}",
        row_frame="",
        block_frame="",
    )


def preceding_items(items: str, count: int) -> ScanAggregate:
    """Build an aggregate for the last `count` items before each row, latest first. `items` must be a non-empty array."""
    latest_rows_expr = f"slice(sort_array(collect_list(struct({{position}} AS at, {{value}} AS items)), false), 1, {count})"
    frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
    return ScanAggregate(
        items,
        summary=f"flatten(reverse({latest_rows_expr}).items)",
        window="flatten(collect_list({value}) {window})",
        merge=f"slice(reverse(concat({{carried}}, {{local}})), 1, {count})",
        row_frame=frame,
        block_frame=frame,
    )


def scan(rows: DataFrame, series: Series, /, **aggregates: ScanAggregate) -> DataFrame:
    """Add or replace one column per aggregate, each computed over the whole series."""
    block_keys = [*series.keys, "_block"]
    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    result_columns = {}
    for name, aggregate in aggregates.items():
        local_col = f"_local_{name}"
        carried_col = f"_carried_{name}"
        value = f"({aggregate.value})"
        local_exprs[local_col] = aggregate.window.format(
            value=value, window=series.within_block(aggregate.row_frame)
        )
        summary_exprs[carried_col] = aggregate.summary.format(
            value=value, position=series.position
        )
        carry_exprs[carried_col] = aggregate.window.format(
            value=carried_col, window=series.across_blocks(aggregate.block_frame)
        )
        result_columns[name] = F.expr(
            aggregate.merge.format(local=local_col, carried=carried_col)
        )

    with_block_df = rows.withColumn("_block", F.expr(series.block))
    carry_df = (
        with_block_df.groupBy(*block_keys)
        .agg(*named_columns(**summary_exprs))
        .select(*block_keys, *named_columns(**carry_exprs))
    )
    merged_df = (
        with_block_df.select("*", *named_columns(**local_exprs))
        .join(carry_df, block_keys, "left")
        .withColumns(result_columns)
    )
    return merged_df.drop("_block", *local_exprs, *carry_exprs)


def forward_fill(rows: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the last non-null value in the series, with no lookback limit. Leading nulls stay null.

    The last filled row of each block serves as the block summary, so the input is read only once.
    """
    block_keys = [*series.keys, "_block"]
    filled_df = materialize(
        rows.withColumn("_block", F.expr(series.block)).withColumns(
            {
                **{
                    column: F.expr(
                        f"last({column}, true) {series.within_block(ROWS_THROUGH_CURRENT)}"
                    )
                    for column in columns
                },
                "_is_last": F.expr(f"lead(false, 1, true) {series.within_block()}"),
            }
        )
    )
    carry_expr = record(
        **{
            column: f"last({column}, true) {series.across_blocks(ROWS_BEFORE_CURRENT)}"
            for column in columns
        }
    )
    carry_df = prepare_lookup_table(
        filled_df.filter("_is_last").select(
            *block_keys, *named_columns(_carried=carry_expr)
        )
    )
    return (
        filled_df.join(carry_df, block_keys, "left")
        .withColumns(
            {
                column: F.expr(f"coalesce({column}, _carried.{column})")
                for column in columns
            }
        )
        .select(*rows.columns)
    )


def number_runs(
    rows: DataFrame,
    series: Series,
    output_col: str,
    state: str,
    continues: str = "{before} <=> {here}",
) -> DataFrame:
    """Number the runs of consecutive rows in each series (gaps and islands) in `output_col`, starting at 1.

    A row extends the previous row's run if `continues` is true for the `state` expression of the two rows. By
    default this is null-safe equality: A, A, B, A gives 1, 1, 2, 3.
    """
    block_keys = [*series.keys, "_block"]

    def continuation_flag_expr(previous: str, current: str, window: str) -> str:
        condition = continues.format(before=f"(lag({previous}) {window})", here=current)
        return f"CAST((row_number() {window} > 1 AND ({condition})) <=> true AS INT)"

    local_runs_df = (
        rows.select("*", *named_columns(_block=series.block, _state=state))
        .select(
            "*",
            *named_columns(
                _joins=continuation_flag_expr("_state", "_state", series.within_block())
            ),
        )
        .select(
            "*",
            *named_columns(
                _run=f"sum(1 - _joins) {series.within_block(ROWS_THROUGH_CURRENT)}"
            ),
        )
    )
    offsets_df = (
        local_runs_df.groupBy(*block_keys)
        .agg(
            *named_columns(
                _first=f"min_by(_state, {series.position})",
                _last=f"max_by(_state, {series.position})",
                _runs="max(_run)",
            )
        )
        .select(
            *block_keys,
            "_runs",
            *named_columns(
                _joins=continuation_flag_expr("_last", "_first", series.across_blocks())
            ),
        )
        .select(
            *block_keys,
            *named_columns(
                _offset=f"sum(_runs - _joins) {series.across_blocks(ROWS_THROUGH_CURRENT)} - _runs"
            ),
        )
    )
    numbered_df = local_runs_df.join(offsets_df, block_keys, "left").withColumn(
        output_col, F.expr("_offset + _run")
    )
    return numbered_df.drop("_block", "_state", "_joins", "_run", "_offset")


def collapse_runs(
    numbered_df: DataFrame,
    keys: Sequence[str],
    run_col: str,
    start_expr: str,
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate `number_runs` output to one row per run, adding `next_start`, the next run's minimum `start_expr`."""
    current_run_exprs = {
        name: f"{aggregate} FILTER (WHERE _back = 0)"
        for name, aggregate in aggregates.items()
    }
    return (
        numbered_df.select("*", *named_columns(_back="explode(array(0, 1))"))
        .withColumn(run_col, F.expr(f"{run_col} - _back"))
        .filter(f"{run_col} > 0")
        .groupBy(*keys, run_col)
        .agg(
            *named_columns(
                **current_run_exprs,
                next_start=f"min({start_expr}) FILTER (WHERE _back = 1)",
            )
        )
    )


def add_next_second_within(
    rows: DataFrame, keys: Sequence[str], lookahead_seconds: int
) -> DataFrame:
    """Add `next_second`: the `second` of the key's next row if it is within `lookahead_seconds`, otherwise null.

    The lookahead is short, so one pass is enough: each day's window also includes the first rows of the next day.
    """
    day_expr = floor_to("second", DAY)
    lead_expr = f"lead(second) {over([*keys, '_day'], ['second'])}"
    return (
        rows.select(
            "*",
            *named_columns(
                _day=f"explode(sequence({floor_to(f'second - {lookahead_seconds}', DAY)}, {day_expr}, {DAY}))"
            ),
        )
        .select(
            "*",
            *named_columns(
                next_second=f"CASE WHEN {lead_expr} <= second + {lookahead_seconds} THEN {lead_expr} END"
            ),
        )
        .filter(f"_day = {day_expr}")
        .drop("_day")
    )


def sorted_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into evenly sized range partitions, for a sort order that has no natural blocks.

    Adds the partition ID as `range_no` and the row's position within it as `range_offset`. The result is
    materialized because Spark resamples the range boundaries on each evaluation.
    """
    # The low 33 bits of monotonically_increasing_id() hold the row's position within its partition.
    offset_expr = f"monotonically_increasing_id() & {2**33 - 1}"
    sorted_df = rows.orderBy(*(F.expr(expression) for expression in order_by))
    return materialize(
        sorted_df.select(
            "*",
            *named_columns(range_no="spark_partition_id()", range_offset=offset_expr),
        )
    )


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive global row numbers in `output_col`, starting at 1."""
    sorted_df = sorted_blocks(rows, order_by)
    partition_sizes = sorted(sorted_df.groupBy("range_no").count().collect())
    partition_starts = accumulate((size for _, size in partition_sizes), initial=1)
    map_entries = ", ".join(
        f"{range_no}, {start}L"
        for (range_no, _), start in zip(partition_sizes, partition_starts, strict=False)
    )
    row_number_expr = (
        f"map({map_entries})[range_no] + range_offset"
        if partition_sizes
        else "range_offset"
    )
    return sorted_df.withColumn(output_col, F.expr(row_number_expr)).drop(
        "range_no", "range_offset"
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark also applies this limit before the shuffle, so hot keys stay cheap."""
    return (
        rows.withColumn("_place", F.expr(f"row_number() {over(keys, order_by)}"))
        .filter("_place = 1")
        .drop("_place")
    )
