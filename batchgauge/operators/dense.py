"""Resample sparse typed readings into the dense one-second sensor frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchgauge.functions.clock import (
    DAY,
    HOUR,
    epoch_second,
    floor_to,
    from_epoch_second,
)
from batchgauge.functions.signals import value_column
from batchgauge.functions.sql import ROWS_THROUGH_CURRENT, named_columns, over
from batchgauge.operators.ordered import Series, forward_fill
from batchgauge.schemas import SIGNALS
from batchgauge.session import repartition_by_row_count, materialize_with_metrics


def pivot_signals(
    readings: DataFrame, delivery: str, signals: Sequence[str] = tuple(SIGNALS)
) -> DataFrame:
    """Pivot readings to one row per line and second, with one column per signal. Gaps are not filled.

    The same aggregation deduplicates redeliveries, keeping the value with the highest `delivery` even if it is null.
    """
    agg_exprs = {
        signal: f"max_by({value_column(signal)}, CASE WHEN column_name = '{signal}' THEN {delivery} END)"
        for signal in signals
    }
    with_day = readings.select("*", *named_columns(day="CAST(dt AS DATE)"))
    # The aggregation is sort-based. Repartition first so it sorts only once, with a bounded number of rows per task.
    partitioned = repartition_by_row_count(with_day, readings.count(), "line_id", "day")
    return (
        partitioned.groupBy("line_id", "day", "dt")
        .agg(*named_columns(**agg_exprs))
        .drop("day")
    )


def densify(
    sparse: DataFrame, spans: DataFrame, period: int | None = None
) -> DataFrame:
    """Return one row per second covered by a span, forward-filling each signal's latest non-null value per line.

    `sparse` is the output of `pivot_signals`. `spans` has `line_id` and the inclusive epoch seconds `first_second`
    and `last_second`; spans may overlap or contain duplicates.

    No time grid is built or shuffled. Values and the coverage end time are propagated over the sparse rows, and only
    then is each row exploded into the seconds up to the next one. Tasks are therefore sized by the number of covered
    seconds, since the sparse row count understates the work.

    If `period` is set, the output is run-length encoded: each sparse row yields one row per clock-aligned period of
    that length, and the row at `dt` represents `held_seconds` identical rows.
    """
    signals = [column for column in sparse.columns if column not in ("line_id", "dt")]
    days_expr = f"sequence({floor_to('first_second', DAY)}, last_second, {DAY})"
    span_starts = (
        spans.filter("first_second <= last_second")
        .select("*", *named_columns(day=f"explode({days_expr})"))
        .groupBy("line_id", *named_columns(second="greatest(first_second, day)"))
        .agg(
            *named_columns(
                covered_until=f"max(least(last_second, day + {DAY - 1}))",
                is_reading="false",
            )
        )
    )
    span_starts, (covered_seconds,) = materialize_with_metrics(
        span_starts, "coalesce(sum(covered_until - second + 1), 0)"
    )
    readings = sparse.select(
        "line_id",
        *signals,
        *named_columns(
            second=epoch_second("dt"), covered_until="second - 1", is_reading="true"
        ),
    )
    partition_by = ["line_id", "day"]
    order_by = ["second", "is_reading"]
    holds_until = f"least(max(covered_until) {over(partition_by, order_by, ROWS_THROUGH_CURRENT)}, lead(second) {over(partition_by, order_by)} - 1)"
    events = readings.unionByName(span_starts, allowMissingColumns=True).select(
        "*", *named_columns(day=floor_to("second", DAY))
    )
    timeline = repartition_by_row_count(events, covered_seconds, *partition_by).select(
        *partition_by, *order_by, *signals, *named_columns(holds_until=holds_until)
    )
    step = period or 1
    run_length_columns = (
        {
            "held_seconds": f"least(holds_until + 1, tick + {step}) - greatest(second, tick)"
        }
        if period
        else {}
    )
    return (
        forward_fill(timeline, Series(["line_id"], order_by, "day"), signals)
        .filter("holds_until >= second")
        .select(
            "*",
            *named_columns(
                tick=f"explode(sequence({floor_to('second', step)}, holds_until, {step}))"
            ),
        )
        .select(
            "line_id",
            *named_columns(
                dt=from_epoch_second("greatest(second, tick)"), **run_length_columns
            ),
            *signals,
        )
    )


def get_active_hour_spans(readings: DataFrame) -> DataFrame:
    """Return `densify` spans for the clock hours in which a line has readings, clipped to its first and last reading."""
    line_window = over(["line_id"], ["hour"])
    return (
        readings.select("line_id", *named_columns(second=epoch_second("dt")))
        .groupBy("line_id", *named_columns(hour=floor_to("second", HOUR)))
        .agg(*named_columns(earliest="min(second)", newest="max(second)"))
        .select(
            "line_id",
            *named_columns(
                first_second=f"if(lag(hour) {line_window} IS NULL, earliest, hour)",
                last_second=f"if(lead(hour) {line_window} IS NULL, newest, hour + {HOUR - 1})",
            ),
        )
    )
