"""Batch-to-batch trends in final width capability, computed from the output of `integrity.current_batches`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import WEEK, epoch_second, floor_to
from batchgauge.functions.quality import INCAPABLE_CPK
from batchgauge.functions.sql import all_not_null, double_literal, named_columns, over
from batchgauge.operators.integrity import BATCH_START_SERIES
from batchgauge.operators.ordered import (
    Series,
    preceding_items,
    running_sum,
    scan,
    series_sum,
)
from batchgauge.session import materialize


def compute_cpk_trend(batches: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each batch's Cpk with the previous Cpk, a moving average and a rolling 7-day mean, per line and spec."""
    batch_cpks = materialize(
        _select_batches_with_cpk(batches).filter("spec IS NOT NULL")
    )
    series = Series(
        ["line_id", "spec"], BATCH_START_SERIES.order, BATCH_START_SERIES.block
    )
    return _with_rolling_week_mean(
        scan(batch_cpks, series, earlier=preceding_items("array(cpk)", window_size - 1))
    ).select(
        *batch_cpks.columns,
        *named_columns(
            previous_cpk="get(earlier, 0)",
            cpk_change="cpk - previous_cpk",
            moving_cpk="aggregate(earlier, cpk, (total, other) -> total + other) / (size(earlier) + 1)",
        ),
        "week_cpk",
    )


def find_incapable_streaks(batches: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find each line's streaks of consecutive batches with a Cpk below `INCAPABLE_CPK`.

    Batches without a Cpk neither extend nor end a streak.
    """
    meets_threshold = f"cpk >= {double_literal(INCAPABLE_CPK)}"
    with_counts = scan(
        materialize(_select_batches_with_cpk(batches)),
        BATCH_START_SERIES,
        sound_so_far=running_sum(f"CAST({meets_threshold} AS INT)"),
        sound_in_all=series_sum(f"CAST({meets_threshold} AS INT)"),
    )
    return (
        with_counts.filter(f"NOT {meets_threshold}")
        .groupBy("line_id", "sound_so_far")
        .agg(
            *named_columns(
                first_start="min(behind_start_datetime)",
                last_start="max(behind_start_datetime)",
                batch_count="count(*)",
                spec_count="count(DISTINCT spec)",
                min_cpk="CAST(min(cpk) AS FLOAT)",
                ongoing="sound_so_far = max(sound_in_all)",
            )
        )
        .filter(f"batch_count >= {min_batches}")
        .drop("sound_so_far")
    )


def _select_batches_with_cpk(batches: DataFrame) -> DataFrame:
    return batches.filter(all_not_null("behind_zk_cpk_avg")).selectExpr(
        "pk",
        "line_id",
        "behind_norm_name AS spec",
        "behind_start_datetime",
        "CAST(behind_zk_cpk_avg AS DOUBLE) AS cpk",
    )


def _with_rolling_week_mean(batch_cpks: DataFrame) -> DataFrame:
    """Add `week_cpk`, the mean Cpk over the trailing 168 hours.

    The range is split into the current calendar week up to this row and the previous week after the same time of week.
    This needs only two running sums, whereas a sliding frame would re-aggregate the whole week for every row.
    """
    start_second = epoch_second("behind_start_datetime")
    partition_keys = ["line_id", "spec", "week"]
    current_week = over(
        partition_keys,
        ["time_of_week"],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    )
    previous_week = over(
        partition_keys,
        ["time_of_week DESC"],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )

    def rolling_sum(value: str) -> str:
        return f"(sum(if(age = 0, {value}, 0)) {current_week} + coalesce(sum(if(age = 0, 0, {value})) {previous_week}, 0))"

    return (
        batch_cpks.select("*", *named_columns(age=f"explode(array(0, {WEEK}))"))
        .select(
            "*",
            *named_columns(
                week=f"{floor_to(start_second, WEEK)} + age",
                time_of_week=f"pmod({start_second}, {WEEK})",
            ),
        )
        .select(
            "*",
            *named_columns(
                week_cpk=f"try_divide({rolling_sum('cpk')}, {rolling_sum('1')})"
            ),
        )
        .filter("age = 0")
    )
