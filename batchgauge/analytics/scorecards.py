"""Scorecards and rankings built from the stored report.

Unless noted otherwise, the input is the output of `integrity.current_batches`.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from batchgauge.functions.clock import month_of, production_day
from batchgauge.functions.quality import CAPABLE_CPK
from batchgauge.functions.sql import (
    double_literal,
    explode_variants,
    named_columns,
    over,
    record,
)
from batchgauge.operators.ordered import (
    Series,
    running_sum,
    scan,
    series_sum,
    sorted_blocks,
)
from batchgauge.operators.quantiles import exact_median
from batchgauge.schemas import GAUGES, METRICS, SIDE_COUNTS, SIDE_STATS, SIDES, STATIONS
from batchgauge.session import materialize


def sum_both_sides(gauge: str, count_name: str) -> str:
    """Return a SQL expression that sums a count over both sides, treating nulls as zero."""
    return (
        "("
        + " + ".join(f"coalesce({gauge}_{count_name}_{side}, 0L)" for side in SIDES)
        + ")"
    )


def unpivot_channels(reports: DataFrame) -> DataFrame:
    """Unpivot any stored report rows into one row per measured channel."""
    channels = (
        {
            "station": f"'{station}'",
            "metric": f"'{metric}'",
            "side": f"'{side}'",
            "line_id": "line_id",
            "spec": f"{station}_norm_name",
            "start_datetime": f"{station}_start_datetime",
            "end_datetime": f"{station}_end_datetime",
            "standard": f"{station}_{metric}_standard",
            **{
                name: f"{station}_{metric}_{name}_{side}"
                for name in SIDE_STATS + SIDE_COUNTS
            },
        }
        for station, metric, side in product(STATIONS, METRICS, SIDES)
    )
    return reports.select("pk", explode_variants(channels)).filter(
        "valid_count IS NOT NULL"
    )


def build_daily_scorecard(batches: DataFrame) -> DataFrame:
    """Aggregate batch counts, pooled pass rates, mean final Cpk and automatic control rate by line and production day."""
    pass_rates = {
        f"{gauge}_pass_rate": (
            f"try_divide(sum({sum_both_sides(gauge, 'qualified_count')}), sum({sum_both_sides(gauge, 'valid_count')}))"
        )
        for gauge in ("front_zl", "front_zk", "behind_zk")
    }
    weight = "CASE WHEN control_rate IS NOT NULL AND front_count > 0 THEN CAST(front_count AS DOUBLE) END"
    return batches.groupBy(
        "line_id",
        *named_columns(production_day=production_day("behind_start_datetime")),
    ).agg(
        *named_columns(
            batch_count="count(*)",
            spec_count="count(DISTINCT behind_norm_name)",
            **pass_rates,
            mean_cpk="avg(behind_zk_cpk_avg)",
            control_rate=f"sum(control_rate * {weight}) / sum({weight})",
        )
    )


def build_spec_rollup(batches: DataFrame) -> DataFrame:
    """Aggregate final width quality by spec and line, with subtotals for each spec, each line and the plant."""
    grouping_sets = (
        {"scope": record(level=f"'{level}'", spec=spec, line_id=line)}
        for level, spec, line in (
            ("spec_line", "spec", "line_id"),
            ("spec", "spec", "NULL"),
            ("line", "NULL", "line_id"),
            ("plant", "NULL", "NULL"),
        )
    )
    exploded = materialize(_select_final_widths(batches)).select(
        "cpk", "valid_count", "qualified_count", explode_variants(grouping_sets)
    )
    totals = exploded.groupBy("scope").agg(
        *named_columns(
            batch_count="count(*)",
            capable_count=f"count_if(cpk >= {double_literal(CAPABLE_CPK)})",
            valid_count="sum(valid_count)",
            qualified_count="sum(qualified_count)",
            pass_rate="try_divide(sum(qualified_count), sum(valid_count))",
            min_cpk="min(cpk)",
        )
    )
    medians = exact_median(exploded, ["scope"], "cpk", "median_cpk")
    return totals.join(medians, "scope", "left").select(
        "scope.*", *totals.columns[1:], "median_cpk"
    )


def rank_lines(batches: DataFrame) -> DataFrame:
    """Rank the lines that produce each spec by final width pass rate. Ties get the same rank."""
    return (
        _select_final_widths(batches)
        .groupBy("spec", "line_id")
        .agg(
            *named_columns(
                batch_count="count(*)",
                valid_count="sum(valid_count)",
                qualified_count="sum(qualified_count)",
            )
        )
        .filter("valid_count > 0")
        .select("*", *named_columns(pass_rate="qualified_count / valid_count"))
        .select(
            "*",
            *named_columns(
                place=f"rank() {over(['spec'], ['pass_rate DESC'])}",
                gap_to_best=f"max(pass_rate) {over(['spec'])} - pass_rate",
            ),
        )
    )


def find_worst_batches(batches: DataFrame, limit: int = 5) -> DataFrame:
    """Return the batches with the lowest Cpk per line and month, along with each batch's worst channel."""
    channel_cpks = ", ".join(
        f"CASE WHEN {gauge}_cpk_{side} IS NOT NULL"
        f" THEN struct({gauge}_cpk_{side} AS cpk, '{gauge}_{side}' AS channel) END"
        for gauge, side in product(GAUGES, SIDES)
    )
    return (
        batches.select(
            "*",
            *named_columns(
                worst=f"least({channel_cpks})",
                month_start=month_of("behind_start_datetime"),
            ),
        )
        .filter("worst IS NOT NULL")
        .selectExpr(
            "line_id",
            "month_start",
            f"row_number() {over(['line_id', 'month_start'], ['worst.cpk', 'pk'])} AS place",
            "pk",
            "behind_start_datetime",
            "behind_norm_name AS spec",
            "worst.channel AS worst_channel",
            "worst.cpk AS worst_cpk",
        )
        .filter(f"place <= {limit}")
    )


def build_defect_pareto(batches: DataFrame) -> DataFrame:
    """Rank each line's out-of-spec sample counts by spec, station, metric and direction, in descending order.

    `vital` flags the rows needed to reach 80% of the line's total.
    """
    defect_types = (
        {
            "station": f"'{station}'",
            "metric": f"'{metric}'",
            "direction": f"'{direction}'",
            "defects": sum_both_sides(f"{station}_{metric}", count_name),
        }
        for station, metric in product(STATIONS, METRICS)
        for direction, count_name in (("high", "gt_usl_count"), ("low", "lt_lsl_count"))
    )
    defect_keys = ["spec", "station", "metric", "direction"]
    totals = (
        batches.filter("behind_norm_name IS NOT NULL")
        .select(
            "line_id",
            *named_columns(spec="behind_norm_name"),
            explode_variants(defect_types),
        )
        .groupBy("line_id", *defect_keys)
        .agg(*named_columns(defect_count="sum(defects)"))
        .filter("defect_count > 0")
    )
    ranked = scan(
        sorted_blocks(totals, ["line_id", "-defect_count", *defect_keys]),
        Series(["line_id"], ["range_no", "range_offset"], "range_no"),
        place=running_sum("1"),
        so_far=running_sum("defect_count"),
        total=series_sum("defect_count"),
    )
    return ranked.select(
        *totals.columns,
        *named_columns(
            place="CAST(place AS INT)",
            share="defect_count / total",
            cumulative_share="so_far / total",
            vital="5 * (so_far - defect_count) < 4 * total",
        ),
    )


def _select_final_widths(batches: DataFrame) -> DataFrame:
    return batches.filter("behind_norm_name IS NOT NULL").select(
        "line_id",
        *named_columns(
            spec="behind_norm_name",
            cpk="CAST(behind_zk_cpk_avg AS DOUBLE)",
            valid_count=sum_both_sides("behind_zk", "valid_count"),
            qualified_count=sum_both_sides("behind_zk", "qualified_count"),
        ),
    )
