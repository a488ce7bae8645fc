"""Validate, deduplicate and backfill a stored report."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions import quality
from batchgauge.functions.clock import WEEK, epoch_second, floor_to, interval
from batchgauge.functions.sql import named_columns
from batchgauge.operators.ordered import (
    Series,
    preceding_max,
    keep_first,
    running_sum,
    scan,
    series_max,
)
from batchgauge.operators.report import REPORT_KEY, add_missing_columns
from batchgauge.schemas import GAUGES, SIDES, STORED_REPORT_SCHEMA
from batchgauge.session import materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

BATCH_START_SERIES = Series(
    ["line_id"],
    ["behind_start_datetime"],
    floor_to(epoch_second("behind_start_datetime"), WEEK),
)

_HAS_VALID_INTERVAL = "(behind_start_datetime <= behind_end_datetime) <=> true"


def current_batches(reports: DataFrame) -> DataFrame:
    """Deduplicate by line and batch start, keeping the most recently stored row."""
    return keep_first(
        reports.filter("behind_start_datetime IS NOT NULL"), REPORT_KEY, ["pk DESC"]
    )


def find_rule_violations(
    reports: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return one row per stored row and violated `rule_name`. A condition that evaluates to null is not a violation."""
    batch_starts = (
        reports.filter("behind_start_datetime IS NOT NULL")
        .groupBy(*REPORT_KEY)
        .agg(*named_columns(last_pk="max(pk)", longest_end="max(behind_end_datetime)"))
    )
    with_preceding_end = materialize(
        scan(batch_starts, BATCH_START_SERIES, earlier_end=preceding_max("longest_end"))
    )

    count_mismatch_exprs = (
        f"{gauge}_valid_count_{side} <> CAST({gauge}_qualified_count_{side} AS BIGINT)"
        f" + {gauge}_gt_usl_count_{side} + {gauge}_lt_lsl_count_{side}"
        for gauge, side in product(GAUGES, SIDES)
    )
    pairing_window_start = f"behind_end_datetime - {interval(settings.pairing_window)}"
    rules = {
        "missing_time": "behind_start_datetime IS NULL OR behind_end_datetime IS NULL",
        "backwards": "behind_end_datetime < behind_start_datetime",
        "repeated_start": "pk < last_pk",
        "overlap": "earlier_end > behind_start_datetime",
        "counts_disagree": " OR ".join(count_mismatch_exprs),
        "bad_pairing": f"front_start_datetime NOT BETWEEN {pairing_window_start} AND behind_end_datetime",
        "spec_mismatch": "front_norm_name <> behind_norm_name",
    }
    violation_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return (
        reports.join(with_preceding_end, list(REPORT_KEY), "left")
        .selectExpr("pk", f"explode(array({violation_exprs})) AS rule_name", "line_id")
        .filter("rule_name IS NOT NULL")
    )


def classify_duplicates(reports: DataFrame) -> DataFrame:
    """Label each stored row with a `decision` (keep, remove or unusable) and the `kept_pk` of the surviving row.

    Rows on the same line whose inclusive behind intervals overlap, directly or transitively, count as one batch.
    The row with the longest interval is kept, with ties going to the most recently stored row.
    """
    spans = reports.select("pk", *REPORT_KEY, "behind_end_datetime")
    batch_starts = (
        spans.filter(_HAS_VALID_INTERVAL)
        .groupBy(*REPORT_KEY)
        .agg(
            *named_columns(
                longest_end="max(behind_end_datetime)",
                best="max(struct(behind_end_datetime - behind_start_datetime AS length, pk))",
            )
        )
    )
    with_preceding_end = materialize(
        scan(batch_starts, BATCH_START_SERIES, earlier_end=preceding_max("longest_end"))
    )
    grouped = scan(
        with_preceding_end,
        BATCH_START_SERIES,
        group_no=running_sum("if(earlier_end >= behind_start_datetime, 0, 1)"),
    )
    group_series = Series(
        ["line_id", "group_no"], BATCH_START_SERIES.order, BATCH_START_SERIES.block
    )
    surviving_pks = materialize(
        scan(grouped, group_series, best=series_max("best")).selectExpr(
            *REPORT_KEY, "best.pk AS best_pk"
        )
    )
    return spans.join(surviving_pks, list(REPORT_KEY), "left").select(
        "pk",
        "line_id",
        *named_columns(
            decision=f"CASE WHEN NOT {_HAS_VALID_INTERVAL} THEN 'unusable' WHEN pk = best_pk THEN 'keep' ELSE 'remove' END",
            kept_pk=f"CASE WHEN {_HAS_VALID_INTERVAL} THEN best_pk END",
        ),
    )


def backfill_rollups(legacy_reports: DataFrame) -> DataFrame:
    """Compute roll-ups for rows stored before those columns existed, and conform them to the 99-column schema.

    Stored indices are floats, so each is rounded back to four decimal places before the sides are averaged.
    """
    rollups = {}
    for gauge in GAUGES:
        side_cpk_exprs = (
            quality.round_index(f"CAST({gauge}_cpk_{side} AS DOUBLE)") for side in SIDES
        )
        totals = (
            f"CAST({gauge}_{count}_op AS BIGINT) + {gauge}_{count}_mc"
            for count in ("qualified_count", "valid_count")
        )
        rollups[f"{gauge}_cpk_avg"] = F.expr(
            f"CAST({quality.side_average(*side_cpk_exprs)} AS FLOAT)"
        )
        rollups[f"{gauge}_rate_avg"] = F.expr(
            f"CAST({quality.rounded_rate(*totals)} AS FLOAT)"
        )
    return add_missing_columns(
        legacy_reports.withColumns(rollups), STORED_REPORT_SCHEMA
    )
