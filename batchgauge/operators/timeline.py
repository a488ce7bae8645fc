"""Build ordered timelines of spec changes and anchored target records per station and day.

A timeline has the rows of `presence.build_moments` once per station, with `spec`, `batch_key` and the previous moment
in `before`. Every operation is scoped to a single day, so one shuffle by line and day is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import MINUTE
from batchgauge.functions.signals import clean_spec
from batchgauge.functions.sql import (
    ROWS_THROUGH_CURRENT,
    case_when,
    explode_variants,
    named_columns,
    over,
)
from batchgauge.operators.cells import get_label_columns, get_stations
from batchgauge.operators.presence import (
    cell_exprs,
    get_cell_width,
    build_moments,
    stretches,
)
from batchgauge.operators.standards import select_anchor_candidates
from batchgauge.schemas import FLAGS
from batchgauge.settings import ReportSettings

STATION_KEY = ("line_id", "station")
STATION_DAY_KEY = (*STATION_KEY, "block")


def build_spec_timeline(
    cells: DataFrame, settings: ReportSettings, frame_rows: int = 0
) -> DataFrame:
    """Build a timeline from the output of `build_spec_cells`."""
    station_rows = _explode_stations(
        stretches(
            cells, get_label_columns(cells, settings), MINUTE, frame_rows=frame_rows
        ),
        settings,
    )
    previous_moment = (
        f"lag(struct(bucket, batch_key)) {over(STATION_DAY_KEY, ['second'])}"
    )
    return build_moments(station_rows, STATION_KEY, MINUTE).select(
        "*", *named_columns(before=previous_moment)
    )


def build_anchored_timeline(
    cells: DataFrame,
    records: DataFrame,
    settings: ReportSettings,
    bucket_seconds: int,
    frame_rows: int = 0,
) -> DataFrame:
    """Build a timeline from any cells, with each moment's matching target record, if any, in `anchored`.

    Records are unioned with the cells to avoid the extra shuffle of a join. A bucket that contains a record is split
    into seconds, and the record sorts directly before the sensor row with the same second and spec.
    """
    candidates = select_anchor_candidates(records, settings.spec_pattern).select(
        "line_id",
        *named_columns(
            candidate="struct(station, spec, record)",
            **cell_exprs("second", get_cell_width(bucket_seconds)),
        ),
    )
    combined = cells.unionByName(candidates, allowMissingColumns=True)
    labels = [*get_label_columns(cells, settings), "candidate"]
    station_rows = (
        _explode_stations(
            stretches(combined, labels, bucket_seconds, frame_rows=frame_rows), settings
        )
        .filter("candidate IS NULL OR candidate.station = station")
        .withColumns(
            {
                "spec": F.expr("coalesce(candidate.spec, spec)"),
                "is_sensor": F.expr("candidate IS NULL"),
            }
        )
    )

    window = over(STATION_DAY_KEY, ["second", "spec", "is_sensor"])
    matches_previous = f"lag(second) {window} = second AND lag(spec) {window} = spec"
    return (
        build_moments(
            station_rows,
            STATION_KEY,
            bucket_seconds,
            any_of=[flag for flag in FLAGS if flag in cells.columns],
        )
        .select(
            "*",
            *named_columns(
                anchored=f"CASE WHEN {matches_previous} THEN lag(candidate.record) {window} END",
                before=f"lag(CASE WHEN is_sensor THEN struct(bucket, batch_key) END) IGNORE NULLS {window}",
            ),
        )
        .filter("is_sensor")
    )


def number_daily_runs(timeline: DataFrame, **aggregates: str) -> DataFrame:
    """Number the `run`s of equal `batch_key` within each day, and add any extra running aggregates.

    Gaps and stops do not end a run, and specs are compared with null-safe equality.
    """
    aggregates["run"] = "count_if(before IS NULL OR NOT before.batch_key <=> batch_key)"
    running_window = over(STATION_DAY_KEY, ["second"], ROWS_THROUGH_CURRENT)
    return timeline.select(
        "*",
        *named_columns(
            **{
                name: f"{agg_expr} {running_window}"
                for name, agg_expr in aggregates.items()
            }
        ),
        *named_columns(
            closes_day=f"lead(second) {over(STATION_DAY_KEY, ['second'])} IS NULL"
        ),
    )


def aggregate_daily_runs(numbered_timeline: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per run from `number_daily_runs`, with its time range, row count and any extra aggregates."""
    return numbered_timeline.groupBy(*STATION_DAY_KEY, "run", "spec", "batch_key").agg(
        *named_columns(
            first_second="min(second)",
            last_second="max(last_second)",
            row_count="sum(row_count)",
            closes_day="bool_or(closes_day)",
            **aggregates,
        )
    )


def _explode_stations(df: DataFrame, settings: ReportSettings) -> DataFrame:
    """Explode each stretch into one row per station, with `spec` and `batch_key`. A key change starts a new batch."""
    stations = get_stations(df)
    spec_expr, *split_exprs = (
        case_when("station", {station: f"{station}_{name}" for station in stations})
        for name in ("norm_name", *settings.split_by)
    )
    return (
        df.select(
            "*", explode_variants({"station": f"'{station}'"} for station in stations)
        )
        .select("*", *named_columns(spec=clean_spec(spec_expr, settings.spec_pattern)))
        .select(
            "*",
            *named_columns(
                batch_key=(
                    f"struct(spec, {', '.join(split_exprs)})" if split_exprs else "spec"
                )
            ),
        )
    )
