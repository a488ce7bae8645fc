"""Build the batch quality report: one wide row per downstream batch, paired with its upstream batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from batchgauge.functions import quality
from batchgauge.functions.clock import from_epoch_second
from batchgauge.functions.numbers import finite_float
from batchgauge.functions.sql import named_columns
from batchgauge.operators.asof import asof_join
from batchgauge.operators.batches import BATCH_KEY, build_sampled_segments, trim_edges
from batchgauge.operators.capability import (
    bucket_start,
    compute_channel_stats,
    build_channel_segments,
)
from batchgauge.operators.cells import count_rows, get_measured_channels, sensor_cells
from batchgauge.schemas import (
    COUNT_COLUMNS,
    STAT_COLUMNS,
    METRICS,
    REPORT_HEADER_SCHEMA,
    ROLLUPS,
    SIDE_COUNTS,
    SIDE_STATS,
    SIDES,
    STATIONS,
    WRITTEN_REPORT_SCHEMA,
    Schema,
)
from batchgauge.session import materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

REPORT_KEY = ("line_id", "behind_start_datetime")


def quality_report(
    samples_df: DataFrame, records: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Build report rows in `WRITTEN_REPORT_SCHEMA` from sensor samples and `target_records`.

    Duplicate sensor rows count once, input order does not matter, and lines are processed independently.
    """
    stats_df = batch_figures(
        sensor_cells(samples_df, settings), records, settings, count_rows(samples_df)
    )
    return build_report_rows(materialize(stats_df), settings)


def batch_figures(
    cells_df: DataFrame,
    records: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    frame_rows: int = 0,
) -> DataFrame:
    """Aggregate `sensor_cells` output to one row per station and batch, with a stats struct per metric and side."""
    segments_df = trim_edges(
        build_sampled_segments(cells_df, records, settings, frame_rows=frame_rows),
        settings.trim_buckets,
    )
    stats_df = compute_channel_stats(
        build_channel_segments(segments_df, get_measured_channels(cells_df), settings),
        settings,
    )
    fields = ", ".join(
        ("standard", "sample_count", "control_rate", *SIDE_STATS, *SIDE_COUNTS)
    )
    pivot_exprs = {
        f"{metric}_{side}": f"any_value(struct({fields})) FILTER (WHERE metric = '{metric}' AND side = '{side}')"
        for metric, side in product(METRICS, SIDES)
    }
    return (
        stats_df.groupBy(*BATCH_KEY, "spec", "start_datetime", "end_datetime")
        .agg(*named_columns(**pivot_exprs))
        .drop("batch")
    )


def align_batches(
    batches_df: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """As-of join each `behind` batch to the latest `front` batch with the same line and spec.

    The `front` batch must start within the pairing window before the `behind` batch ends, and may match several
    `behind` batches. The input has one row per station and batch, and is read twice. Apart from `line_id` and
    `spec`, each column is returned once per station, prefixed with the station name.
    """
    value_columns = [
        column
        for column in batches_df.columns
        if column not in ("line_id", "station", "spec")
    ]
    front_df, behind_df = (
        batches_df.filter(f"station = '{station}'").selectExpr(
            "line_id",
            "spec",
            *(f"{column} AS {station}_{column}" for column in value_columns),
        )
        for station in STATIONS
    )
    return asof_join(
        behind_df,
        front_df,
        ["line_id", "spec"],
        "behind_end_datetime",
        "front_start_datetime",
        settings.pairing_window,
    )


def find_excluded_batches(
    segments_df: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the batches from `build_sampled_segments` that the report excludes, with their untrimmed time range.

    The `reason` is `never_ran`, `too_short` (no samples left after trimming) or `unpaired` (unmatched `front` batch).
    """

    def trimmed_bound_expr(sample_index: str) -> str:
        second_expr = (
            f"max(get(samples, CAST({sample_index} - samples_before AS INT)).second)"
        )
        return f"CASE WHEN max(batch_samples) > {2 * settings.trim_buckets} THEN {bucket_start(second_expr, settings)} END"

    batches_df = materialize(
        segments_df.groupBy(*BATCH_KEY, "spec").agg(
            *named_columns(
                first_dt=from_epoch_second("min(first_second)"),
                last_dt=from_epoch_second("max(last_second)"),
                running_buckets="max(batch_samples)",
                start_datetime=trimmed_bound_expr(str(settings.trim_buckets)),
                end_datetime=trimmed_bound_expr(
                    f"batch_samples - {settings.trim_buckets} - 1"
                ),
            )
        )
    )
    paired_df = align_batches(
        batches_df.filter("start_datetime IS NOT NULL"), settings
    ).filter("front_batch IS NOT NULL")
    reason_expr = "if(start_datetime IS NOT NULL, 'unpaired', if(running_buckets > 0, 'too_short', 'never_ran'))"
    return (
        batches_df.filter("station = 'front' OR start_datetime IS NULL")
        .join(
            paired_df.selectExpr(
                "line_id", "'front' AS station", "front_batch AS batch"
            ),
            list(BATCH_KEY),
            "left_anti",
        )
        .selectExpr(
            *BATCH_KEY,
            "spec",
            "first_dt",
            "last_dt",
            "running_buckets",
            f"{reason_expr} AS reason",
        )
    )


def build_report_rows(
    stats_df: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Build report rows in `WRITTEN_REPORT_SCHEMA` from stored or materialized `batch_figures` output."""
    column_exprs = {
        "line_id": "line_id",
        "control_rate": "front_zl_op.control_rate",
        "front_norm_name": "CASE WHEN front_start_datetime IS NOT NULL THEN spec END",
        "behind_norm_name": "spec",
    }
    for station in STATIONS:
        column_exprs[f"{station}_start_datetime"] = f"{station}_start_datetime"
        column_exprs[f"{station}_end_datetime"] = f"{station}_end_datetime"
        column_exprs[f"{station}_count"] = f"{station}_zl_op.sample_count"
        for metric in METRICS:
            column_exprs.update(_gauge_exprs(f"{station}_{metric}"))
    return align_batches(stats_df, settings).selectExpr(
        *_report_cast_exprs(column_exprs)
    )


def select_final_weights(report_df: DataFrame) -> DataFrame:
    """Select the report columns populated by the final scale. Unweighed batches have zero counts and null statistics.

    The plant has no target for the final weight, so each batch is evaluated against its own baseline.
    """
    side_suffixes = (
        f"{name}_{side}" for side in SIDES for name in SIDE_STATS + SIDE_COUNTS
    )
    weight_columns = (
        f"behind_zl_{name}" for name in ("standard", *ROLLUPS, *side_suffixes)
    )
    return report_df.select(
        *REPORT_KEY, "behind_norm_name", "behind_count", *weight_columns
    )


def conform_to_report_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast computed rows to `WRITTEN_REPORT_SCHEMA`, with the `keep` columns first.

    Extra columns are dropped and missing ones are added as null. Numbers that overflow the target type become null.
    """
    return df.selectExpr(
        *keep, *_report_cast_exprs({column: column for column in df.columns})
    )


def add_missing_columns(
    df: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Evolve rows to a newer schema, with the `keep` columns first. New columns are null; values are unchanged."""
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name, dtype) != dtype
    ]
    if type_mismatches:
        raise ValueError(f"Columns differ in type: {'; '.join(type_mismatches)}")
    return df.selectExpr(
        *keep,
        *(
            name if name in actual_types else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        ),
    )


def pack_metrics(
    df: DataFrame, leading: Sequence[str] = (), trailing: Sequence[str] = ()
) -> DataFrame:
    """Pack the 84 per-metric columns into two arrays, the compact report format that jobs return.

    `metric_figures` is in `schemas.STAT_COLUMNS` order and `metric_counts` is in `schemas.COUNT_COLUMNS` order.
    """
    return df.selectExpr(
        *leading,
        *REPORT_HEADER_SCHEMA,
        *trailing,
        f"array({', '.join(STAT_COLUMNS)}) AS metric_figures",
        f"array({', '.join(COUNT_COLUMNS)}) AS metric_counts",
    )


def _gauge_exprs(gauge: str) -> dict[str, str]:
    op_col, mc_col = (f"{gauge}_{side}" for side in SIDES)
    return {
        f"{gauge}_standard": f"coalesce({op_col}.standard, {mc_col}.standard)",
        f"{gauge}_cpk_avg": quality.side_average(f"{op_col}.cpk", f"{mc_col}.cpk"),
        f"{gauge}_rate_avg": quality.rounded_rate(
            f"{op_col}.qualified_count + {mc_col}.qualified_count",
            f"{op_col}.valid_count + {mc_col}.valid_count",
        ),
        **{
            f"{gauge}_{name}_{side}": f"{gauge}_{side}.{name}"
            for side in SIDES
            for name in SIDE_STATS + SIDE_COUNTS
        },
    }


def _report_cast_exprs(column_exprs: Mapping[str, str]) -> list[str]:
    def cast_expr(name: str, dtype: str) -> str:
        if name not in column_exprs:
            return f"CAST(NULL AS {dtype})"
        if dtype == "float":
            return finite_float(column_exprs[name])
        return f"{'try_cast' if dtype == 'int' else 'CAST'}({column_exprs[name]} AS {dtype})"

    return [
        f"{cast_expr(name, dtype)} AS {name}"
        for name, dtype in WRITTEN_REPORT_SCHEMA.items()
    ]
