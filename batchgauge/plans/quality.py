"""The batch quality report over the sensor archive, with each step also exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.functions.clock import from_epoch_second
from batchgauge.functions.sql import named_columns
from batchgauge.operators import batches, capability, report
from batchgauge.operators.batches import BATCH_KEY
from batchgauge.operators.capability import CHANNEL_KEY, bucket_start
from batchgauge.operators.cells import sensor_cells, build_spec_cells
from batchgauge.operators.presence import explode_seconds
from batchgauge.plans.inputs import (
    read_channel_segments,
    read_frame,
    read_records,
    read_samples,
    read_steady_segments,
)
from batchgauge.schemas import CHANNELS, FLAGS, SIDE_COUNTS, SPEEDS, STATIONS
from batchgauge.session import materialize, resolve_output_dir
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.table import Table


def batch_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Build one capability row per downstream batch in the archive, paired with its upstream batch.

    Writes the `quality_report` table, sorted by line and batch start.
    """
    report_df = report.quality_report(
        read_frame(spark, data_dir), read_records(spark, data_dir), settings
    )
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/quality_report")
    return report.pack_metrics(
        table.write(report_df.orderBy(*report.REPORT_KEY)).read()
    )


def batch_runs(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the consecutive runs of the same spec per line and station, with their time range and row count."""
    segments = batches.build_spec_segments(
        build_spec_cells(read_samples(spark, data_dir), settings), settings
    )
    return (
        batches.number_batches(materialize(segments))
        .groupBy(*BATCH_KEY, "spec")
        .agg(
            *named_columns(
                first_dt=from_epoch_second("min(first_second)"),
                last_dt=from_epoch_second("max(last_second)"),
                row_count="sum(row_count)",
            )
        )
    )


def front_standards_attach(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return every sensor row with its front batch and the weight and width targets in effect at that second."""
    sensor_rows = explode_seconds(
        batches.explode_samples(
            _load_target_segments(spark, data_dir, "front", settings)
        )
    )
    with_active_target = sensor_rows.withColumn(
        "target", F.expr("CASE WHEN second <= target.expires THEN target END")
    )
    return with_active_target.select(
        "line_id",
        *named_columns(
            dt=from_epoch_second("second"),
            front_batch="batch",
            spec="spec",
            standard_id="target.id",
            front_zl_standard="target.zl_standard",
            front_zk_standard="target.zk_standard",
        ),
    )


def behind_standards_attach(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return every behind batch with the width target of the first record whose midpoint falls within it."""
    first_segments = _load_target_segments(spark, data_dir, "behind", settings).filter(
        "samples_before = 0"
    )
    return first_segments.select(
        "line_id",
        *named_columns(
            behind_batch="batch",
            spec="spec",
            standard_id="inherited.id",
            anchor_dt=from_epoch_second("inherited.second"),
            behind_zk_standard="inherited.zk_standard",
        ),
    )


def resample_ten_seconds(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Downsample the sensor frame to buckets, with targets and batches. A batch is null while its station is idle."""
    samples = read_samples(spark, data_dir)
    cells = sensor_cells(samples, settings, shared=SPEEDS + FLAGS)
    buckets = batches.explode_samples(
        batches.build_sampled_segments(
            cells,
            read_records(spark, data_dir),
            settings,
            keep_idle=True,
            frame_rows=samples.count(),
        )
    )
    target_columns = ["front_zl_standard", "front_zk_standard", "behind_zk_standard"]

    def build_station_exprs(station: str) -> dict[str, str]:
        prefix = f"{station}_"
        return {
            f"{station}_batch": "CASE WHEN running THEN batch END",
            f"{station}_norm_name": "spec",
            **{
                name: name.removeprefix(prefix)
                for name in CHANNELS
                if name.startswith(prefix)
            },
            **{
                name: f"target.{name.removeprefix(prefix)}"
                for name in target_columns
                if name.startswith(prefix)
            },
        }

    front, behind = (
        buckets.filter(f"station = '{station}'").select(
            "line_id", "second", *shared, *named_columns(**build_station_exprs(station))
        )
        for station, shared in zip(STATIONS, (SPEEDS + FLAGS, ()), strict=True)
    )
    return front.join(behind, ["line_id", "second"]).selectExpr(
        "line_id",
        f"{bucket_start('second', settings)} AS dt",
        "front_batch",
        "behind_batch",
        "front_norm_name",
        "behind_norm_name",
        *CHANNELS,
        *SPEEDS,
        *FLAGS,
        *target_columns,
    )


def trimmed_samples(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the steady-state buckets of each batch, by station. All statistics are computed from these samples."""
    return batches.explode_samples(
        read_steady_segments(spark, data_dir, settings)
    ).selectExpr(
        "line_id",
        "station",
        f"{bucket_start('second', settings)} AS dt",
        "batch",
        "sample_no",
        "spec",
        "zl_op",
        "zl_mc",
        "zk_op",
        "zk_mc",
        "target.zl_standard",
        "target.zk_standard",
        "control",
    )


def station_batches(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Summarize each station's trimmed batches: time range, spec, sample count and share under automatic control."""
    return capability.summarize_batches(
        read_steady_segments(spark, data_dir, settings), CHANNELS, settings
    )


def batch_limits(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute the target and limits per batch and metric. A missing target falls back to the batch's measured level."""
    return capability.compute_batch_limits(
        read_steady_segments(spark, data_dir, settings), CHANNELS, settings
    )


def channel_capability(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute the mean, standard deviation, Cp, Ca and Cpk per batch and channel."""
    return _load_channel_stats(spark, data_dir, settings).select(
        *CHANNEL_KEY, "mean", "sigma", "cp", "ca", "cpk"
    )


def channel_conformance(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute in-spec, high, low and valid sample counts and the pass rate over pairs, per batch and channel."""
    return _load_channel_stats(spark, data_dir, settings).select(
        *CHANNEL_KEY, *SIDE_COUNTS, "rate"
    )


def side_rollups(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Roll up the operator side and drive side into one Cpk and one pass rate per batch and metric."""
    return capability.compute_side_rollups(
        _load_channel_stats(spark, data_dir, settings)
    )


def batch_alignment(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Match each downstream batch to the upstream batch that fed it, if any."""
    return report.align_batches(
        materialize(station_batches(spark, data_dir, settings)), settings
    ).select(
        "line_id",
        "behind_batch",
        "spec",
        "behind_start_datetime",
        "behind_end_datetime",
        "front_batch",
        "front_start_datetime",
        "front_end_datetime",
    )


def unreported_batches(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the batches excluded from the report, with the reason for each."""
    samples = read_samples(spark, data_dir).drop(*CHANNELS)
    cells = sensor_cells(samples, settings, shared=())
    empty_records = read_records(spark, data_dir).limit(0)
    segments = batches.build_sampled_segments(
        cells, empty_records, settings, frame_rows=samples.count()
    )
    return report.find_excluded_batches(segments, settings)


def _load_channel_stats(
    spark: SparkSession, data_dir: str, settings: ReportSettings
) -> DataFrame:
    return capability.compute_channel_stats(
        read_channel_segments(spark, data_dir, settings), settings
    )


def _load_target_segments(
    spark: SparkSession, data_dir: str, station: str, settings: ReportSettings
) -> DataFrame:
    cells = build_spec_cells(read_samples(spark, data_dir, station), settings)
    return batches.build_target_segments(
        cells, read_records(spark, data_dir).filter(f"station = '{station}'"), settings
    )
