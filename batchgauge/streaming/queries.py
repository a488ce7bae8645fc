"""Entry points that run each streaming job over all available input files.

Reusing an `output_dir` resumes an interrupted run and processes any files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgauge.operators.report import pack_metrics
from batchgauge.plans.archiving import load_archives
from batchgauge.plans.inputs import read_catalogs, read_records
from batchgauge.schemas import STATIONS
from batchgauge.session import (
    SHUFFLE_PARTITIONS,
    get_capped_partition_count,
    resolve_output_dir,
    clone_session,
)
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.plant import read_table
from batchgauge.streaming.feed import LatestTagValues, PayloadIngest, TagWindows
from batchgauge.streaming.files import DEFAULT_FILE_SOURCE, Arrivals
from batchgauge.streaming.reports import LiveReport, ReportUpsert
from batchgauge.streaming.sensors import BatchRuns, OutOfSpecAlerts, TenSecondBuckets
from batchgauge.streaming.targets import ArchivedTargets


def stream_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the batch quality report from incoming sensor rows.

    Args:
        archive_dir: Output directory of `dated_input_archive`. If set, standards are read from it instead of `data_dir`.
    """
    job = _create_live_report(spark, data_dir, output_dir, settings, archive_dir)
    return pack_metrics(
        job.catch_up(arrivals.stream(spark, data_dir, "sensor_samples"))
    )


def stream_archived_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Archive newly landed target records, then refresh the live report with them and any new sensor rows.

    The standards tables only need to contain records that landed since the last run. A record that arrives after its
    batch has closed restates that batch as soon as any line receives new rows.
    """
    output_path = resolve_output_dir(spark, output_dir)
    load_archives(
        spark, [f"{station}_standards" for station in STATIONS], data_dir, output_path
    )
    return stream_report_refresh(
        spark, data_dir, output_path, settings, arrivals, archive_dir=output_path
    )


def stream_report_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the nightly variant of `stream_report_refresh`, which also compacts closed dates to one row per key."""
    job = _create_live_report(spark, data_dir, output_dir, settings, archive_dir)
    job.catch_up(arrivals.stream(spark, data_dir, "sensor_samples"))
    job.compact()
    return pack_metrics(job.result())


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Upsert staged report rows, keyed by line and batch start."""
    job = ReportUpsert(spark, resolve_output_dir(spark, output_dir))
    merged = job.catch_up(arrivals.stream(spark, data_dir, "staged_reports"))
    return pack_metrics(merged, leading=["last_run_id", "version_count"])


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Parse incoming historian payloads into a table of typed readings."""
    job = PayloadIngest(
        spark, resolve_output_dir(spark, output_dir), *read_catalogs(spark, data_dir)
    )
    return job.catch_up(arrivals.stream(spark, data_dir, "tag_payloads"))


def stream_latest_tag_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Track the latest value of each signal on each line."""
    job = LatestTagValues(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "tag_catalog"),
    )
    # Cap shuffle partitions: each has a state store that writes files every micro-batch, and this state is tiny.
    stream_session = clone_session(
        spark, {SHUFFLE_PARTITIONS: str(get_capped_partition_count(spark, per_core=1))}
    )
    return job.catch_up(arrivals.stream(stream_session, data_dir, "tag_readings"))


def stream_tag_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Aggregate each numeric tag over five-minute windows, setting aside very late readings."""
    job = TagWindows(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "tag_catalog"),
    )
    return job.catch_up(arrivals.stream(spark, data_dir, "tag_readings"))


def stream_ten_second_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Downsample incoming sensor rows to the time buckets used for statistics."""
    job = TenSecondBuckets(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(arrivals.stream(spark, data_dir, "sensor_samples"))


def stream_batch_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
) -> DataFrame:
    """Track the closed batches and the currently open batch at each station."""
    job = BatchRuns(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(arrivals.stream(spark, data_dir, "sensor_samples"))


def stream_out_of_spec_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    arrivals: Arrivals = DEFAULT_FILE_SOURCE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each minute in which an upstream channel was mostly out of tolerance."""
    standards = (
        ArchivedTargets(spark, archive_dir)
        if archive_dir
        else read_table(spark, data_dir, "front_standards")
    )
    job = OutOfSpecAlerts(
        spark, resolve_output_dir(spark, output_dir), standards, settings
    )
    return job.catch_up(arrivals.stream(spark, data_dir, "sensor_samples"))


def _create_live_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: ReportSettings,
    archive_dir: str | None,
) -> LiveReport:
    records = (
        ArchivedTargets(spark, archive_dir)
        if archive_dir
        else read_records(spark, data_dir)
    )
    return LiveReport(spark, resolve_output_dir(spark, output_dir), records, settings)
