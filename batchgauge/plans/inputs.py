"""Input readers shared by several jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchgauge.operators.batches import build_steady_segments
from batchgauge.operators.capability import build_channel_segments
from batchgauge.operators.integrity import current_batches
from batchgauge.operators.resume import ResumeScan
from batchgauge.operators.standards import target_records
from batchgauge.schemas import CHANNELS, STATIONS
from batchgauge.session import ensure_parallelism
from batchgauge.settings import ReportSettings
from batchgauge.sources.archive import Archive
from batchgauge.sources.payloads import parse_payloads
from batchgauge.sources.plant import read_sensor_frame, read_table
from batchgauge.sources.report_store import ParquetReport


def read_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tag catalog and the line catalog."""
    return read_table(spark, data_dir, "tag_catalog"), read_table(
        spark, data_dir, "line_catalog"
    )


def read_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the feed readings, the tag catalog and the line catalog."""
    return read_table(spark, data_dir, "tag_readings"), *read_catalogs(spark, data_dir)


def read_payloads(
    spark: SparkSession,
    data_dir: str,
    scan: ResumeScan | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read landed or archived payloads, filtered to the `scan` range if given and partitioned for parallel parsing."""
    table_name = "tag_payloads"
    since = scan and scan.sensor_starts.first_date()
    payloads = (
        Archive(spark, archive_dir, table_name).read(since)
        if archive_dir
        else read_table(spark, data_dir, table_name)
    )
    return ensure_parallelism(
        scan.payloads(payloads) if scan else payloads, "payload_id"
    )


def read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the landed payloads, with each validation result in `verdict`."""
    return parse_payloads(
        read_payloads(spark, data_dir), read_table(spark, data_dir, "line_catalog")
    )


def read_records(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Read both stations' target records from `archive_dir` if archived there, falling back to `data_dir`."""

    def read_standards(table_name: str) -> DataFrame:
        archive = archive_dir and Archive(spark, archive_dir, table_name)
        return (
            archive.read(since)
            if archive and archive.table.exists
            else read_table(spark, data_dir, table_name)
        )

    return target_records(
        *(read_standards(f"{station}_standards") for station in STATIONS)
    )


def read_frame(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Read landed or archived sensor rows with all available channels, as input to the report."""
    if archive_dir:
        return Archive(spark, archive_dir, "sensor_samples").read(since)
    return read_sensor_frame(spark, data_dir)


def read_samples(
    spark: SparkSession, data_dir: str, station: str | None = None
) -> DataFrame:
    """Read the sensor archive. If `station` is given, drop the other station's columns."""
    samples = read_table(spark, data_dir, "sensor_samples")
    if station is None:
        return samples
    excluded_prefixes = tuple(f"{other}_" for other in STATIONS if other != station)
    return samples.drop(
        *(column for column in samples.columns if column.startswith(excluded_prefixes))
    )


def read_steady_segments(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings,
    station: str | None = None,
) -> DataFrame:
    """Build trimmed batch segments from the sensor archive."""
    return build_steady_segments(
        read_samples(spark, data_dir, station), read_records(spark, data_dir), settings
    )


def read_channel_segments(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings,
    station: str | None = None,
) -> DataFrame:
    """Build trimmed batch segments per channel, with their limits, from the sensor archive."""
    segments = read_steady_segments(spark, data_dir, settings, station)
    return build_channel_segments(
        segments,
        [name for name in CHANNELS if name.startswith(station or "")],
        settings,
    )


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored report, deduplicated to the latest row per batch."""
    return current_batches(read_table(spark, data_dir, "batch_reports"))


def open_report(spark: SparkSession, data_dir: str, output_dir: str) -> ParquetReport:
    """Open the report in `output_dir`. Reads fall back to the input table `batch_reports` until the first write."""
    return ParquetReport(
        spark,
        f"{output_dir}/batch_reports",
        seed=read_table(spark, data_dir, "batch_reports"),
    )
