"""Load landed input into date-partitioned archives, and refresh the report from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.sql import named_columns
from batchgauge.plans.refresh import incremental_refresh, report_refresh_job
from batchgauge.schemas import STATIONS
from batchgauge.session import alongside, resolve_output_dir
from batchgauge.settings import (
    DEFAULT_REPORT,
    DEFAULT_RESUME,
    ReportSettings,
    ResumeSettings,
)
from batchgauge.sources.archive import Archive
from batchgauge.sources.plant import read_sensor_frame, read_table
from batchgauge.sources.report_store import ReportStore

_STANDARDS_TABLES = tuple(f"{station}_standards" for station in STATIONS)

# The line, start time, end time and text columns of each table.
_INVENTORY_COLUMNS = {
    "tag_payloads": ("line_code", "slice_start", "slice_end", "payload"),
    **dict.fromkeys(_STANDARDS_TABLES, ("line_no", "start_time", "end_time", "spec")),
}


def dated_input_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Append landed payloads and target records to date-partitioned archives, and summarize each by line and date.

    Rows are stored unchanged, including malformed ones, and deduplicated by id, so later loads append only new rows.
    Pass the output directory to a refresh as its `archive_dir`.

    Args:
        compact: Also compact small files in date partitions written by several loads, except those that the latest
            load wrote to.
    """
    archives = load_archives(
        spark,
        list(_INVENTORY_COLUMNS),
        data_dir,
        resolve_output_dir(spark, output_dir),
        compact,
    )
    return reduce(
        DataFrame.union, map(_summarize_archive, _INVENTORY_COLUMNS, archives)
    )


def archived_payload_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings = DEFAULT_RESUME,
    target: ReportStore | None = None,
    strict: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Archive landed payloads and target records, then run `report_refresh_job` on the archives.

    This is the scheduled job. `data_dir` only needs the data landed since the last run, because the lookback is read
    from the archives.
    """
    output_root = resolve_output_dir(spark, output_dir)
    load_archives(
        spark, ["tag_payloads", *_STANDARDS_TABLES], data_dir, output_root, compact
    )
    refresh = partial(report_refresh_job, archive_dir=output_root, compact=compact)
    return refresh(spark, data_dir, output_root, settings, resume, target, strict)


def archived_sensor_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings = DEFAULT_RESUME,
    target: ReportStore | None = None,
    compact: bool = False,
) -> DataFrame:
    """Like `archived_payload_refresh`, but archive landed sensor rows and run `incremental_refresh`."""
    output_root = resolve_output_dir(spark, output_dir)
    load_archives(
        spark, ["sensor_samples", *_STANDARDS_TABLES], data_dir, output_root, compact
    )
    return incremental_refresh(
        spark, data_dir, output_root, settings, resume, target, archive_dir=output_root
    )


def load_archives(
    spark: SparkSession,
    names: Sequence[str],
    data_dir: str,
    folder: str,
    compact: bool = False,
) -> list[Archive]:
    """Append the named input tables to their archives in `folder` concurrently."""

    def load_archive(name: str) -> Archive:
        df = (
            read_sensor_frame(spark, data_dir)
            if name == "sensor_samples"
            else read_table(spark, data_dir, name)
        )
        archive = Archive(spark, folder, name).add(df)
        if compact:
            archive.table.compact()
        return archive

    with alongside(spark, *(partial(load_archive, name) for name in names)) as futures:
        return [future.result() for future in futures]


def _summarize_archive(name: str, archive: Archive) -> DataFrame:
    line_col, start_col, end_col, text_col = _INVENTORY_COLUMNS[name]
    group_keys = named_columns(
        source=f"'{name}'",
        line=f"CAST({line_col} AS STRING)",
        archive_date="plant_date",
    )
    aggregates = named_columns(
        row_count="count(*)",
        first_start=f"min({start_col})",
        last_start=f"max({start_col})",
        last_end=f"max({end_col})",
        text_bytes=f"sum(coalesce(octet_length({text_col}), 0))",
    )
    return archive.read().groupBy(*group_keys).agg(*aggregates)
