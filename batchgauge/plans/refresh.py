"""Incremental report refresh: resume each line from its checkpoint, compute new batches and upsert them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.functions.clock import interval, month_of
from batchgauge.functions.sql import named_columns
from batchgauge.operators import merge
from batchgauge.operators import resume as resuming
from batchgauge.operators.presence import get_cell_width
from batchgauge.operators.report import REPORT_KEY, pack_metrics, quality_report
from batchgauge.operators.resume import ReportState, ResumeScan
from batchgauge.operators.standards import IS_COMPLETE
from batchgauge.plans.ingest import build_feed_frame, build_payload_frame
from batchgauge.plans.inputs import (
    open_report,
    read_catalogs,
    read_feed,
    read_frame,
    read_payloads,
    read_records,
)
from batchgauge.schemas import STATIONS, WRITTEN_REPORT_SCHEMA
from batchgauge.session import alongside, materialize, resolve_output_dir
from batchgauge.settings import (
    DEFAULT_REPORT,
    DEFAULT_RESUME,
    RESUME_UNTIL_NOW,
    ReportSettings,
    ResumeSettings,
)
from batchgauge.sources.database import Database, DatabaseReport, read_target_records
from batchgauge.sources.feed import get_unmatched_readings
from batchgauge.sources.historian import (
    DEFAULT_FETCH,
    FetchSettings,
    Source,
    ingest_slices,
    open_landing_table,
    plan_slices,
)
from batchgauge.sources.payloads import parse_payloads
from batchgauge.sources.plant import read_table
from batchgauge.sources.quarantine import Quarantine
from batchgauge.sources.report_store import ParquetReport, ReportStore


def report_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings | None = None,
    target: ReportStore | None = None,
    strict: bool = False,
    historian: Source | None = None,
    standards: Database | None = None,
    fetch: FetchSettings = DEFAULT_FETCH,
    lines: DataFrame | None = None,
    archive_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Run the main job: aggregate each line's new historian payloads into batch rows and upsert them into the report.

    Returns the inserted and updated rows as stored. A rerun with no new data returns no rows.

    Args:
        resume: Time range settings. By default, a historian is read up to the current time and `tag_payloads` up to
            a fixed end time.
        target: Report store. Defaults to `batch_reports` in the output directory, seeded from the input table.
        strict: Fail before writing to the report if any payloads, entries or standards would be quarantined.
        historian: Ingest each line's range from this source into the output directory instead of reading
            `tag_payloads`.
        standards: Read both standards tables from this database instead of the data directory.
        fetch: Historian request settings.
        lines: Subset of the line catalog to refresh.
        archive_dir: Output directory of `dated_input_archive`. Reads are pruned to the dates each line needs.
        compact: After the refresh, compact the small files that frequent runs leave in the landing and quarantine
            tables.
    """
    output_path = resolve_output_dir(spark, output_dir)
    target = target or open_report(spark, data_dir, output_path)
    quarantine = Quarantine(spark, output_path, strict)
    tags, all_lines = read_catalogs(spark, data_dir)
    resume = resume or (RESUME_UNTIL_NOW if historian else DEFAULT_RESUME)
    state, scan = _prepare_resume_scan(
        target, tags, all_lines if lines is None else lines, resume
    )
    if standards:
        records = read_target_records(standards, scan)
    else:
        records = read_records(
            spark, data_dir, archive_dir, scan.record_starts.first_date()
        )

    with alongside(
        spark, lambda: quarantine.add("standards", scan.incomplete_records(records))
    ):
        if historian is None:
            payloads_df = read_payloads(spark, data_dir, scan, archive_dir)
        else:
            payloads_df = ingest_slices(
                plan_slices(scan.ranges()),
                tags,
                historian,
                open_landing_table(spark, output_path),
                fetch,
            )
        parsed_df = parse_payloads(payloads_df, all_lines)
        sensor_df = build_payload_frame(
            parsed_df,
            tags,
            quarantine,
            scan,
            period=get_cell_width(settings.bucket_seconds),
        )
    changes_df = merge_into(
        target, quality_report(sensor_df, scan.target_records(records), settings), state
    )
    if compact:
        quarantine.compact()
        if historian:
            open_landing_table(spark, output_path).compact()
    return read_changed_rows(target, changes_df)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings = DEFAULT_RESUME,
    target: ReportStore | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Refresh the report like `report_refresh_job`, but read the sensor archive from each line's checkpoint onward.

    Args:
        archive_dir: Output directory of `sensor_archive_compaction`, read instead of `sensor_samples`. Reads are
            pruned to the dates each line needs. Standards are also read from it if `dated_input_archive` wrote them
            there.
    """
    target = target or open_report(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    state, scan = _prepare_resume_scan(target, *read_catalogs(spark, data_dir), resume)
    records = scan.target_records(
        read_records(spark, data_dir, archive_dir, scan.record_starts.first_date())
    )
    report_df = quality_report(
        _scan_samples(spark, data_dir, scan, archive_dir), records, settings
    )
    return read_changed_rows(target, merge_into(target, report_df, state))


def refresh_in_database(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings = DEFAULT_RESUME,
    strict: bool = False,
    archive_dir: str | None = None,
) -> DataFrame:
    """Refresh the report like `incremental_refresh`, using the standards and report tables in the plant database.

    Fetches only each line's checkpoint and the records that start in its range. Each changed row includes its line's
    count of complete records per station in that range. Incomplete records are quarantined.
    """
    target = DatabaseReport(database)
    state, scan = _prepare_resume_scan(target, *read_catalogs(spark, data_dir), resume)
    records = read_target_records(database, scan)
    quarantine = Quarantine(spark, resolve_output_dir(spark, output_dir), strict)
    with alongside(
        spark, lambda: quarantine.add("standards", scan.incomplete_records(records))
    ):
        report_df = quality_report(
            _scan_samples(spark, data_dir, scan, archive_dir), records, settings
        )

    count_exprs = {
        f"{station}_records": f"count_if(station = '{station}' AND {IS_COMPLETE})"
        for station in STATIONS
    }
    line_counts_df = records.groupBy("line_id").agg(*named_columns(**count_exprs))
    changes_df = merge_into(target, report_df, state, keep=["line_id"]).join(
        line_counts_df, "line_id", "left"
    )
    return read_changed_rows(
        target, changes_df.drop("line_id").fillna(0, list(count_exprs))
    )


def report_backfill_from_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    strict: bool = False,
) -> DataFrame:
    """Backfill the full report history of new lines from the historian's raw readings.

    Creates the `batch_reports` table and returns all its rows. Restarts are idempotent and insert no duplicates.
    """
    output_path = resolve_output_dir(spark, output_dir)
    target = ParquetReport(spark, f"{output_path}/batch_reports")
    inputs = read_feed(spark, data_dir)
    with alongside(
        spark,
        lambda: Quarantine(spark, output_path, strict).add(
            "readings", get_unmatched_readings(*inputs)
        ),
    ):
        report_df = quality_report(
            build_feed_frame(*inputs), read_records(spark, data_dir), settings
        )
    merge_into(target, report_df)
    return pack_metrics(target.read(), leading=["pk", "id"])


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_REPORT,
    on_time: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Identify the report rows that late-arriving readings would change, as a refresh never reprocesses old batches.

    Compares the report built from on-time readings with the one built from all readings. A row is `changed` if a
    timestamp, spec or count differs. A row whose start time moved appears as both `removed` and `added`.
    """
    readings, tags, lines = read_feed(spark, data_dir)
    records = read_records(spark, data_dir)
    compared_columns = ", ".join(
        name for name, dtype in WRITTEN_REPORT_SCHEMA.items() if dtype != "float"
    )

    def build_report_version(name: str, readings_df: DataFrame) -> DataFrame:
        return quality_report(
            build_feed_frame(readings_df, tags, lines), records, settings
        ).selectExpr(
            *REPORT_KEY,
            f"struct({compared_columns}) AS {name}",
            f"behind_zk_cpk_avg AS {name}_cpk",
        )

    with alongside(spark, lambda: build_report_version("final", readings)) as (
        final_future,
    ):
        early_df = build_report_version(
            "early", readings.filter(f"received_at <= dt + {interval(on_time)}")
        )
    outcome_expr = """CASE
        WHEN early IS NULL THEN 'added'
        WHEN final IS NULL THEN 'removed'
        WHEN early <=> final THEN 'same'
        ELSE 'changed'
    END"""
    return early_df.join(final_future.result(), list(REPORT_KEY), "full").select(
        *REPORT_KEY,
        *named_columns(
            outcome=outcome_expr,
            early_end="early.behind_end_datetime",
            final_end="final.behind_end_datetime",
        ),
        "early_cpk",
        "final_cpk",
    )


def resume_points(
    spark: SparkSession, data_dir: str, resume: ResumeSettings = DEFAULT_RESUME
) -> DataFrame:
    """Return the start time of each line's next run, in plant local time and UTC."""
    checkpoints = resuming.checkpoints(read_table(spark, data_dir, "batch_reports"))
    return resuming.get_resume_points(
        *read_catalogs(spark, data_dir), checkpoints, resume
    )


def resume_sensor_scan(
    spark: SparkSession,
    data_dir: str,
    resume: ResumeSettings = DEFAULT_RESUME,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return the deduplicated archive rows for each line's next run. See `incremental_refresh` for `archive_dir`."""
    scan = ResumeScan(resume_points(spark, data_dir, resume), resume)
    return _scan_samples(spark, data_dir, scan, archive_dir).distinct()


def resume_standards_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: ResumeSettings = DEFAULT_RESUME,
    strict: bool = False,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return both stations' target records for each line's next run, quarantining incomplete ones in that range."""
    scan = ResumeScan(resume_points(spark, data_dir, resume), resume)
    records = read_records(
        spark, data_dir, archive_dir, scan.record_starts.first_date()
    )
    Quarantine(spark, resolve_output_dir(spark, output_dir), strict).add(
        "standards", scan.incomplete_records(records)
    )
    return scan.target_records(records.filter(IS_COMPLETE)).selectExpr(
        "station",
        "id",
        "line_id",
        "start_time AS dt",
        "end_time AS control_end_dt",
        "zl_standard",
        "zk_standard",
        "spec AS norm_name",
    )


def refresh_from_samples(
    target: ReportStore,
    samples: DataFrame,
    records: DataFrame,
    tags: DataFrame,
    lines: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    resume: ResumeSettings = DEFAULT_RESUME,
) -> DataFrame:
    """Run one refresh from sensor samples, resuming from the target's state, and return the `merge_into` result.

    If the samples and records come from `Archive.read`, file scans are pruned to the dates each line needs.
    """
    state, scan = _prepare_resume_scan(target, tags, lines, resume)
    report_df = quality_report(
        scan.sensor_rows(samples), scan.target_records(records), settings
    )
    return merge_into(target, report_df, state)


def merge_into(
    target: ReportStore,
    delivery: DataFrame,
    state: ReportState | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert report rows, one per line and batch start, and return each change's `action`, `pk` and `month`."""
    state = state or target.state()
    changes_df = merge.assign_keys(merge.reconcile(materialize(delivery), state), state)
    target.apply(changes_df)
    return changes_df.select(
        "action", "pk", *named_columns(month=month_of("behind_start_datetime")), *keep
    )


def read_changed_rows(target: ReportStore, changes_df: DataFrame) -> DataFrame:
    """Read back the rows that a merge inserted or updated, without scanning the rest of the target.

    New keys are greater than all existing keys, and at most one row per line is updated.
    """
    min_inserted_pk, updated_pks, months = changes_df.selectExpr(
        "min(if(action = 'insert', pk, NULL))",
        "collect_list(if(action = 'update', pk, NULL))",
        "collect_set(month)",
    ).first()
    upserted_df = (
        target.read(months)
        .filter(F.col("pk").isin(updated_pks) | (F.col("pk") >= min_inserted_pk))
        .join(changes_df, "pk")
    )
    stored_pk_expr = "CASE WHEN action = 'update' THEN pk END AS stored_pk"
    return pack_metrics(
        upserted_df,
        leading=[
            "action",
            stored_pk_expr,
            "pk",
            "id",
            *changes_df.drop("action", "pk", "month").columns,
        ],
    )


def _prepare_resume_scan(
    target: ReportStore, tags: DataFrame, lines: DataFrame, resume: ResumeSettings
) -> tuple[ReportState, ResumeScan]:
    state = target.state()
    return state, ResumeScan(
        resuming.get_resume_points(tags, lines, state.checkpoints, resume), resume
    )


def _scan_samples(
    spark: SparkSession, data_dir: str, scan: ResumeScan, archive_dir: str | None
) -> DataFrame:
    return scan.sensor_rows(
        read_frame(spark, data_dir, archive_dir, scan.sensor_starts.first_date())
    )
