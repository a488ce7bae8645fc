"""Migrate, audit and repair the stored report."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from batchgauge.operators import integrity
from batchgauge.operators.rebuild import get_line_spans, rebuild_report
from batchgauge.operators.report import (
    REPORT_KEY,
    pack_metrics,
    quality_report,
    add_missing_columns,
)
from batchgauge.plans.inputs import open_report, read_frame, read_records
from batchgauge.schemas import (
    METRICS,
    REPORT_NOTES_SCHEMA,
    ROLLUPS,
    STATIONS,
    STORED_REPORT_SCHEMA,
)
from batchgauge.session import alongside, materialize, resolve_output_dir
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.plant import read_table, table_path
from batchgauge.sources.report_store import BY_MONTH
from batchgauge.sources.table import Table


def report_schema_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union legacy and current report rows into `migrated_reports`, filling missing columns with null.

    Schemas are read from the files, so column type drift fails the job before it writes.
    """
    legacy, current = (
        add_missing_columns(
            spark.read.parquet(table_path(data_dir, name)),
            STORED_REPORT_SCHEMA,
            keep=[f"'{source}' AS source"],
        )
        for source, name in (("legacy", "legacy_reports"), ("current", "batch_reports"))
    )
    table = _open_report_table(
        spark, resolve_output_dir(spark, output_dir), "migrated_reports"
    )
    migrated = table.write(legacy.unionByName(current)).read()
    return pack_metrics(
        migrated, leading=["source", "pk", "id"], trailing=list(REPORT_NOTES_SCHEMA)
    )


def report_rollup_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the eight roll-ups of the legacy rows. Stores the completed rows as `backfilled_reports`."""
    table = _open_report_table(
        spark, resolve_output_dir(spark, output_dir), "backfilled_reports"
    )
    backfilled = table.write(
        integrity.backfill_rollups(read_table(spark, data_dir, "legacy_reports"))
    ).read()
    rollup_columns = (
        f"{station}_{metric}_{rollup}"
        for station, rollup, metric in product(STATIONS, ROLLUPS, METRICS)
    )
    return backfilled.select("pk", "line_id", *rollup_columns)


def report_integrity_audit(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Find stored rows that violate the integrity rules that refresh output satisfies."""
    return integrity.find_rule_violations(
        read_table(spark, data_dir, "batch_reports"), settings
    )


def report_duplicate_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate batches that retried runs wrote twice or in fragments, and return the decision for each row.

    Writes retained rows to `cleaned_reports`, and the rest with their decision to `discarded_reports`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    reports = read_table(spark, data_dir, "batch_reports")
    decisions = materialize(integrity.classify_duplicates(reports))
    classified = reports.join(decisions.drop("line_id"), "pk")
    discarded_table = _open_report_table(spark, output_root, "discarded_reports")
    with alongside(
        spark, lambda: discarded_table.write(classified.filter("decision <> 'keep'"))
    ):
        deduplicated = classified.filter("decision = 'keep'").drop(
            "decision", "kept_pk"
        )
        _open_report_table(spark, output_root, "cleaned_reports").write(deduplicated)
    return decisions


def report_rebuild_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
    archive_dir: str | None = None,
) -> DataFrame:
    """Recompute the history after late readings or corrected targets, and reconcile the stored report with it.

    A refresh never reprocesses older batches. This job replaces, inserts and deletes them, wherever a line has sensor
    rows, in the same `batch_reports` table. It first saves the previous rows to `report_history`, then commits the
    whole report atomically. Returns the new values of replaced and inserted rows, and the old values of deleted rows.

    Args:
        archive_dir: See `incremental_refresh`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    target = open_report(spark, data_dir, output_root)
    samples = read_frame(spark, data_dir, archive_dir)
    with alongside(spark, lambda: get_line_spans(samples)) as (spans_future,):
        recomputed = materialize(
            quality_report(
                samples, read_records(spark, data_dir, archive_dir), settings
            )
        )
    rebuilt = rebuild_report(target.read(), recomputed, spans_future.result())
    version = target.table.version
    previous_rows = rebuilt.former.selectExpr("*", f"{version} AS report_version")
    history = report_history(spark, output_root).replace(previous_rows, [version])
    target.rewrite(rebuilt.report)

    deleted = (
        history.read([version])
        .filter("action = 'delete'")
        .selectExpr("*", "pk AS stored_pk")
    )
    changes = (
        target.read()
        .join(rebuilt.keys, "pk")
        .unionByName(deleted, allowMissingColumns=True)
    )
    return pack_metrics(changes, leading=["action", "stored_pk", "pk", "id"])


def report_history(spark: SparkSession, output_dir: str) -> Table:
    """Open the table of rows replaced or deleted by rebuilds, partitioned by the `report_version` they came from."""
    return Table(
        spark,
        f"{output_dir}/report_history",
        {"report_version": "report_version"},
        REPORT_KEY,
        gather=False,
    )


def _open_report_table(spark: SparkSession, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/{name}", BY_MONTH, sort_by=REPORT_KEY)
