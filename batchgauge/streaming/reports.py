"""Streaming jobs that incrementally maintain report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import from_epoch_second
from batchgauge.functions.sql import named_columns
from batchgauge.operators.cells import sensor_cells
from batchgauge.operators.line_starts import LineStarts, build_line_bounds_predicate
from batchgauge.operators.merge import distinct_versions
from batchgauge.operators.presence import get_cell_width
from batchgauge.operators.replay import latest_values
from batchgauge.operators.report import (
    REPORT_KEY,
    batch_figures,
    conform_to_report_schema,
    build_report_rows,
)
from batchgauge.operators.standards import ANCHOR_SECOND
from batchgauge.operators.timeline import STATION_KEY
from batchgauge.schemas import WRITTEN_REPORT_SCHEMA
from batchgauge.session import alongside, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.streaming.increments import IncrementalTable, RevisionTable
from batchgauge.streaming.job import StreamJob
from batchgauge.streaming.lines import (
    ChangedLines,
    get_boundary_cells,
    build_watermark_expr,
)
from batchgauge.streaming.sensors import open_cell_table
from batchgauge.streaming.targets import ArchivedTargets


class LiveReport(StreamJob):
    """Maintains the `quality_report` table to match a full recompute over all sensor rows, including open batches.

    A production batch's trim, target and limits depend on all of its rows, so its statistics cannot be computed with a
    running aggregate. Instead, each micro-batch recomputes its lines after the last batch the new rows cannot affect.
    This usually covers only the open batch, but goes further back for late data. The recomputed batches are appended
    and their previous rows are retracted.

    Args:
        records: Static `target_records`, or archives to poll. A newly archived record is treated as a late row at its
            anchor time, so the next micro-batch restates the affected batch, regardless of which lines it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        records: DataFrame | ArchivedTargets,
        settings: ReportSettings = DEFAULT_REPORT,
    ) -> None:
        super().__init__(spark, output_dir)
        self._records, self._settings = records, settings
        self._cells = open_cell_table(spark, f"{output_dir}/sensor_cells")
        self._figures = RevisionTable(
            spark, f"{output_dir}/batch_figures", ["end_datetime", *STATION_KEY]
        )
        self.report = RevisionTable(
            spark, f"{output_dir}/quality_report", ["behind_end_datetime", "line_id"]
        )

    def absorb(self, input_df: DataFrame, micro_batch: int) -> None:
        settings = self._settings
        new_cells = sensor_cells(input_df, self._settings)
        with alongside(self.spark, lambda: self._cells.append(new_cells, micro_batch)):
            new_anchors, load_ids = self._new_targets()
            changed = ChangedLines(
                get_boundary_cells(input_df),
                settings.bucket_seconds,
                self._figures,
                new_anchors,
            )
            # The latest batch starting before the new rows may still be open, so use the end of the one before it.
            watermarks = changed.marks("start_datetime", place=2, mark="end_datetime")
        starts = changed.earliest(watermarks)
        is_open = f"(start_datetime <= {build_watermark_expr(watermarks)}) IS NOT TRUE"

        cells, cell_count = self._cells.counted_since(starts)
        estimated_rows = cell_count * get_cell_width(settings.bucket_seconds)
        stats = batch_figures(
            cells, self._records_from(starts), settings, estimated_rows
        ).filter(is_open)
        if self._figures.table.exists:
            pairing_candidates = self._figures.since(
                starts.earlier(settings.pairing_window)
            )
            stats = stats.unionByName(pairing_candidates.filter(f"NOT {is_open}"))
        stats = materialize(stats)

        def write_stats() -> None:
            self._figures.restate(
                stats.filter(is_open),
                micro_batch,
                starts,
                is_open,
                loads=load_ids,
                **changed.notes,
            )

        is_final = " AND ".join(
            f"behind_end_datetime <= {from_epoch_second(ends.second())}"
            for ends in watermarks.values()
        )
        may_change = f"({is_final}) IS NOT TRUE"
        with alongside(self.spark, write_stats):
            report_rows = build_report_rows(stats, settings).filter(may_change)
            self.report.restate(
                report_rows, micro_batch, starts, may_change, loads=load_ids
            )

    def result(self) -> DataFrame:
        return self.report.read()

    def _new_targets(self) -> tuple[DataFrame | None, dict[str, int]]:
        """Return the anchors of unprocessed target records and the load IDs to commit once they are applied."""
        if isinstance(self._records, DataFrame):
            return None, {}
        self._records.reopen()
        # Each table tracks its own load IDs: the job may stop between the two commits, and a load may land before replay.
        processed_loads = (
            output.table.notes.get("loads", {})
            for output in (self._figures, self.report)
        )
        return self._records.anchors_since(*processed_loads), dict(self._records.loads)

    def _records_from(self, starts: LineStarts) -> DataFrame:
        """Return records anchored at or after their line's start. An anchor lies between `start_time` and `end_time`."""

        def build_time_predicate(second: int) -> str:
            return f"(start_time >= {from_epoch_second(second)} OR end_time >= {from_epoch_second(second)})"

        records = (
            self._records
            if isinstance(self._records, DataFrame)
            else self._records.records(starts)
        )
        pushdown_filter = build_line_bounds_predicate(
            "line_id", starts.seconds, build_time_predicate
        )
        return records.filter(
            f"({pushdown_filter}) AND {ANCHOR_SECOND} >= {starts.second()}"
        )


class ReportUpsert(StreamJob):
    """Upserts recomputed batch rows into `merged_reports`, keyed by line and batch start. Nulls never overwrite values.

    Each column takes its value from the latest run in which it is non-null. All versions are retained, so a
    late-arriving run only fills columns that are null in every newer run.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        start_col = "behind_start_datetime"
        self._versions = IncrementalTable(
            spark, f"{output_dir}/report_versions", start_col, distinct_versions
        )
        self.report = RevisionTable(
            spark, f"{output_dir}/merged_reports", [start_col, "line_id"]
        )

    def absorb(self, input_df: DataFrame, micro_batch: int) -> None:
        self._versions.append(
            conform_to_report_schema(input_df, keep=["run_id"]), micro_batch
        )
        merged = (
            self._versions.around(input_df)
            .join(
                input_df.select(*REPORT_KEY).distinct(), list(REPORT_KEY), "left_semi"
            )
            .groupBy(*REPORT_KEY)
            .agg(
                *named_columns(
                    last_run_id="max(run_id)",
                    version_count="count(*)",
                    **latest_values(),
                )
            )
        )
        self.report.append(
            merged.selectExpr("last_run_id", "version_count", *WRITTEN_REPORT_SCHEMA),
            micro_batch,
        )

    def result(self) -> DataFrame:
        return self.report.read()
