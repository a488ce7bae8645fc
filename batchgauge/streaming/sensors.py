"""Streaming jobs that process incoming sensor rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import MINUTE, epoch_second, floor_to, from_epoch_second
from batchgauge.functions.quality import EPSILON, half_tolerance
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import (
    all_not_null,
    double_literal,
    explode_variants,
    named_columns,
)
from batchgauge.operators.batches import number_batches, build_spec_segments
from batchgauge.operators.cells import (
    merge_sensor_cells,
    sensor_cells,
    build_spec_cells,
)
from batchgauge.operators.intervals import IntervalIndex, flatten_intervals
from batchgauge.operators.line_starts import LineStarts
from batchgauge.operators.ordered import collapse_runs
from batchgauge.operators.presence import cell_exprs, first_offset
from batchgauge.operators.timeline import STATION_KEY
from batchgauge.schemas import CHANNELS, FLAGS, SIGNALS, SPEEDS
from batchgauge.session import alongside, repartition_by_row_count, materialize
from batchgauge.settings import DEFAULT_REPORT, RelativeLimits, ReportSettings
from batchgauge.streaming.increments import (
    IncrementalTable,
    Merge,
    MergedIncrementalTable,
    RevisionTable,
)
from batchgauge.streaming.job import StreamJob
from batchgauge.streaming.lines import ChangedLines, build_watermark_expr
from batchgauge.streaming.targets import ArchivedTargets


def open_cell_table(
    spark: SparkSession, path: str, merge_fn: Merge = merge_sensor_cells
) -> IncrementalTable:
    """Open a stream's cell table. Cells must be merged within each micro-batch."""
    return MergedIncrementalTable(
        spark, path, from_epoch_second("cell"), merge_fn, sort_by=["line_id", "cell"]
    )


class TenSecondBuckets(StreamJob):
    """Maintains `buckets`: the earliest row's values per line and bucket, with each flag ORed across the bucket."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: ReportSettings = DEFAULT_REPORT,
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        self.buckets = IncrementalTable(
            spark, f"{output_dir}/buckets", "dt", self._merge, sort_by=["line_id", "dt"]
        )

    def absorb(self, input_df: DataFrame, micro_batch: int) -> None:
        cells = sensor_cells(input_df, self._settings, shared=SPEEDS + FLAGS)
        time_cols = named_columns(
            dt=from_epoch_second(floor_to("cell", self._settings.bucket_seconds)),
            first_dt=from_epoch_second(f"cell + {first_offset('seconds')}"),
        )
        self.buckets.append(
            cells.select(
                "line_id", *time_cols, *SIGNALS, "front_running", "behind_running"
            ),
            micro_batch,
        )

    def result(self) -> DataFrame:
        return self.buckets.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        value_cols = [
            column for column in df.columns if column not in ("line_id", "dt")
        ]
        agg_exprs = {
            name: f"bool_or({name})" if name in FLAGS else f"min_by({name}, first_dt)"
            for name in value_cols
        }
        # The aggregation is sort-based. Repartition first so it sorts only once, with a bounded row count per task.
        return (
            repartition_by_row_count(df, df.count(), "line_id", "dt")
            .groupBy("line_id", "dt")
            .agg(*named_columns(**agg_exprs))
        )


class BatchRuns(StreamJob):
    """Maintains `batch_runs`: one row per batch at each station, with a null `closed_at` for the open batch.

    Each line is re-segmented starting from the batches that contain its new rows. Only those batches are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: ReportSettings = DEFAULT_REPORT,
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        self._cells = open_cell_table(spark, f"{output_dir}/spec_cells")
        self.runs = RevisionTable(
            spark, f"{output_dir}/batch_runs", ["last_dt", *STATION_KEY]
        )

    def absorb(self, input_df: DataFrame, micro_batch: int) -> None:
        new_cells = materialize(build_spec_cells(input_df, self._settings))
        with alongside(self.spark, lambda: self._cells.append(new_cells, micro_batch)):
            changed = ChangedLines(new_cells, MINUTE, self.runs)
            watermarks = changed.marks("first_dt", place=1, mark="first_dt")
        starts = changed.earliest(watermarks, MINUTE)
        is_open = f"(first_dt < {build_watermark_expr(watermarks)}) IS NOT TRUE"
        recomputed_runs = self._cut(*self._cells.counted_since(starts)).filter(is_open)
        self.runs.restate(
            recomputed_runs, micro_batch, starts, is_open, **changed.notes
        )

    def result(self) -> DataFrame:
        return self.runs.read()

    def _cut(self, cells: DataFrame, cell_count: int) -> DataFrame:
        runs = collapse_runs(
            number_batches(
                materialize(
                    build_spec_segments(
                        cells, self._settings, frame_rows=cell_count * MINUTE
                    )
                )
            ),
            STATION_KEY,
            "batch",
            "first_second",
            first_second="min(first_second)",
            last_second="max(last_second)",
            spec="min(spec)",
            row_count="sum(row_count)",
        )
        time_cols = named_columns(
            first_dt=from_epoch_second("first_second"),
            last_dt=from_epoch_second("last_second"),
        )
        return runs.select(
            *STATION_KEY,
            *time_cols,
            "spec",
            "row_count",
            *named_columns(closed_at=from_epoch_second("next_start")),
        )


class OutOfSpecAlerts(StreamJob):
    """Maintains `alerts`: the minutes in which most checked values of a front channel were out of tolerance.

    Unlike the report, this checks each second against the target record whose interval covers it. If several do, the
    one with the latest start takes precedence. State is stored as bitmasks of checked and failed seconds. An alert
    retracted by late data stays in the table with `raised` set to false.

    Args:
        front_standards: Static records, or archives to poll. With archives, each row is checked against the records
            available when it arrives, so a late record does not raise alerts retroactively.
    """

    MIN_CHECKED = 5
    _CHANNELS = tuple(channel for channel in CHANNELS if channel.startswith("front_"))

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        front_standards: DataFrame | ArchivedTargets,
        settings: ReportSettings = DEFAULT_REPORT,
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        is_static = isinstance(front_standards, DataFrame)
        self._targets = (
            self._index_targets(front_standards) if is_static else front_standards
        )
        self._checks = open_cell_table(
            spark, f"{output_dir}/checked_seconds", self._merge
        )
        self.alerts = RevisionTable(
            spark, f"{output_dir}/alerts", ["minute_start", "line_id", "channel"]
        )

    def absorb(self, input_df: DataFrame, micro_batch: int) -> None:
        new_checks = materialize(self._merge(self._check(input_df)))
        self._checks.append(new_checks, micro_batch)
        checks = self._checks.around(new_checks).join(
            new_checks, ["line_id", "cell"], "left_semi"
        )
        channel_exprs = (
            {
                "channel": f"'{channel}'",
                "minute_start": from_epoch_second("cell"),
                "checked_count": f"CAST(bit_count({channel}_checked) AS BIGINT)",
                "failed_count": f"CAST(bit_count({channel}_failed) AS BIGINT)",
            }
            for channel in self._CHANNELS
        )
        # Counts only increase, so a minute below these thresholds cannot have an earlier alert to retract.
        is_eligible = f"checked_count >= {self.MIN_CHECKED} AND 2 * failed_count > {self.MIN_CHECKED}"
        minute_counts = checks.select(
            "line_id", explode_variants(channel_exprs)
        ).filter(is_eligible)
        self.alerts.append(
            minute_counts.selectExpr("*", "2 * failed_count > checked_count AS raised"),
            micro_batch,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("raised").drop("raised")

    @staticmethod
    def _index_targets(front_standards: DataFrame) -> IntervalIndex:
        valid_records = front_standards.filter(
            f"{all_not_null('line_no', 'spec')} AND start_time <= end_time AND std1 > 0 AND std2 > 0"
        )
        intervals = valid_records.select(
            *named_columns(
                line_id="line_no",
                front_norm_name="spec",
                first_second=epoch_second("start_time"),
                last_second=epoch_second("end_time"),
                target="struct(start_time, id, CAST(std1 AS DOUBLE) AS zl, CAST(std2 AS DOUBLE) AS zk)",
            )
        )
        join_keys = ["line_id", "front_norm_name"]
        return IntervalIndex(
            flatten_intervals(intervals, join_keys, "target"), join_keys, grain_bits=10
        )

    def _targets_for(self, samples: DataFrame) -> IntervalIndex:
        if isinstance(self._targets, IntervalIndex):
            return self._targets
        self._targets.reopen()
        starts = LineStarts.of(
            samples.groupBy("line_id").agg(*named_columns(dt="min(dt)")),
            epoch_second("dt"),
        )
        return self._index_targets(self._targets.standards("front", starts))

    def _check(self, samples: DataFrame) -> DataFrame:
        mask_exprs = {}
        for channel in self._CHANNELS:
            metric = channel.split("_")[1]
            rule = self._settings.limit_rule(metric)
            epsilon = double_literal(EPSILON if isinstance(rule, RelativeLimits) else 0)
            is_out_of_spec = f"abs({channel} - target.{metric}) > {half_tolerance(f'target.{metric}', rule)} + {epsilon}"
            mask_exprs[f"{channel}_checked"] = f"if({channel} IS NOT NULL, seconds, 0)"
            mask_exprs[f"{channel}_failed"] = f"if({is_out_of_spec}, seconds, 0)"
        running_samples = samples.filter(
            is_running("front", self._settings.min_speed)
        ).select(
            "*",
            *named_columns(second=epoch_second("dt"), **cell_exprs("second", MINUTE)),
        )
        return (
            self._targets_for(samples)
            .covering(running_samples)
            .select("line_id", "cell", *named_columns(**mask_exprs))
        )

    @staticmethod
    def _merge(checks: DataFrame) -> DataFrame:
        return checks.groupBy("line_id", "cell").agg(
            *named_columns(**{name: f"bit_or({name})" for name in checks.columns[2:]})
        )
