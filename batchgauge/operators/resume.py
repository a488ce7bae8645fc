"""Find each line's resume point and read the inputs incrementally from there."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from batchgauge.functions.clock import (
    epoch_second,
    plant_time_literal,
    to_utc,
    from_epoch_second,
)
from batchgauge.functions.sql import all_not_null, named_columns, text
from batchgauge.operators.line_starts import (
    DATA_SKIPPING_COLUMNS,
    LineStarts,
    build_line_bounds_predicate,
    prune_slices,
    time_filter,
)
from batchgauge.operators.standards import IS_COMPLETE
from batchgauge.session import (
    SIZE_IN_BYTES_EXPR,
    broadcast_if_small,
    materialize_with_metrics,
)
from batchgauge.settings import DEFAULT_RESUME, ResumeSettings

# Only a row with both `behind` timestamps can be a checkpoint.
PK_IF_TIMESTAMPED = f"CASE WHEN {all_not_null('behind_start_datetime', 'behind_end_datetime')} THEN pk END"


@dataclass(frozen=True)
class ReportState:
    """The state a refresh needs from the stored report, computed in a single pass."""

    checkpoints: DataFrame
    last_pk: int

    @classmethod
    def of(cls, report_df: DataFrame) -> ReportState:
        """Build the state from a report: a lookup table of per-line `checkpoints` and the highest `pk` in use."""
        checkpoints_df, (size_bytes, last_pk) = materialize_with_metrics(
            checkpoints(report_df), SIZE_IN_BYTES_EXPR, "greatest(max(last_pk), 0)"
        )
        return cls(broadcast_if_small(checkpoints_df, size_bytes), last_pk)


def checkpoints(report_df: DataFrame) -> DataFrame:
    """Return each line's `last_pk` and checkpoint: the last stored row that has both `behind` timestamps, if any.

    The checkpoint is chosen by highest `pk`, so it is not necessarily the latest batch.
    """
    return report_df.groupBy("line_id").agg(
        *named_columns(
            last_pk="max(pk)",
            checkpoint_pk=f"max({PK_IF_TIMESTAMPED})",
            checkpoint_start=f"max_by(behind_start_datetime, {PK_IF_TIMESTAMPED})",
            checkpoint_end=f"max_by(behind_end_datetime, {PK_IF_TIMESTAMPED})",
            checkpoint_spec=f"max_by(behind_norm_name, {PK_IF_TIMESTAMPED})",
        )
    )


def get_resume_points(
    tags: DataFrame,
    lines: DataFrame,
    checkpoints_df: DataFrame,
    settings: ResumeSettings = DEFAULT_RESUME,
) -> DataFrame:
    """Return each tagged line with its checkpoint. A line resumes at that batch's start, as the batch may still grow."""
    default_start = plant_time_literal(settings.default_start, settings.plant_zone)
    return (
        lines.join(tags, "line_code", "left_semi")
        .select("line_id", "line_code")
        .join(checkpoints_df.drop("last_pk"), "line_id", "left")
        .select(
            "*",
            *named_columns(
                resume_at=f"coalesce(checkpoint_start, {default_start})",
                resume_utc=to_utc("resume_at", settings.plant_zone),
            ),
        )
    )


class ResumeScan:
    """Filters tables to each line's time range, from its resume point minus a lookback to the end of the run.

    The run ends at `settings.end` or the current time, whichever is earlier. Expects `get_resume_points` output with
    one row per catalogued line. On archived data the same filters prune files, so a new line only adds a scan of its
    own history.
    """

    def __init__(
        self, resume_points_df: DataFrame, settings: ResumeSettings = DEFAULT_RESUME
    ) -> None:
        self._spark = resume_points_df.sparkSession
        now = settings.now or datetime.now(UTC).replace(microsecond=0)
        end_literals = ", ".join(
            plant_time_literal(timestamp, settings.plant_zone)
            for timestamp in (settings.end or now, now)
        )
        rows = resume_points_df.selectExpr(
            "line_id",
            "line_code",
            *map(epoch_second, ("resume_at", f"least({end_literals})")),
        ).collect()
        resume_at = LineStarts({line_id: second for line_id, _, second, _ in rows})
        self.sensor_starts = resume_at.earlier(settings.sensor_lookback)
        self.record_starts = resume_at.earlier(settings.standards_lookback)
        self.end_second = rows[0][-1] if rows else 0
        self._end = from_epoch_second(f"{self.end_second}L")
        latest_first = sorted(rows, key=lambda row: -row[2])
        self.payload_starts = {
            text(line_code): self.sensor_starts.seconds[line_id]
            for line_id, line_code, *_ in latest_first
        }

    def ranges(self) -> DataFrame:
        """Return the inclusive `range_start` and `range_end` per `line_code`, for querying the historian."""
        line_starts_df = self._spark.range(1).selectExpr(
            f"explode({self._start_map()}) AS (line_code, second)"
        )
        range_end_expr = from_epoch_second(f"{self.end_second - 1}L")
        return line_starts_df.select(
            "line_code",
            *named_columns(
                range_start=from_epoch_second("second"), range_end=range_end_expr
            ),
        )

    def sensor_rows(self, df: DataFrame) -> DataFrame:
        """Filter stored sensor rows to each line's range by `line_id` and `dt`."""
        return self._up_to_end(self.sensor_starts.keep(df, "dt"), "dt")

    def readings(self, df: DataFrame) -> DataFrame:
        """Filter decoded readings to each line's range. They have no data source to push predicates down to."""
        return df.filter(
            f"dt >= {from_epoch_second(self.sensor_starts.second())} AND dt < {self._end}"
        )

    def target_records(self, records: DataFrame) -> DataFrame:
        """Filter target records by start time only. Earlier records are dropped even if they are still in effect."""
        return self._up_to_end(
            self.record_starts.keep(records, "start_time"), "start_time"
        )

    def incomplete_records(self, records: DataFrame) -> DataFrame:
        """Return incomplete records that are in range, or that might be because their line or start time is null."""
        incomplete_df = records.filter(f"NOT {IS_COMPLETE}").selectExpr(
            "*", "'incomplete' AS verdict"
        )
        columns = records.columns
        earliest_start = min(self.record_starts.seconds.values(), default=0)
        missing_start_df = incomplete_df.filter(
            f"{'plant_date' if 'plant_date' in columns else 'start_time'} IS NULL"
        )
        missing_line_df = incomplete_df.filter(
            f"line_id IS NULL AND {time_filter(columns, 'start_time', '>=', earliest_start)}"
        )
        missing_key_df = missing_start_df.drop(*DATA_SKIPPING_COLUMNS).unionByName(
            self._up_to_end(missing_line_df, "start_time")
        )
        return self.target_records(incomplete_df).unionByName(missing_key_df)

    def payloads(self, payloads_df: DataFrame) -> DataFrame:
        """Keep payloads whose slice overlaps their line's range, or any line's range if their line is unknown."""
        starts = self.payload_starts
        if not starts:
            return payloads_df.filter("false")
        if "line_key" in payloads_df.columns:
            payloads_df = prune_slices(
                payloads_df, starts, other_lines=min(starts.values())
            )

        def overlap_predicate(start_second: int | str) -> str:
            return f"(slice_end >= {from_epoch_second(start_second)} OR slice_start >= {from_epoch_second(start_second)})"

        unknown_line_predicate = f"line_code NOT IN ({', '.join(starts)}) AND {overlap_predicate(min(starts.values()))}"
        exact_predicate = overlap_predicate(
            f"try_element_at({self._start_map()}, line_code)"
        )
        known_line_predicate = f"({build_line_bounds_predicate('line_code', starts, overlap_predicate)}) AND {exact_predicate}"
        return self._up_to_end(
            payloads_df.filter(f"{known_line_predicate} OR {unknown_line_predicate}"),
            "slice_start",
        )

    def spans(self, spans_df: DataFrame) -> DataFrame:
        """Clip epoch-second spans, in the format `densify` expects, to their line's range."""
        start_expr = self.sensor_starts.second()
        return spans_df.filter(f"{start_expr} IS NOT NULL").select(
            "line_id",
            *named_columns(
                first_second=f"greatest(first_second, {start_expr})",
                last_second=f"least(last_second, {self.end_second - 1}L)",
            ),
        )

    def _up_to_end(self, df: DataFrame, time_col: str) -> DataFrame:
        partition_predicate = (
            time_filter(df.columns, None, "<=", self.end_second - 1) or "true"
        )
        return df.filter(f"{time_col} < {self._end} AND {partition_predicate}").drop(
            *DATA_SKIPPING_COLUMNS
        )

    def _start_map(self) -> str:
        map_entries = ", ".join(
            f"{line_code}, {second}L"
            for line_code, second in self.payload_starts.items()
        )
        return f"CAST(map({map_entries}) AS map<string, bigint>)"
