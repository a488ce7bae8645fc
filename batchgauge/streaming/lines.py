"""Determine how far back each production line must be reprocessed when a micro-batch arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import DAY, epoch_second, floor_to, from_epoch_second
from batchgauge.functions.sql import case_when, named_columns, over
from batchgauge.operators.line_starts import LineStarts
from batchgauge.operators.timeline import STATION_KEY
from batchgauge.schemas import STATIONS
from batchgauge.streaming.increments import RevisionTable

# The lookback for a line's latest batches starts at one day and grows by this factor on each iteration.
_WIDENING_FACTOR = 32


class ChangedLines:
    """Tracks the lines changed by a micro-batch and the period of `period_seconds` in which each one's new rows begin.

    Args:
        batches: Stored batches for both stations, partitioned by end date. They must be written with `notes`.
        extra_changes: Additional changes, by `line_id` and `second`. Those outside a line's stored history are ignored.

    Attributes:
        first: The start of each line's history, used to avoid scanning earlier date partitions for a new line.
    """

    def __init__(
        self,
        cells: DataFrame,
        period_seconds: int,
        batches: RevisionTable,
        extra_changes: DataFrame | None = None,
    ) -> None:
        self._batches = batches
        first, last = (
            dict(batches.table.notes.get(key, []))
            for key in ("first_seconds", "last_seconds")
        )
        periods = cells.select(
            "line_id", *named_columns(period=floor_to("cell", period_seconds))
        )
        if extra_changes is not None and first:
            in_stored_range = f"period BETWEEN {LineStarts(first).second()} AND {LineStarts(last).second()}"
            extra_periods = extra_changes.select(
                "line_id", *named_columns(period=floor_to("second", period_seconds))
            )
            periods = periods.union(extra_periods.filter(in_stored_range))
        ranges = (
            periods.groupBy("line_id")
            .agg(*named_columns(start="min(period)", end="max(period)"))
            .collect()
        )
        self._changed = LineStarts({line: start for line, start, _ in ranges})
        self.first = first | {
            line: min(start, first.get(line, start)) for line, start, _ in ranges
        }
        self._last = last | {
            line: max(end, last.get(line, end)) for line, _, end in ranges
        }

    @property
    def notes(self) -> dict[str, list]:
        """Each line's time range, to store as table metadata for the next micro-batch."""
        return {
            "first_seconds": list(self.first.items()),
            "last_seconds": list(self._last.items()),
        }

    def marks(self, start_col: str, place: int, mark: str) -> dict[str, LineStarts]:
        """Return the watermarks of the changed lines, by station.

        A watermark is the `mark` timestamp of the `place`-th latest batch whose `start_col` precedes the new rows.
        """
        watermarks: dict[str, dict[int, int]] = {station: {} for station in STATIONS}
        change_starts, lookback = self._changed.seconds, DAY
        pending_lines = [
            line for line in change_starts if self.first[line] < change_starts[line]
        ]
        while pending_lines:
            candidates = self._batches.since(
                LineStarts(
                    {line: change_starts[line] - lookback for line in pending_lines}
                )
            )
            for line, station, second in (
                candidates.filter(
                    f"{start_col} < {from_epoch_second(self._changed.second())}"
                )
                .select(
                    "*",
                    *named_columns(
                        place=f"row_number() {over(STATION_KEY, [f'{start_col} DESC'])}"
                    ),
                )
                .filter(f"place = {place}")
                .selectExpr(*STATION_KEY, epoch_second(mark))
                .collect()
            ):
                watermarks[station][line] = second
            unresolved = (
                line
                for line in pending_lines
                if not all(line in by_line for by_line in watermarks.values())
            )
            pending_lines = [
                line
                for line in unresolved
                if self.first[line] < change_starts[line] - lookback
            ]
            lookback *= _WIDENING_FACTOR
        return {station: LineStarts(by_line) for station, by_line in watermarks.items()}

    def earliest(
        self, watermarks: dict[str, LineStarts], period_seconds: int = 1
    ) -> LineStarts:
        """Return each changed line's earliest watermark across stations, floored to `period_seconds`.

        Falls back to the start of the line's history if a station has no watermark.
        """
        lines = self._changed.seconds
        seconds = {
            line: min(
                by_line.seconds.get(line, self.first[line])
                for by_line in watermarks.values()
            )
            for line in lines
        }
        return LineStarts(
            {line: second - second % period_seconds for line, second in seconds.items()}
        )


def get_boundary_cells(samples: DataFrame) -> DataFrame:
    """Return each line's first and last sample second as cells. `ChangedLines` only needs these bounds."""
    bounds = samples.groupBy("line_id").agg(
        *named_columns(edges="array(min(dt), max(dt))")
    )
    return bounds.selectExpr("line_id", "explode(edges) AS dt").select(
        "line_id", *named_columns(cell=epoch_second("dt"))
    )


def build_watermark_expr(watermarks: dict[str, LineStarts]) -> str:
    """Build a SQL expression for the watermark timestamp of a row's line and station, or null if there is none."""
    return from_epoch_second(
        case_when(
            "station",
            {station: by_line.second() for station, by_line in watermarks.items()},
        )
    )
