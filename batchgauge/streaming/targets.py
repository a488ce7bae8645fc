"""Read target records that continue to arrive while a stream is running.

A static DataFrame lists its files only once, so a stream using one never sees records added later. Target records
arrive continuously and are often late, because a production run's record includes its end time. Streams therefore poll
the date-partitioned archives, which another job may load concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.sql import named_columns
from batchgauge.operators.line_starts import LineStarts, build_line_bounds_predicate
from batchgauge.operators.standards import (
    ANCHOR_SECOND,
    HAS_TARGET,
    IS_COMPLETE,
    target_records,
)
from batchgauge.schemas import STATIONS, TABLE_SCHEMAS, to_ddl
from batchgauge.sources.archive import Archive

Loads = Mapping[str, int]


class ArchivedTargets:
    """A snapshot of both standards archives in `archive_dir`. An archive that was never loaded reads as empty."""

    def __init__(self, spark: SparkSession, archive_dir: str) -> None:
        self._spark, self._folder = spark, archive_dir
        self.reopen()

    def reopen(self) -> None:
        """Refresh the snapshot to include newly committed loads."""
        self._archives = {
            station: Archive(self._spark, self._folder, f"{station}_standards")
            for station in STATIONS
        }

    @property
    def loads(self) -> Loads:
        """The latest load ID for each station."""
        return {
            station: archive.last_load for station, archive in self._archives.items()
        }

    def standards(self, station: str, starts: LineStarts) -> DataFrame:
        """Read a station's records for the given lines whose start or end time is at or after their line's start.

        Partition listing looks back only by the longest record duration, and files with no matching records are skipped.
        """
        archive = self._archives[station]
        if not archive.table.exists:
            return self._nothing(station)
        pushdown_filter = build_line_bounds_predicate(
            "line_no", starts.seconds, lambda second: f"last_second >= {second}"
        )
        df = archive.read(starts.first_date()).filter(
            f"({pushdown_filter}) AND last_second >= {starts.second('line_no')}"
        )
        return df.select(*TABLE_SCHEMAS[f"{station}_standards"])

    def records(self, starts: LineStarts) -> DataFrame:
        """Return the `standards` of both stations in `target_records` format."""
        return target_records(
            *(self.standards(station, starts) for station in STATIONS)
        )

    def anchors_since(self, *processed_loads: Loads) -> DataFrame | None:
        """Return the `line_id` and anchor `second` of valid records added after each station's oldest processed load.

        Returns None if there are no newer loads, without reading or listing any data files.
        """
        min_load_ids = {
            station: min(load_ids.get(station, 0) for load_ids in processed_loads)
            for station in STATIONS
        }
        if min_load_ids == self.loads:
            return None
        new_standards = (
            (
                archive.added_after(min_load_ids[station])
                if archive.last_load > min_load_ids[station]
                else self._nothing(station)
            )
            for station, archive in self._archives.items()
        )
        valid_records = target_records(*new_standards).filter(
            f"{IS_COMPLETE} AND {HAS_TARGET}"
        )
        return valid_records.select("line_id", *named_columns(second=ANCHOR_SECOND))

    def _nothing(self, station: str) -> DataFrame:
        return self._spark.createDataFrame(
            [], to_ddl(TABLE_SCHEMAS[f"{station}_standards"])
        ).limit(0)
