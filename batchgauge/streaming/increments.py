"""Merge-on-read tables for streaming jobs. Micro-batches append rows by date, and readers merge each key's versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import DAY, epoch_second
from batchgauge.functions.sql import named_columns
from batchgauge.operators.line_starts import DATA_SKIPPING_COLUMNS, LineStarts
from batchgauge.operators.ordered import keep_first
from batchgauge.sources.table import Table, by_date, build_in_predicate

Merge = Callable[[DataFrame], DataFrame]


class IncrementalTable:
    """A merge-on-read table partitioned as `plant_date=<date>/micro_batch=<id>`. Appends never read existing data.

    Args:
        time: Timestamp expression used for date partitioning. It must be the same for all versions of a key.
        merge: Reduces each key's versions to one row. It must be order-independent and accept already merged rows.
        sort_by: Sort order within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        merge: Merge,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._time, self._merge = time, merge
        self.table = Table(
            spark, path, by_date(time) | {"micro_batch": "micro_batch"}, sort_by
        )

    def holds(self, micro_batch: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return self.table.exists and micro_batch <= self.table.notes["micro_batch"]

    def append(self, rows: DataFrame, micro_batch: int, **notes: object) -> None:
        """Commit a micro-batch's rows idempotently, skipping a replay of one that is already committed."""
        if not self.holds(micro_batch):
            self.table.append(
                self._stamped(rows, micro_batch), micro_batch=micro_batch, **notes
            )

    def read(self, where: str = "true", since: date | None = None) -> DataFrame:
        """Return one merged row per key.

        Predicates on `plant_date` or `plant_second` enable data skipping; `where` may also filter on key columns.
        """
        return self._settled(self.table.scan(since).filter(where))

    def since(self, line_starts: LineStarts) -> DataFrame:
        """Return one merged row per key for the given lines, from each line's start time onward."""
        return self._settled(
            line_starts.keep(self.table.scan(line_starts.first_date()))
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Return one merged row per key for the dates present in `rows`.

        The last date is read only from its earliest timestamp in `rows` onward.
        """
        daily_starts = rows.groupBy(*named_columns(**by_date(self._time))).agg(
            *named_columns(second=f"min({epoch_second(self._time)})")
        )
        start_by_date = dict(daily_starts.collect()) or {date.max: 0}
        last_start = max(start_by_date.values())
        time_predicate = f"(plant_second < {last_start - last_start % DAY} OR plant_second >= {last_start})"
        return self.read(
            f"{build_in_predicate('plant_date', start_by_date)} AND {time_predicate}",
            since=min(start_by_date),
        )

    def compact(self) -> list[date]:
        """Compact the closed date partitions to one row per key, in one job, and return their dates.

        A date is closed if it has received rows since its last compaction, but none from the latest micro-batch.
        Late-arriving data simply reopens it.
        """
        if not self.table.exists:
            return []
        latest_batch_id = self.table.notes["micro_batch"]
        compacted_before = self.table.notes.get("compacted_before", 0)
        updated_dates = (
            self.table.scan()
            .filter(f"micro_batch >= {compacted_before}")
            .groupBy("plant_date")
            .max("micro_batch")
        )
        closed_dates = sorted(
            day
            for day, batch_id in updated_dates.collect()
            if batch_id < latest_batch_id
        )
        if closed_dates:
            rows = self._stamped(
                self.read(build_in_predicate("plant_date", closed_dates)),
                latest_batch_id - 1,
            )
            self.table.replace(rows, closed_dates, compacted_before=latest_batch_id)
        return closed_dates

    def _stamped(self, rows: DataFrame, micro_batch: int) -> DataFrame:
        return rows.select(
            "*",
            *named_columns(
                plant_second=epoch_second(self._time), micro_batch=f"{micro_batch}L"
            ),
        )

    def _settled(self, versions: DataFrame) -> DataFrame:
        return self._merge(versions.drop("micro_batch", *DATA_SKIPPING_COLUMNS))


class MergedIncrementalTable(IncrementalTable):
    """An incremental table in which each micro-batch already has one row per key.

    Only dates with rows from multiple micro-batches are merged on read.
    """

    def counted_since(self, line_starts: LineStarts) -> tuple[DataFrame, int]:
        """Return the result of `since` and the row count before merging, without an extra scan."""
        return self._counted(
            line_starts.keep(self.table.scan(line_starts.first_date()))
        )

    def _settled(self, versions: DataFrame) -> DataFrame:
        return self._counted(versions)[0]

    def _counted(self, versions: DataFrame) -> tuple[DataFrame, int]:
        agg_exprs = named_columns(
            is_shared="min(micro_batch) < max(micro_batch)", versions="count(*)"
        )
        daily_stats = versions.groupBy("plant_date").agg(*agg_exprs).collect()
        needs_merge = build_in_predicate(
            "plant_date", [row.plant_date for row in daily_stats if row.is_shared]
        )
        single_batch_df = versions.filter(f"NOT {needs_merge}").drop(
            "micro_batch", *DATA_SKIPPING_COLUMNS
        )
        return super()._settled(versions.filter(needs_merge)).unionByName(
            single_batch_df
        ), sum(row.versions for row in daily_stats)


class RevisionTable(IncrementalTable):
    """An incremental table with upserts: reads return each key's latest version, unless it is a `withdrawn` tombstone.

    The first key column must be the timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(
            spark,
            path,
            keys[0],
            lambda rows: rows.drop("withdrawn"),
            [*keys[1:], keys[0]],
        )
        self._keys = keys

    def restate(
        self,
        rows: DataFrame,
        micro_batch: int,
        line_starts: LineStarts,
        where: str = "true",
        **notes: object,
    ) -> None:
        """Replace existing rows that match `where`, from each line's start time onward. Other lines are unchanged."""
        rows = rows.selectExpr("*", "false AS withdrawn")
        if self.table.exists:
            tombstones = (
                self.since(line_starts)
                .filter(where)
                .selectExpr(*self._keys, "true AS withdrawn")
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.append(rows, micro_batch, **notes)

    def _stamped(self, rows: DataFrame, micro_batch: int) -> DataFrame:
        flagged = (
            rows
            if "withdrawn" in rows.columns
            else rows.selectExpr("*", "false AS withdrawn")
        )
        return super()._stamped(flagged, micro_batch)

    def _settled(self, versions: DataFrame) -> DataFrame:
        latest_versions = keep_first(
            versions, self._keys, ["micro_batch DESC", "withdrawn"]
        )
        return super()._settled(latest_versions.filter("NOT withdrawn"))
