"""Date-partitioned archives of the growing input tables, so that a run reads only the dates it needs.

Spark's Parquet reader does not push down `timestamp_ntz` filters, so reading the last few hours of a plain table
takes a full scan. An archive adds columns for partition pruning and data skipping, and `ResumeScan` filters on them
when present:

    plant_date     Partition column: the row's date. Records with no start time go in the null partition.
    line_id        Partition column: a sensor row's line.
    line_key       Partition column: a payload's line, hashed because line codes can be arbitrary strings. Lines in
                   a large load share one partition; see `SliceTable`.
    last_date      Partition column: the last date covered by a payload's slice.
    plant_second   A record's start time in epoch seconds. There are too few records per day to partition by line,
                   so they are sorted by line, and Parquet statistics skip the lines that do not need that day.
    last_second    The later of a record's start and end in epoch seconds, for streams, which need all active records.
    load           Sequence number of the load that wrote a record. Preserved by compaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.functions.clock import epoch_second
from batchgauge.functions.sql import named_columns
from batchgauge.operators.ordered import keep_first
from batchgauge.schemas import STATIONS
from batchgauge.session import repartition_by_row_count, prepare_lookup_table
from batchgauge.sources.slices import BY_SLICE, SLICE_ORDER, SliceTable
from batchgauge.sources.table import BY_LINE, Table, by_date, build_in_predicate

BY_DATE_AND_LINE = by_date("dt") | BY_LINE


@dataclass(frozen=True)
class _Layout:
    folder: str
    keys: Sequence[str]
    partition_by: Mapping[str, str]
    sort_by: Sequence[str]
    derived: Mapping[str, str] = field(default_factory=dict)
    days_spanned: str | None = None
    numbers_loads: bool = False
    bounded_folders: bool = False
    table: type[Table] = Table


_SLICE_DAYS = "date_diff({last_date}, {plant_date})".format(**BY_SLICE)
_LATEST_TIME_EXPR = "greatest(start_time, end_time)"
_STANDARDS_LAYOUT_ARGS = {
    "keys": ["id"],
    "partition_by": by_date("start_time"),
    "sort_by": ["line_no", "start_time"],
    "derived": {
        "plant_second": epoch_second("start_time"),
        "last_second": epoch_second(_LATEST_TIME_EXPR),
    },
    "days_spanned": f"date_diff(CAST({_LATEST_TIME_EXPR} AS DATE), CAST(start_time AS DATE))",
    "numbers_loads": True,
}
_LAYOUTS = {
    "sensor_samples": _Layout(
        "sensor_archive",
        ["line_id", "dt"],
        BY_DATE_AND_LINE,
        ["dt"],
        bounded_folders=True,
    ),
    "tag_payloads": _Layout(
        "payload_archive",
        ["payload_id"],
        BY_SLICE,
        SLICE_ORDER,
        days_spanned=_SLICE_DAYS,
        table=SliceTable,
    ),
    **{
        f"{station}_standards": _Layout(
            f"{station}_standards_archive", **_STANDARDS_LAYOUT_ARGS
        )
        for station in STATIONS
    },
}


class Archive:
    """Archive of `sensor_samples`, `tag_payloads` or either standards table, stored under `archive_dir`."""

    def __init__(self, spark: SparkSession, archive_dir: str, name: str) -> None:
        self._layout = layout = _LAYOUTS[name]
        self.table = layout.table(
            spark, f"{archive_dir}/{layout.folder}", layout.partition_by, layout.sort_by
        )

    @property
    def last_load(self) -> int:
        """The high-water mark for `load`: no stored record exceeds it, and all future loads will."""
        return self.table.last_write

    def read(self, since: date | None = None) -> DataFrame:
        """Read the archive, including its data-skipping columns. Rows that end before `since` may be pruned."""
        days_spanned = self.table.notes.get("days_spanned", 0)
        return self.table.scan(
            since and date.fromordinal(max(1, since.toordinal() - days_spanned))
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows from `start_date` to `end_date`, inclusive."""
        return self.table.scan(start_date).filter(
            F.col("plant_date").between(start_date, end_date)
        )

    def undated(self) -> DataFrame:
        """Return the records with a null start time."""
        return self.table.scan(date.max).filter("plant_date IS NULL")

    def added_after(self, load_id: int) -> DataFrame:
        """Return the records of any date added after a given `last_load` value, without opening older files."""
        return self.table.scan(after_write=load_id).filter(F.col("load") > load_id)

    def add(self, rows: DataFrame) -> Archive:
        """Append the rows whose key is not yet stored. Loads may overlap, repeat or restart, in any order.

        Existing keys are read only for the dates in the load, and full rows are shuffled only for dates with new keys.
        """
        keys = list(self._layout.keys)
        layout = self._layout
        table = self.table
        new_df = rows
        if table.exists:
            dates = table.periods_of(
                rows.join(table.read(table.periods_of(rows)), keys, "left_anti")
            )
            if not dates:
                return self
            candidates_df = rows.filter(
                build_in_predicate(layout.partition_by["plant_date"], dates)
            )
            new_df = candidates_df.join(table.read(dates), keys, "left_anti")
        table.append(
            self._with_derived(self._once(new_df, keys)),
            gathered=layout.bounded_folders,
            **self._notes(rows),
        )
        return self

    def replace(self, rows: DataFrame) -> Archive:
        """Deduplicate `rows` and overwrite only the partitions they belong to, such as one line and date."""
        dates = self.table.periods_of(rows)
        partition_by = self._layout.partition_by
        output_df = self._with_derived(rows)
        if self.table.exists:
            partition_key = F.expr(
                f"struct({', '.join(f'{expr} AS {name}' for name, expr in partition_by.items())})"
            )
            overwritten_partitions_df = prepare_lookup_table(
                rows.select(partition_key.alias("folder")).distinct()
            )
            retained_df = (
                self.table.read(dates)
                .withColumn("folder", partition_key)
                .join(overwritten_partitions_df, "folder", "left_anti")
            )
            output_df = output_df.unionByName(
                retained_df.drop("folder"), allowMissingColumns=True
            )
        self.table.replace(
            self._once(output_df),
            dates,
            gathered=self._layout.bounded_folders,
            **self._notes(output_df),
        )
        return self

    def _once(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by `keys`, or by all columns if no keys are given.

        A sensor partition covers one line and date, so its size is bounded by the seconds in a day. One shuffle on
        the partition columns therefore serves both deduplication and the write.
        """
        if not self._layout.bounded_folders:
            return keep_first(rows, keys, keys) if keys else rows.distinct()
        partition_by = self._layout.partition_by
        keyed_df = rows.withColumns(
            {name: F.expr(expr) for name, expr in partition_by.items()}
        )
        repartitioned_df = repartition_by_row_count(
            keyed_df, rows.count(), *partition_by
        )
        deduplicated_df = (
            keep_first(
                repartitioned_df, list(dict.fromkeys([*partition_by, *keys])), keys
            )
            if keys
            else repartitioned_df.distinct()
        )
        return deduplicated_df.select(*rows.columns)

    def _notes(self, rows: DataFrame) -> dict[str, int]:
        """Return table metadata for read lookback: the maximum days between a row's partition date and its end."""
        if self._layout.days_spanned is None:
            return {}
        max_span_expr = f"greatest(max({self._layout.days_spanned}), {self.table.notes.get('days_spanned', 0)})"
        return {"days_spanned": rows.selectExpr(max_span_expr).first()[0]}

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        load_column = (
            {"load": f"{self.last_load + 1}L"} if self._layout.numbers_loads else {}
        )
        return rows.select("*", *named_columns(**self._layout.derived, **load_column))
