"""Partitioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and cannot replace a table that it is reading. Instead, each write is
appended under a unique write ID and becomes visible only when a small commit file is published at the end:

    <table>/data/<partitions>/write=<write_id>/
    <table>/begun/<write_id>
    <table>/commits/<version>.json

Readers translate the commit into an extra partition filter and leave the pruning to Spark. An interrupted or failed job
leaves the previous version readable. Files are never modified or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.functions.clock import month_of
from batchgauge.functions.sql import named_columns
from batchgauge.schemas import to_ddl
from batchgauge.session import few_listing_tasks
from batchgauge.sources.folder import Folder

BY_LINE = {"line_id": "line_id"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_METADATA = {
    "types": {},
    "columns": [],
    "first": 1,
    "last": 0,
    "abandoned": [],
    "replaced": {},
    "notes": {},
}


def by_month(time_expr: str) -> dict[str, str]:
    """Return a partition spec that derives the calendar `month` from a timestamp expression."""
    return {"month": month_of(time_expr)}


def by_date(time_expr: str) -> dict[str, str]:
    """Return a partition spec that derives the calendar date, `plant_date`, from a timestamp expression."""
    return {"plant_date": f"CAST({time_expr} AS DATE)"}


class Table:
    """A snapshot of a table, as of when it was opened or last written through this object. Readers need only its path.

    Args:
        partition_by: Maps partition columns to the expressions that derive them. The first column must be a date or a
            number; its values are called the table's periods.
        sort_by: Sort order within each file of a partitioned table.
        gather: Whether to rebalance each partition's rows into few files. If false, every task writes its own files.

    Attributes:
        version: Number of committed writes.
    """

    _parquet_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = dict(partition_by or {})
        self._sort_by = tuple(sort_by)
        self._gather = gather
        self.version = _find_latest_version(self._folder)
        self._facts = (
            json.loads(self._folder.read_text(_commit_name(self.version)))
            if self.version
            else _EMPTY_METADATA
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def notes(self) -> Mapping:
        """Custom commit metadata: small JSON values, such as counters, that writers commit along with their rows."""
        return self._facts["notes"]

    @property
    def last_write(self) -> int:
        """The ID of the latest committed write, or 0 if there is none. Write IDs are strictly increasing."""
        return self._facts["last"]

    def scan(self, since: date | None = None, after_write: int = 0) -> DataFrame:
        """Return the committed rows with their partition columns, so that downstream filters can prune files.

        With `since`, Spark does not list the partitions of earlier dates. Rows with a null date are still included.
        With `after_write`, it opens only the files of later writes.
        """
        return self._scan(
            None if since is None else _build_date_globs_from(since), after_write
        )

    def read(self, periods: Collection | None = None) -> DataFrame:
        """Return the committed rows with their original columns, optionally restricted to the given periods."""
        patterns = (
            None
            if periods is None
            else [_format_period(period) or _NULL_PARTITION for period in periods]
        )
        return self._scan(patterns).selectExpr(*self._facts["columns"])

    def periods_of(self, rows: DataFrame) -> list:
        """Return the distinct periods that the rows belong to."""
        return [
            period
            for (period,) in rows.selectExpr(next(iter(self._partition_by.values())))
            .distinct()
            .collect()
        ]

    def write(self, rows: DataFrame, **notes: object) -> Table:
        """Overwrite the entire table with the given rows."""
        return self._commit(rows, None, notes)

    def append(
        self, rows: DataFrame, *, gathered: bool = False, **notes: object
    ) -> Table:
        """Append rows. Columns missing from a write are read as null for its rows.

        Set `gathered` to skip the shuffle when each partition's rows are already in a single task.
        """
        return self._commit(rows, (), notes, gathered)

    def replace(
        self,
        rows: DataFrame,
        periods: Collection,
        *,
        gathered: bool = False,
        **notes: object,
    ) -> Table:
        """Write rows, overwriting the given periods. Existing rows in other periods are unchanged."""
        return self._commit(rows, periods, notes, gathered)

    def compact(self) -> list:
        """Compact the periods in which a partition has multiple writes, in one job, and return them.

        Periods touched by the latest write are still receiving data and are skipped for now.
        """
        period_column = self._facts["period"]
        write_flags = named_columns(
            is_piled="min(write) < max(write)",
            is_growing=f"max(write) = {self._facts['last']}",
        )
        partitions = (
            self._files()
            .filter(self._is_current())
            .groupBy(*self._partition_by)
            .agg(*write_flags)
        )
        to_compact = (
            partitions.groupBy(period_column)
            .agg(*named_columns(is_due="any(is_piled) AND NOT any(is_growing)"))
            .filter("is_due")
        )
        if periods := [row[period_column] for row in to_compact.collect()]:
            self.replace(self.read(periods), periods)
        return periods

    def superseded_files(self) -> DataFrame:
        """Return the `path` of each file that this version no longer references.

        These files can be deleted once all readers of older versions have finished.
        """
        return (
            self._files()
            .filter(f"write <= {self._facts['last']} AND NOT ({self._is_current()})")
            .select("path")
        )

    def _files(self) -> DataFrame:
        """List the data files with their partition columns, without opening them."""
        with few_listing_tasks(self._spark):
            files = self._spark.read.load(f"{self.path}/data", "binaryFile")
        # A table without files has no directories from which to infer its partition columns.
        return files.withColumns(
            {
                name: F.lit(None)
                for name in {*self._facts["types"], "write"} - set(files.columns)
            }
        )

    def _scan(self, patterns: Sequence[str] | None, after_write: int = 0) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        column_types = self._facts["types"]
        base_path = f"{self.path}/data"
        reader = self._spark.read.schema(
            f"{to_ddl(column_types)}, write bigint"
        ).option("basePath", base_path)
        try:
            with few_listing_tasks(self._spark):
                df = reader.parquet(
                    base_path
                    if patterns is None
                    else f"{base_path}/*={{{','.join(patterns)}}}"
                )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or not self._folder.exists(
                "data"
            ):
                raise
            return self._spark.createDataFrame([], to_ddl(column_types)).limit(0)
        return df.filter(self._is_current(after_write)).selectExpr(*column_types)

    def _commit(
        self,
        rows: DataFrame,
        replaced_periods: Collection | None,
        notes: Mapping,
        gathered: bool = False,
    ) -> Table:
        write_id = next(
            n
            for n in count(self._facts["last"] + 1)
            if not self._folder.exists(f"begun/{n}")
        )
        self._folder.publish_text(f"begun/{write_id}", "")
        column_types = self._store(rows, write_id, self._gather and not gathered)

        base_metadata = (
            self._facts
            if replaced_periods is not None
            else _EMPTY_METADATA | {"first": write_id, "last": write_id - 1}
        )
        self._publish(
            {
                "types": base_metadata["types"] | column_types,
                "columns": list(
                    dict.fromkeys([*base_metadata["columns"], *rows.columns])
                ),
                "period": next(iter(self._partition_by), None),
                "first": base_metadata["first"],
                "last": write_id,
                "abandoned": [
                    *base_metadata["abandoned"],
                    *range(base_metadata["last"] + 1, write_id),
                ],
                "replaced": base_metadata["replaced"]
                | {
                    _format_period(period): write_id
                    for period in replaced_periods or ()
                    if self.exists
                },
                "notes": {**self.notes, **notes},
            }
        )
        return self

    def _store(self, rows: DataFrame, write_id: int, gather: bool) -> dict[str, str]:
        if not self._partition_by:
            rows.write.parquet(f"{self.path}/data/write={write_id}")
            return dict(rows.dtypes)
        rows = self._placed(rows)
        # Rebalancing writes each small partition as a single file and splits large ones across several tasks.
        output_df = rows.hint("rebalance", *self._partition_by) if gather else rows
        partition_columns = [*self._partition_by, "write"]
        sorted_df = output_df.withColumn("write", F.lit(write_id)).sortWithinPartitions(
            *partition_columns, *self._sort_by
        )
        sorted_df.write.options(**self._parquet_options).partitionBy(
            *partition_columns
        ).parquet(f"{self.path}/data", "append")
        return dict(rows.dtypes)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {column: F.expr(expr) for column, expr in self._partition_by.items()}
        )

    def _publish(self, metadata: Mapping) -> None:
        self._folder.publish_text(_commit_name(self.version + 1), json.dumps(metadata))
        self.version, self._facts = self.version + 1, metadata

    def _is_current(self, after_write: int = 0) -> str:
        metadata = self._facts
        predicates = [
            f"write BETWEEN {max(metadata['first'], after_write + 1)} AND {metadata['last']}"
        ]
        if metadata["abandoned"]:
            predicates.append(
                f"NOT {build_in_predicate('write', metadata['abandoned'])}"
            )
        if map_entries := ", ".join(
            f"'{period}', {write_id}"
            for period, write_id in metadata["replaced"].items()
        ):
            predicates.append(
                f"write >= coalesce(try_element_at(map({map_entries}), {_cast_to_string(metadata['period'])}), 0)"
            )
        return " AND ".join(predicates)


def build_in_predicate(expr: str, values: Collection) -> str:
    """Build a null-safe SQL `IN` predicate that matches an expression against dates, numbers or None."""
    return (
        f"{_cast_to_string(expr)} IN ({', '.join(f"'{_format_period(value)}'" for value in values)})"
        if values
        else "false"
    )


def _build_date_globs_from(start_date: date) -> list[str]:
    """Build globs that match `start_date`, later dates (same prefix, then a greater digit) and non-date values."""
    iso_date = start_date.isoformat()
    later_globs = (
        f"{iso_date[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(iso_date)
        if digit not in "-9"
    )
    return [iso_date, *later_globs, "[^0-9]*"]


def _format_period(period: object) -> str:
    return "" if period is None else str(period)


def _cast_to_string(expr: str) -> str:
    return f"coalesce(CAST({expr} AS STRING), '')"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest committed version by exponential search, which relies on versions being contiguous."""
    upper_bound = 1
    while folder.exists(_commit_name(upper_bound)):
        upper_bound *= 2
    candidates = range(upper_bound // 2 + 1, upper_bound)
    return upper_bound // 2 + bisect_left(
        candidates, True, key=lambda version: not folder.exists(_commit_name(version))
    )


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}.json"
