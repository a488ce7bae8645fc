"""Storage layout for historian responses: partitioned by date, with data skipping by line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import epoch_second
from batchgauge.functions.sql import named_columns
from batchgauge.sources.table import Table, by_date

_LATEST_TIME_EXPR = "greatest(slice_start, slice_end)"
BY_SLICE = by_date("slice_start") | {
    "last_date": f"CAST({_LATEST_TIME_EXPR} AS DATE)",
    "line_key": "md5(line_code)",
}
SLICE_ORDER = ("line_code", "slice_start")

# Enough for a daily run over a few hundred lines.
MAX_PARTITION_DIRS = 400


class SliceTable(Table):
    """A payload table partitioned with `BY_SLICE` and sorted by `SLICE_ORDER`.

    A line's partition directory holds only a slice or two, so creating, listing and opening it costs more than parsing
    its contents. A write that spans more than `MAX_PARTITION_DIRS` partitions, such as a backfill, therefore stores all
    lines of a date under the `line_key` "all". Its rows also get the `last_second` of their slice, which lets Parquet's
    page index skip unneeded lines.
    """

    # Write one page per payload. By default, Parquet does not check a page's size until it has 100 rows.
    _parquet_options = {
        "parquet.page.row.count.limit": "1",
        "parquet.page.size.row.check.min": "1",
    }

    def _placed(self, rows: DataFrame) -> DataFrame:
        with_partition_columns = super()._placed(rows)
        if (
            with_partition_columns.select(*BY_SLICE).distinct().count()
            <= MAX_PARTITION_DIRS
        ):
            return with_partition_columns
        return with_partition_columns.drop("line_key").select(
            "*",
            *named_columns(
                line_key="'all'", last_second=epoch_second(_LATEST_TIME_EXPR)
            ),
        )
