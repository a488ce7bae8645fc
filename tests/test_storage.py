"""Tests for table storage, the sensor archive and the database."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from batchgauge.plans.ingest import sensor_archive_compaction
from batchgauge.plans.refresh import refresh_in_database
from batchgauge.schemas import STORED_REPORT_SCHEMA
from batchgauge.sources.table import Table, by_date
from tests.builders import (
    at,
    make_dataframe,
    collect_sorted_rows,
    sample,
    stored,
    write_input_tables,
)
from tests.probes import get_source_files, collect_scan_metrics, stop

CHANGE_SCHEMA = {**STORED_REPORT_SCHEMA, "action": "string"}


class TestTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: Table(spark, str(tmp_path), {"tens": "x DIV 10"})

    @pytest.fixture
    def numbers(self, spark):
        return lambda *values: make_dataframe(
            spark, {"x": "bigint"}, [{"x": x} for x in values]
        )

    def test_replace_overwrites_only_specified_partitions(self, open_table, numbers):
        table = open_table().write(numbers(1, 11, 21, None))
        unchanged_files = get_source_files(table.read([0]))
        table.replace(numbers(12, 31), [1, 2]).append(numbers(13))

        reopened = open_table()
        assert collect_sorted_rows(reopened.read(), "x") == [
            (None,),
            (1,),
            (12,),
            (13,),
            (31,),
        ]
        assert get_source_files(reopened.read([0])) == unchanged_files
        assert sorted(
            Path(path).parts[-3] for (path,) in reopened.superseded_files().collect()
        ) == ["tens=1", "tens=2"]
        assert collect_sorted_rows(
            reopened.replace(numbers(), [None, 3]).read(), "x"
        ) == [(1,), (12,), (13,)]

    def test_read_scans_only_current_files_of_requested_partitions(
        self, open_table, numbers
    ):
        table = (
            open_table()
            .write(numbers(*range(0, 200, 5)))
            .replace(numbers(70, 71, 72), [7])
        )
        assert collect_scan_metrics(table.read([7, 8])) == {
            "numFiles": 2,
            "numOutputRows": 5,
        }

    def test_scan_prunes_earlier_date_partitions_from_file_listing(
        self, spark, tmp_path
    ):
        days = [
            date(1999, 12, 31),
            *(date(2019, month, day) for month in (9, 10) for day in (9, 10)),
            date(2100, 1, 1),
        ]
        df = spark.createDataFrame([(day,) for day in [*days, None]], "day date")
        table = Table(spark, str(tmp_path), by_date("day")).write(df)
        for pruned_count, start_date in enumerate([*days, date.max]):
            listed_partitions = {
                Path(file).parts[-3].removeprefix("plant_date=")
                for file in table.scan(start_date).inputFiles()
            }
            assert listed_partitions == {
                *map(str, days[pruned_count:]),
                "__HIVE_DEFAULT_PARTITION__",
            }
        assert table.read([]).count() == table.read([date(2000, 1, 1)]).count() == 0

    def test_uncommitted_files_and_metadata_are_ignored(
        self, open_table, numbers, monkeypatch
    ):
        table = open_table().append(numbers(1), turn=1)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Table, "_publish", stop)
            table.append(numbers(2, 20), turn=2)
        assert table.notes == open_table().notes == {"turn": 1}

        table.append(numbers(2, 20)).append(numbers(3))
        assert collect_sorted_rows(open_table().read(), "x") == [
            (1,),
            (2,),
            (3,),
            (20,),
        ]
        assert table.superseded_files().count() == 2

    def test_table_opened_by_path_only_reads_evolved_schema(
        self, spark, open_table, numbers
    ):
        table = (
            open_table()
            .append(numbers(1))
            .append(numbers(2).selectExpr("x", "'new' AS y"))
            .append(numbers(3))
        )
        assert sorted(Table(spark, table.path).read([0]).collect()) == [
            (1, None),
            (2, "new"),
            (3, None),
        ]

    def test_failed_write_preserves_previous_version(self, open_table, numbers):
        table = open_table().write(numbers(1))
        with pytest.raises(Exception, match="disk full"):
            table.write(
                numbers(2, 50).selectExpr(
                    "if(x = 50, raise_error('disk full'), x) AS x"
                )
            )
        assert collect_sorted_rows(open_table().read(), "x") == [(1,)]

    def test_stale_writer_cannot_overwrite_concurrent_commit(self, open_table, numbers):
        first_writer = open_table()
        stale_writer = open_table()
        first_writer.write(numbers(1))
        with pytest.raises(FileExistsError):
            stale_writer.write(numbers(2))
        assert collect_sorted_rows(open_table().read(), "x") == [(1,)]

    def test_empty_table_preserves_schema(self, open_table, numbers):
        df = open_table().write(numbers()).read()
        assert (df.dtypes, df.count()) == ([("x", "bigint")], 0)


def test_archive_compaction_partitions_sorts_and_rewrites_only_requested_date(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    initial_samples = [*map(sample, [5, -1, 3, 3, -9]), sample(8, line_id=2)]
    sensor_archive_compaction(
        spark,
        write_input_tables(tmp_path / "a", sensor_samples=initial_samples),
        output_dir,
    )
    new_input_dir = write_input_tables(
        tmp_path / "b", sensor_samples=map(sample, [7, 7, -2])
    )
    counts_df = sensor_archive_compaction(
        spark, new_input_dir, output_dir, only_date=date(2022, 3, 13)
    )
    assert collect_sorted_rows(
        counts_df, "sample_date", "source_rows", "row_count"
    ) == [(date(2022, 3, 13), 2, 1)]

    (previous_day_file,) = Path(output_dir).glob(
        "sensor_archive/data/plant_date=2022-03-12/line_id=1/*/*.parquet"
    )
    assert pq.ParquetFile(previous_day_file).read()["dt"].to_pylist() == [
        at(-9),
        at(-1),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{output_dir}/sensor_archive").read(), "dt"
    ) == [(at(n),) for n in (-9, -1, 7, 8)]
