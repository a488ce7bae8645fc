"""Tests that sensor archive writes use a single shuffle with bounded task sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from batchgauge.functions.clock import DAY
from batchgauge.plans.ingest import sensor_archive_compaction
from batchgauge.sources.archive import Archive
from tests.builders import (
    make_dataframe,
    collect_sorted_rows,
    sample,
    write_input_tables,
)
from tests.probes import collect_scan_metrics, get_shuffle_partition_counts

ROWS = [sample(day * DAY + second) for day in range(3) for second in range(20)]


@pytest.fixture
def writes(monkeypatch):
    """Record the shuffle partition counts of each Parquet write, with `ROWS_PER_TASK` set to 10."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args: partition_counts.append(
            get_shuffle_partition_counts(writer._df)
        )
        or original_parquet(writer, *args),
    )
    return partition_counts


def test_compaction_deduplicates_and_partitions_by_day_in_one_shuffle(
    spark, tmp_path, writes
):
    counts_df = sensor_archive_compaction(
        spark, write_input_tables(tmp_path, sensor_samples=ROWS * 2), str(tmp_path)
    )
    assert writes == [[12]]
    assert collect_sorted_rows(counts_df, "source_rows", "row_count") == [(40, 20)] * 3
    assert (
        collect_scan_metrics(Archive(spark, str(tmp_path), "sensor_samples").read())[
            "numFiles"
        ]
        == 3
    )


def test_load_deduplicates_and_partitions_by_day_in_one_shuffle(
    spark, tmp_path, writes
):
    archive = Archive(spark, str(tmp_path), "sensor_samples").add(
        make_dataframe(spark, "sensor_samples", ROWS[:30] * 2)
    )
    assert writes == [[6]]
    archive.add(make_dataframe(spark, "sensor_samples", ROWS * 2))
    assert collect_scan_metrics(archive.read()) == {"numFiles": 4, "numOutputRows": 60}
