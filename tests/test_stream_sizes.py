"""Tests for shuffle volume and partition counts when streaming jobs read their own tables."""

from __future__ import annotations

import pytest

from batchgauge.functions.clock import DAY
from batchgauge.operators.standards import target_records
from batchgauge.settings import ReportSettings
from batchgauge.streaming.feed import TagWindows
from batchgauge.streaming.reports import LiveReport
from batchgauge.streaming.sensors import BatchRuns, OutOfSpecAlerts, TenSecondBuckets
from tests.builders import (
    CATALOGS,
    at,
    make_dataframe,
    readings,
    collect_sorted_rows,
    sample,
    make_standard,
)
from tests.probes import collect_plan_metrics, get_shuffle_partition_counts


def test_reading_deduplication_sizes_shuffle_partitions_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 20)
    job = TagWindows(
        spark,
        str(tmp_path),
        make_dataframe(spark, "tag_catalog", CATALOGS["tag_catalog"]),
    )
    tag_readings = readings(
        ("front_zk_op", second, value) for second in range(100) for value in "12"
    )
    job.absorb(make_dataframe(spark, "tag_readings", tag_readings), 0)
    assert get_shuffle_partition_counts(job.counted.read()) == [10]
    assert collect_sorted_rows(job.result(), "reading_count", "min_value") == [(100, 2)]


def test_bucket_merge_sizes_shuffle_partitions_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 20)
    job = TenSecondBuckets(spark, str(tmp_path))
    for micro_batch, offset in enumerate((5, 2)):
        job.absorb(
            make_dataframe(
                spark, "sensor_samples", map(sample, range(offset, 1000, 10))
            ),
            micro_batch,
        )
    assert get_shuffle_partition_counts(job.result()) == [10]
    assert collect_sorted_rows(job.result(), "first_dt") == [
        (at(second),) for second in range(2, 1000, 10)
    ]


def ingest_five_days(job):
    """Ingest six seconds of out-of-spec widths per day, in two micro-batches that overlap on the third day."""
    rows = [
        sample(day * DAY + second, front_zk_op=305.0)
        for day in range(5)
        for second in range(6)
    ]
    for micro_batch, micro_batch_rows in enumerate((rows[:16], rows[14:])):
        job.absorb(
            make_dataframe(job.spark, "sensor_samples", micro_batch_rows), micro_batch
        )
    return job


def count_shuffled_rows(df):
    return collect_plan_metrics(
        df, "ShuffleExchangeExec", "shuffleRecordsWritten"
    ).total()


def test_spec_checks_are_merged_only_for_dates_in_multiple_micro_batches(
    spark, tmp_path
):
    standards_df = make_dataframe(
        spark, "front_standards", [make_standard("f", 0, 5 * DAY)]
    )
    job = ingest_five_days(OutOfSpecAlerts(spark, str(tmp_path), standards_df))
    assert count_shuffled_rows(job._checks.read()) <= 2
    assert collect_sorted_rows(job.result(), "minute_start", "failed_count") == [
        (at(day * DAY), 6) for day in range(5)
    ]


def test_spec_cells_are_merged_only_for_dates_in_multiple_micro_batches(
    spark, tmp_path
):
    job = ingest_five_days(BatchRuns(spark, str(tmp_path)))
    assert count_shuffled_rows(job._cells.read()) <= 2
    assert (
        collect_sorted_rows(job.result(), "first_dt", "last_dt", "row_count")
        == [(at(0), at(4 * DAY + 5), 30)] * 2
    )


def test_sensor_cells_are_merged_only_for_dates_in_multiple_micro_batches(
    spark, tmp_path
):
    targets = target_records(
        make_dataframe(spark, "front_standards"),
        make_dataframe(spark, "behind_standards"),
    )
    job = ingest_five_days(
        LiveReport(spark, str(tmp_path), targets, ReportSettings(trim_buckets=0))
    )
    assert count_shuffled_rows(job._cells.read()) <= 2
    assert collect_sorted_rows(
        job.result(), "behind_end_datetime", "behind_zk_valid_count_op"
    ) == [(at(4 * DAY), 5)]


@pytest.fixture
def materialized(spark, monkeypatch):
    """Record the columns and partition count of every checkpointed DataFrame."""
    dataframe_class = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        checkpoints.append(
            (checkpointed_df.columns, checkpointed_df.rdd.getNumPartitions())
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    return checkpoints


def ingest_history_and_late_row(job):
    """Ingest samples for eleven cells, then a late sample for a twelfth that forces all of them to be reprocessed."""
    for micro_batch, seconds in enumerate((range(DAY // 4, 3 * DAY, DAY // 4), [0])):
        job.absorb(
            make_dataframe(job.spark, "sensor_samples", map(sample, seconds)),
            micro_batch,
        )
    return job


def test_batch_segmentation_partition_count_scales_with_reprocessed_history(
    spark, tmp_path, monkeypatch, materialized
):
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 15)
    job = ingest_history_and_late_row(BatchRuns(spark, str(tmp_path)))
    assert [
        num_partitions
        for columns, num_partitions in materialized
        if "closes_day" in columns
    ] == [11, 12]
    assert (
        collect_sorted_rows(job.result(), "first_dt", "last_dt", "row_count")
        == [(at(0), at(11 * DAY // 4), 12)] * 2
    )


def test_live_report_stores_cells_once_and_recomputes_with_bounded_partition_size(
    spark, tmp_path, monkeypatch, materialized
):
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 2)
    targets = target_records(
        make_dataframe(spark, "front_standards"),
        make_dataframe(spark, "behind_standards"),
    )
    job = ingest_history_and_late_row(
        LiveReport(spark, str(tmp_path), targets, ReportSettings(trim_buckets=0))
    )
    assert [
        num_partitions
        for columns, num_partitions in materialized
        if "closes_day" in columns
    ] == [14, 15]
    assert not any("cell" in columns for columns, _ in materialized)
    assert collect_sorted_rows(
        job.result(), "behind_start_datetime", "behind_zk_valid_count_op"
    ) == [(at(0), 12)]
