"""Tests that task count, rather than task size, scales with input size without changing results."""

from __future__ import annotations

import pytest

from batchgauge.analytics import distributions, uptime
from batchgauge.functions.clock import DAY, epoch_second
from batchgauge.operators.batches import build_steady_segments
from batchgauge.operators.dense import densify, pivot_signals
from batchgauge.plans.inputs import read_records, read_samples
from batchgauge.settings import ReportSettings
from batchgauge.sources.feed import map_readings_to_lines
from tests.builders import (
    CATALOGS,
    at,
    make_dataframe,
    readings,
    collect_sorted_rows,
    sample,
    write_input_tables,
)
from tests.probes import get_shuffle_partition_counts

DAYS = [day * DAY for day in range(40)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("batchgauge.session.ROWS_PER_TASK", 20)


@pytest.fixture
def plant(tmp_path):
    """Write input tables with 20 sensor samples per day, the last five of which are idle."""
    rows = [
        sample(day + second, status=second < 15) for day in DAYS for second in range(20)
    ]
    return write_input_tables(tmp_path, sensor_samples=rows)


def test_find_stops_scales_partitions_with_row_count(spark, plant):
    stops_df = uptime.find_stops(read_samples(spark, plant))
    assert get_shuffle_partition_counts(stops_df).count(80) == 2
    assert collect_sorted_rows(
        stops_df.filter("station = 'front'"), "first_dt", "row_count"
    ) == [(at(day + 15), 5) for day in DAYS]


def test_build_steady_segments_scales_partitions_with_input_size(spark, plant):
    segments_df = build_steady_segments(
        read_samples(spark, plant),
        read_records(spark, plant),
        ReportSettings(trim_buckets=0),
    )
    assert segments_df.rdd.getNumPartitions() == 10
    assert collect_sorted_rows(segments_df, "batch", "batch_samples") == [(1, 80)] * 80


def test_partitions_scale_with_reading_count_for_pivot_and_seconds_covered_for_densify(
    spark,
):
    readings_df = make_dataframe(
        spark,
        "tag_readings",
        readings(("front_zk_op", day, value) for day in DAYS for value in "123"),
    )
    tags_df, lines_df = (
        make_dataframe(spark, name, CATALOGS[name])
        for name in ("tag_catalog", "line_catalog")
    )
    sparse_df = pivot_signals(
        map_readings_to_lines(readings_df, tags_df, lines_df), "reading_id"
    )
    assert sparse_df.rdd.getNumPartitions() == 6

    spans_df = sparse_df.selectExpr(
        "line_id",
        f"{epoch_second('dt')} AS first_second",
        "first_second + 9 AS last_second",
    )
    dense_df = densify(sparse_df, spans_df)
    assert dense_df.rdd.getNumPartitions() == 20
    assert collect_sorted_rows(dense_df, "dt", "front_zk_op") == [
        (at(day + second), 3) for day in DAYS for second in range(10)
    ]


def test_get_running_rows_deduplicates_with_single_shuffle(spark, plant):
    samples_df = read_samples(spark, plant)
    running_df = distributions.get_running_rows(samples_df.union(samples_df))
    assert get_shuffle_partition_counts(running_df) == [80]
    assert (
        collect_sorted_rows(
            distributions.compute_approx_quantiles(running_df), "sample_count"
        )
        == [(600,)] * 6
    )
