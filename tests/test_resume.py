"""Test that a resumed run scans only the time range required for each line."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

import pytest

from batchgauge import ResumeSettings
from batchgauge.functions.clock import DAY, HOUR
from batchgauge.operators.line_starts import (
    MAX_BOUND_PREDICATES,
    build_line_bounds_predicate,
)
from batchgauge.operators.resume import ResumeScan
from batchgauge.plans import archiving, ingest, refresh
from batchgauge.plans.inputs import read_payloads, read_records
from batchgauge.sources.archive import Archive
from batchgauge.sources.plant import read_table
from tests.builders import (
    at,
    make_payload,
    collect_sorted_rows,
    sample,
    make_standard,
    stored,
    write_input_tables,
)
from tests.comparison import assert_same_rows
from tests.probes import collect_scan_metrics

DAYS = (-300, -200, -100, 0)
IN_RANGE = [(1, at(0)), *((2, at(day * DAY)) for day in DAYS)]
FROM_LAST_YEAR = ResumeSettings(default_start=at(-365 * DAY))


@pytest.fixture(scope="module")
def plant(tmp_path_factory):
    """Write input tables where line 1 is up to date and line 2 has no checkpoint.

    Line 1 also has data on the day before each of line 2's historical dates.
    """
    line_days = [*product((1, 2), DAYS), *((1, day - 1) for day in DAYS[:-1])]
    standards = [
        make_standard(f"{line} {day}", day * DAY, day * DAY, line_no=line)
        for line, day in line_days
        if line == 2
    ]
    standards += [
        make_standard(f"1 {day}", day * DAY, day * DAY)
        for line, day in line_days
        if day % 100 or (line, day) == (1, 0)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("the plant"),
        line_catalog=[{"line_id": line, "line_code": f"L{line}"} for line in (1, 2)],
        tag_catalog=[
            {"tag": f"t{line}", "line_code": f"L{line}", "column_name": "status"}
            for line in (1, 2)
        ],
        batch_reports=[stored(1, 12 * HOUR, 13 * HOUR)],
        sensor_samples=[sample(day * DAY, line_id=line) for line, day in line_days],
        tag_payloads=[
            *(
                make_payload(n, day * DAY, day * DAY, "{}", f"L{line}")
                for n, (line, day) in enumerate(line_days)
            ),
            make_payload(-1, -150 * DAY, 0, "{}"),
            make_payload(-2, -400 * DAY, -400 * DAY, "{}", "unknown"),
        ],
        front_standards=standards,
    )


@pytest.fixture(scope="module")
def archives(spark, plant, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("the archives"))
    ingest.sensor_archive_compaction(spark, plant, archive_dir)
    archiving.dated_input_archive(spark, plant, archive_dir)
    return archive_dir


@pytest.fixture
def scan(spark, plant):
    return ResumeScan(
        refresh.resume_points(spark, plant, FROM_LAST_YEAR), FROM_LAST_YEAR
    )


def test_sensor_scan_is_pruned_per_line_when_one_line_has_no_checkpoint(
    spark, plant, archives
):
    samples_df = refresh.resume_sensor_scan(spark, plant, FROM_LAST_YEAR, archives)
    assert_same_rows(
        samples_df, refresh.resume_sensor_scan(spark, plant, FROM_LAST_YEAR)
    )
    assert collect_sorted_rows(samples_df, "line_id", "dt") == IN_RANGE
    assert collect_scan_metrics(samples_df) == {
        "numFiles": len(IN_RANGE),
        "numOutputRows": len(IN_RANGE),
    }


def test_payload_scan_is_pruned_per_line_and_keeps_payloads_overlapping_range(
    spark, plant, archives, scan
):
    payloads_df = scan.payloads(Archive(spark, archives, "tag_payloads").read())
    assert_same_rows(
        payloads_df, scan.payloads(read_table(spark, plant, "tag_payloads"))
    )
    expected = [
        ("L1", at(-150 * DAY)),
        *((f"L{line}", time) for line, time in IN_RANGE),
    ]
    assert collect_sorted_rows(payloads_df, "line_code", "slice_start") == expected
    assert collect_scan_metrics(payloads_df) == {
        "numFiles": len(expected),
        "numOutputRows": len(expected),
    }

    up_to_date_scan = ResumeScan(
        refresh.resume_points(spark, plant).filter("line_id = 1")
    )
    payloads_df = read_payloads(spark, plant, up_to_date_scan, archives).filter(
        "line_code = 'L1'"
    )
    assert collect_sorted_rows(payloads_df, "line_code", "slice_start") == expected[:2]


def test_target_record_scan_is_pruned_per_line(spark, plant, archives, scan):
    targets_df = scan.target_records(read_records(spark, plant, archives))
    assert_same_rows(targets_df, scan.target_records(read_records(spark, plant)))
    assert collect_sorted_rows(targets_df, "line_id", "start_time") == IN_RANGE
    assert collect_scan_metrics(targets_df)["numOutputRows"] == len(IN_RANGE)

    up_to_date_scan = ResumeScan(
        refresh.resume_points(spark, plant).filter("line_id = 1")
    )
    assert (
        collect_scan_metrics(
            up_to_date_scan.target_records(read_records(spark, plant, archives))
        )["numFiles"]
        == 1
    )


def test_date_partitions_after_run_end_are_pruned(spark, plant, archives):
    resume_settings = ResumeSettings(default_start=at(-365 * DAY), end=at(-200 * DAY))
    assert (
        collect_scan_metrics(
            refresh.resume_sensor_scan(spark, plant, resume_settings, archives)
        )["numFiles"]
        == 1
    )


def test_line_bounds_predicate_caps_clause_count_and_isolates_outlier():
    predicate = build_line_bounds_predicate(
        "line", {0: -999, **{line: line for line in range(1, 500)}}, "t >= {}".format
    )
    assert (
        predicate.startswith("line IN (0) AND t >= -999 OR ")
        and predicate.count(" OR ") == MAX_BOUND_PREDICATES - 1
    )


def test_range_end_is_capped_at_plant_local_time_when_now_is_unset(spark, plant):
    resume_settings = ResumeSettings(end=datetime(2999, 1, 1))
    range_ends = collect_sorted_rows(
        ResumeScan(refresh.resume_points(spark, plant), resume_settings).ranges(),
        "range_end",
    )
    ((plant_now,),) = spark.sql(
        "SELECT convert_timezone('+08:00', localtimestamp())"
    ).collect()
    assert all(
        timedelta(0) < plant_now - end < timedelta(minutes=5) for (end,) in range_ends
    )
