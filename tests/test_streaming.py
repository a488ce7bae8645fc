"""Tests for streaming restarts, replays, late data and growing input. `test_definitions` covers single-file input."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from batchgauge import ReportSettings
from batchgauge.cli import discover_jobs
from batchgauge.definitions import load_sql_definition
from batchgauge.functions.clock import DAY, HOUR
from batchgauge.operators.line_starts import LineStarts
from batchgauge.operators.report import quality_report
from batchgauge.operators.standards import target_records
from batchgauge.sources.table import Table
from batchgauge.streaming.feed import PayloadIngest, TagWindows
from batchgauge.streaming.increments import RevisionTable
from batchgauge.streaming.reports import LiveReport, ReportUpsert
from batchgauge.streaming.sensors import BatchRuns, OutOfSpecAlerts, TenSecondBuckets
from tests.builders import (
    CATALOGS,
    at,
    batch,
    make_dataframe,
    make_payload,
    readings,
    collect_sorted_rows,
    sample,
    make_standard,
)
from tests.comparison import assert_same_rows, run_sql
from tests.probes import collect_scan_metrics

STREAMED_TABLES = ("sensor_samples", "tag_payloads", "tag_readings", "staged_reports")

# The table that each job commits last in a micro-batch.
OUTPUT_DEFINITIONS = {
    "stream_report_refresh": "quality_report",
    "stream_batch_runs": "batch_runs",
    "stream_out_of_spec_alerts": "alerts",
    "stream_payload_ingest": "readings",
    "stream_report_upsert": "merged_reports",
    "stream_tag_windows": "tag_windows",
    "stream_ten_second_buckets": "buckets",
    "stream_latest_tag_values": "latest_values",
}

# Quarantine and late-data tables, with the rows that each must contain exactly once.
QUARANTINE_DEFINITIONS = {
    "stream_payload_ingest/quarantine/payloads": (
        "payload_validation",
        "verdict NOT IN ('ok', 'empty')",
    ),
    "stream_payload_ingest/quarantine/entries": ("payload_decode", "verdict <> 'ok'"),
    "stream_tag_windows/late_readings": (
        "typed_deliveries",
        "number_value IS NOT NULL AND received_at > dt + INTERVAL 600 SECOND",
    ),
}


def write_stream_parts(source_dir, target_dir, parts, of):
    """Copy the input tables, splitting each streamed table into `of` part files and writing only those in `parts`."""
    for source in Path(source_dir).iterdir():
        table = pq.read_table(source)
        target = target_dir / source.name
        (target if source.stem in STREAMED_TABLES else target_dir).mkdir(
            parents=True, exist_ok=True
        )
        if source.stem not in STREAMED_TABLES:
            pq.write_table(table, target)
            continue
        for part in parts:
            pq.write_table(
                table[len(table) * part // of : len(table) * (part + 1) // of],
                target / f"{part}.parquet",
            )
    return str(target_dir)


def assert_all_jobs_match_their_definitions(run_job, input_dir):
    with ThreadPoolExecutor(max_workers=5) as pool:
        for name, result in zip(
            OUTPUT_DEFINITIONS, pool.map(run_job, OUTPUT_DEFINITIONS), strict=True
        ):
            assert_same_rows(result, run_sql(load_sql_definition(name), input_dir))


def test_stream_starts_with_empty_source_directory(spark, awkward_plant, tmp_path):
    input_dir = write_stream_parts(awkward_plant, tmp_path / "in", [], of=1)
    assert (
        discover_jobs()["stream_ten_second_buckets"](
            spark, input_dir, str(tmp_path / "out")
        ).count()
        == 0
    )


def test_live_report_applies_new_and_late_rows_only_to_affected_lines(spark, tmp_path):
    settings = ReportSettings(trim_buckets=2)
    front = [make_standard("f", 200, 260, std2=301.0, spec="C")]
    behind = [make_standard("b", 300, 380, spec="D")]
    targets = target_records(
        make_dataframe(spark, "front_standards", front),
        make_dataframe(spark, "behind_standards", behind),
    )

    def make_sample(second):
        width = 300.0 + second % 30 / 10
        front_spec, behind_spec = (
            "ABCDEF"[max(second - lag, 0) // 100] for lag in (0, 30)
        )
        return sample(
            second, front_spec, behind_norm_name=behind_spec, behind_zk_op=width
        )

    other_line_samples = [
        sample(second, line_id=line) for line in (2, 3) for second in range(0, 60, 10)
    ]
    row_invalidating_line_2 = sample(25, "X", line_id=2)
    row_splitting_old_batch = sample(245, "X")
    micro_batches = [
        [*map(make_sample, range(0, 470, 10)), *other_line_samples],
        [*map(make_sample, range(460, 600, 10))],
        [row_invalidating_line_2, row_splitting_old_batch],
    ]

    job = LiveReport(spark, str(tmp_path), targets, settings)
    ingested_rows = []
    for micro_batch, rows in enumerate(micro_batches):
        ingested_rows += rows
        job.absorb(make_dataframe(spark, "sensor_samples", rows), micro_batch)
        assert_same_rows(
            job.result(),
            quality_report(
                make_dataframe(spark, "sensor_samples", ingested_rows),
                targets,
                settings,
            ),
        )
    assert {line for (line,) in collect_sorted_rows(job.result(), "line_id")} == {1, 3}
    assert collect_sorted_rows(
        job.report.table.read().filter("line_id = 3"), "micro_batch"
    ) == [(0,)]

    files_before_replay = set(tmp_path.rglob("*"))
    LiveReport(spark, str(tmp_path), targets, settings).absorb(
        make_dataframe(spark, "sensor_samples", micro_batches[2]), 2
    )
    assert set(tmp_path.rglob("*")) == files_before_replay


def test_line_idle_for_months_resumes_from_open_batch(spark, tmp_path):
    settings = ReportSettings(trim_buckets=0)
    targets = target_records(
        make_dataframe(spark, "front_standards"),
        make_dataframe(spark, "behind_standards"),
    )
    old_samples = [
        sample(day * DAY, spec)
        for day, spec in ((-400, "A"), (-300, "B"), (-90, "C"), (-89, "C"))
    ]
    new_samples = [sample(0, "C"), sample(10, "D")]
    report_job = LiveReport(spark, f"{tmp_path}/report", targets, settings)
    runs_job = BatchRuns(spark, f"{tmp_path}/runs")
    for job, (micro_batch, rows) in product(
        (report_job, runs_job), enumerate((old_samples, new_samples))
    ):
        job.absorb(make_dataframe(spark, "sensor_samples", rows), micro_batch)

    all_samples_df = make_dataframe(spark, "sensor_samples", old_samples + new_samples)
    assert_same_rows(
        report_job.result(), quality_report(all_samples_df, targets, settings)
    )
    expected = [
        ("A", 1, at(-300 * DAY)),
        ("B", 1, at(-90 * DAY)),
        ("C", 3, at(10)),
        ("D", 1, None),
    ]
    assert (
        collect_sorted_rows(
            runs_job.result().filter("station = 'front'"),
            "spec",
            "row_count",
            "closed_at",
        )
        == expected
    )
    assert set(
        collect_sorted_rows(
            runs_job.runs.table.read().filter("micro_batch = 1 AND NOT withdrawn"),
            "spec",
        )
    ) == {("C",), ("D",)}


def test_closed_date_partitions_are_compacted_and_reopened_by_late_rows(
    spark, tmp_path
):
    def make_df(*entries):
        rows = (
            {"dt": at(day * DAY), "line_id": line, "x": x} for day, line, x in entries
        )
        return make_dataframe(
            spark, {"dt": "timestamp_ntz", "line_id": "bigint", "x": "int"}, rows
        )

    table = RevisionTable(spark, str(tmp_path), ["dt", "line_id"])
    first_day_filter = "plant_date = '2022-03-13'"
    table.append(make_df((0, 1, 10), (0, 2, 20), (0, 3, 30)), 0)
    table.restate(make_df((0, 1, 11), (1, 1, 12)), 1, LineStarts({1: 0, 2: 0}))
    table.append(make_df((2, 1, 13)), 2)
    assert collect_scan_metrics(table.read(first_day_filter)) == {
        "numFiles": 2,
        "numOutputRows": 6,
    }

    assert (table.compact(), table.compact()) == ([at(0).date(), at(DAY).date()], [])
    assert collect_sorted_rows(table.read(), "x") == [(11,), (12,), (13,), (30,)]
    assert collect_scan_metrics(table.read(first_day_filter)) == {
        "numFiles": 1,
        "numOutputRows": 2,
    }

    table.append(make_df((0, 3, 31)), 3)
    table.append(make_df((2, 1, 14)), 4)
    assert table.compact() == [at(0).date()]
    assert collect_sorted_rows(table.read(), "x") == [(11,), (12,), (14,), (31,)]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, awkward_plant, tmp_path
):
    input_dir = write_stream_parts(awkward_plant, tmp_path / "in", [0], of=1)
    output_dir = str(tmp_path / "out")
    TenSecondBuckets(spark, output_dir).absorb(
        make_dataframe(spark, "sensor_samples", [sample(0)]), micro_batch=5
    )
    with pytest.raises(StreamingQueryException, match="ahead of the stream's progress"):
        discover_jobs()["stream_ten_second_buckets"](spark, input_dir, output_dir)


def test_late_rows_retract_alert(spark, tmp_path):
    job = OutOfSpecAlerts(
        spark,
        str(tmp_path),
        make_dataframe(spark, "front_standards", [make_standard("f", 0, 10**9)]),
    )
    out_of_spec_samples = [sample(second, front_zk_op=304.25) for second in range(5)]
    job.absorb(make_dataframe(spark, "sensor_samples", out_of_spec_samples * 2), 0)
    alerts = collect_sorted_rows(
        job.result(), "channel", "minute_start", "checked_count", "failed_count"
    )
    assert alerts == [("front_zk_op", at(0), 5, 5)]

    boundary_samples = [sample(second, front_zk_op=304.0) for second in range(5, 10)]
    job.absorb(
        make_dataframe(spark, "sensor_samples", out_of_spec_samples + boundary_samples),
        1,
    )
    assert job.result().count() == 0


def test_micro_batch_write_size_is_independent_of_history_length_and_time_of_day(
    spark, tmp_path
):
    tags_df, lines_df = (
        make_dataframe(spark, name, CATALOGS[name])
        for name in ("tag_catalog", "line_catalog")
    )
    front_standards_df = make_dataframe(
        spark,
        "front_standards",
        [make_standard(spec, -(10**8), 10**6, spec=spec) for spec in "AB"],
    )
    targets = target_records(
        front_standards_df, make_dataframe(spark, "behind_standards")
    )

    def make_samples_df(seconds):
        rows = (
            sample(
                second, "AB"[second // (6 * HOUR) % 2], front_zk_op=second % 997 + 0.5
            )
            for second in seconds
        )
        return make_dataframe(spark, "sensor_samples", rows)

    def make_readings_df(seconds):
        return make_dataframe(
            spark,
            "tag_readings",
            readings(("front_zk_op", second, str(second % 997)) for second in seconds),
        )

    def make_payloads_df(seconds):
        bodies = {
            n: json.dumps(
                {"Result": {"front_zk_op": {f"{at(n):%Y/%m/%d %H:%M:%S}": n % 997}}}
            )
            for n in seconds
        }
        return make_dataframe(
            spark,
            "tag_payloads",
            (make_payload(n, n, n, body) for n, body in bodies.items()),
        )

    def make_staged_reports_df(seconds):
        return make_dataframe(
            spark,
            "staged_reports",
            (batch(n, n, run_id=n, behind_batch=1) for n in seconds),
        )

    cases = [
        (
            partial(
                LiveReport, records=targets, settings=ReportSettings(trim_buckets=0)
            ),
            make_samples_df,
        ),
        (partial(OutOfSpecAlerts, front_standards=front_standards_df), make_samples_df),
        (BatchRuns, make_samples_df),
        (TenSecondBuckets, make_samples_df),
        (partial(TagWindows, tags=tags_df), make_readings_df),
        (partial(PayloadIngest, tags=tags_df, lines=lines_df), make_payloads_df),
        (ReportUpsert, make_staged_reports_df),
    ]

    def measure_micro_batch_bytes(case_index, months, now):
        (make_job, make_input_df), output_dir = (
            cases[case_index],
            tmp_path / f"{case_index}-{months}",
        )
        job = make_job(spark, str(output_dir))
        history_seconds = [
            6 * HOUR * shift - DAY * days
            for days in range(1, 30 * months + 2, 30)
            for shift in range(4)
        ]
        job.absorb(make_input_df([*history_seconds, *range(0, now, 10)]), 0)
        existing_files = set(output_dir.rglob("*.parquet"))
        job.absorb(make_input_df(range(now, now + 60, 10)), 1)
        bytes_written = sum(
            file.stat().st_size
            for file in set(output_dir.rglob("*.parquet")) - existing_files
        )
        if months == 1:
            result = job.result().toArrow()
            assert any(job.compact().values())
            assert_same_rows(job.result(), result)
        return bytes_written

    with ThreadPoolExecutor(max_workers=7) as pool:
        short_history_bytes = pool.map(
            partial(measure_micro_batch_bytes, months=1, now=600), range(len(cases))
        )
        long_history_bytes = pool.map(
            partial(measure_micro_batch_bytes, months=24, now=23 * HOUR),
            range(len(cases)),
        )
        assert list(long_history_bytes) == pytest.approx(
            list(short_history_bytes), rel=0.15
        )
