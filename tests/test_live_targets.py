"""Tests for streaming jobs that pick up newly loaded records from the standards archives."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from batchgauge import ReportSettings
from batchgauge.functions.clock import DAY
from batchgauge.operators.line_starts import LineStarts
from batchgauge.operators.report import quality_report
from batchgauge.operators.standards import target_records
from batchgauge.schemas import TABLE_SCHEMAS
from batchgauge.sources.archive import Archive
from batchgauge.sources.table import Table
from batchgauge.streaming.files import stream_files
from batchgauge.streaming.reports import LiveReport
from batchgauge.streaming.sensors import OutOfSpecAlerts
from batchgauge.streaming.targets import ArchivedTargets
from tests.builders import (
    make_arrow_table,
    at,
    make_dataframe,
    collect_sorted_rows,
    sample,
    make_standard,
)
from tests.comparison import assert_same_rows
from tests.probes import collect_scan_metrics

UNTRIMMED = ReportSettings(trim_buckets=0)

# Five 100-second batches. The first three close well before the last sample.
HISTORY = [sample(second, "ABCDE"[second // 100]) for second in range(0, 500, 10)]


def load(spark, archive_dir, station, *records):
    table_name = f"{station}_standards"
    return Archive(spark, str(archive_dir), table_name).add(
        make_dataframe(spark, table_name, records)
    )


def make_live_report(spark, base_dir):
    return LiveReport(
        spark, str(base_dir), ArchivedTargets(spark, str(base_dir)), UNTRIMMED
    )


def test_late_records_restate_closed_batches_only_within_line_history(spark, tmp_path):
    initial_samples = [*HISTORY, sample(0, line_id=2), sample(10, line_id=2)]
    new_samples = [sample(0, line_id=3)]
    front = [
        make_standard("f", 100, 199, spec="B", std2=301.0),
        make_standard("too early", -DAY, 5, line_no=2),
    ]
    behind = [
        make_standard(
            "lasts for weeks", 250 - 9 * DAY, 250 + 9 * DAY, spec="C", std2=302.0
        ),
        make_standard("open ended", 0, 0, line_no=2, end_time=datetime(9999, 12, 31)),
        make_standard("no target", 0, 0, line_no=2, std2=0.0),
        make_standard("unknown line", 0, 0, line_no=77),
    ]
    job = make_live_report(spark, tmp_path)
    job.absorb(make_dataframe(spark, "sensor_samples", initial_samples), 0)
    load(spark, tmp_path, "front", *front)
    load(spark, tmp_path, "behind", *behind)
    job.absorb(make_dataframe(spark, "sensor_samples", new_samples), 1)

    targets = collect_sorted_rows(
        job.result().filter("line_id = 1"),
        "behind_norm_name",
        "front_zk_standard",
        "behind_zk_standard",
    )
    assert targets == [
        ("A", 300, 300),
        ("B", 301, 300),
        ("C", 300, 302),
        ("D", 300, 300),
        ("E", 300, 300),
    ]
    records = target_records(
        make_dataframe(spark, "front_standards", front),
        make_dataframe(spark, "behind_standards", behind),
    )
    assert_same_rows(
        job.result(),
        quality_report(
            make_dataframe(spark, "sensor_samples", initial_samples + new_samples),
            records,
            UNTRIMMED,
        ),
    )
    assert collect_sorted_rows(
        job.report.table.read().filter("line_id = 2"), "micro_batch"
    ) == [(0,)]


def test_record_loaded_between_failure_and_replay_is_not_lost(
    spark, tmp_path, monkeypatch
):
    table_names = ("batch_figures", "quality_report")
    original_publish = Table._publish
    paths_to_fail = {f"{tmp_path}/{name}/{name}" for name in table_names}

    def fail_first_publish(table, *args):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise OSError("stopped")
        return original_publish(table, *args)

    def collect_targets_after_replay(table_name):
        base_dir = tmp_path / table_name
        history_df = make_dataframe(spark, "sensor_samples", HISTORY)
        with pytest.raises(OSError, match="stopped"):
            make_live_report(spark, base_dir).absorb(history_df, 0)
        load(spark, base_dir, "front", make_standard("f", 0, 99, std2=301.0))
        job = make_live_report(spark, base_dir)
        job.absorb(history_df, 0)
        job.absorb(make_dataframe(spark, "sensor_samples", [sample(500, "E")]), 1)
        return collect_sorted_rows(
            job.result(), "behind_norm_name", "front_zk_standard"
        )

    monkeypatch.setattr(Table, "_publish", fail_first_publish)
    with ThreadPoolExecutor() as pool:
        for targets in pool.map(collect_targets_after_replay, table_names):
            assert targets == [("A", 301), *((spec, 300) for spec in "BCDE")]


def test_alerts_check_new_spec_against_target_loaded_after_stream_start(
    spark, tmp_path
):
    def write_and_process_samples(start, spec):
        rows = [sample(start + second, spec, front_zk_op=320.0) for second in range(5)]
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["sensor_samples"], rows),
            landing_dir / f"_{spec}",
        )
        (landing_dir / f"_{spec}").rename(landing_dir / f"{spec}.parquet")
        query.processAllAvailable()

    (landing_dir := tmp_path / "landing").mkdir()
    job = OutOfSpecAlerts(spark, str(tmp_path), ArchivedTargets(spark, str(tmp_path)))
    query = job.start(
        stream_files(spark, str(landing_dir), "sensor_samples", 1),
        processingTime="1 second",
    )
    try:
        write_and_process_samples(0, "A")
        load(
            spark,
            tmp_path,
            "front",
            make_standard("a", 0, 59),
            make_standard("b", -3 * DAY, 119, spec="B"),
        )
        write_and_process_samples(60, "B")
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.result(), "minute_start", "channel", "failed_count"
    ) == [(at(60), "front_zk_op", 5)]


def test_incremental_read_scans_only_active_records(spark, tmp_path):
    monthly_records = [
        make_standard(f"month {month}", -30 * DAY * month, 99 - 30 * DAY * month)
        for month in range(25)
    ]
    for station in ("front", "behind"):
        load(spark, tmp_path, station, *monthly_records)
    targets = ArchivedTargets(spark, str(tmp_path))
    start_epoch_second = (at(0) - datetime(1970, 1, 1)).days * DAY
    assert collect_scan_metrics(
        targets.records(LineStarts({1: start_epoch_second}))
    ) == {"numFiles": 2, "numOutputRows": 2}

    load(spark, tmp_path, "behind", make_standard("two years", -800 * DAY, 99))
    targets.reopen()
    records_with_new_line = targets.records(LineStarts({1: start_epoch_second, 2: 0}))
    assert collect_sorted_rows(records_with_new_line, "id") == [
        ("month 0",),
        ("month 0",),
        ("two years",),
    ]
    assert collect_scan_metrics(records_with_new_line)["numOutputRows"] == 3


def test_reload_and_compaction_do_not_mark_records_as_new(spark, tmp_path):
    existing_records = [
        make_standard("first", 0, 9),
        make_standard("second", 10, 19),
        make_standard("next day", DAY, DAY),
    ]
    for count in (1, 2, 3):
        load(spark, tmp_path, "front", *existing_records[:count])
    processed_loads = ArchivedTargets(spark, str(tmp_path)).loads
    archive = load(spark, tmp_path, "front", *existing_records)
    assert ArchivedTargets(spark, str(tmp_path)).anchors_since(processed_loads) is None

    assert archive.table.compact() == [at(0).date()]
    added_df = load(
        spark, tmp_path, "front", *existing_records, make_standard("late", 20, 29)
    ).added_after(processed_loads["front"])
    assert collect_sorted_rows(added_df, "id") == [("late",)]
    assert collect_scan_metrics(added_df) == {"numFiles": 2, "numOutputRows": 1}
