"""Test rebuilding the stored report from the full history."""

from __future__ import annotations

import pytest

from batchgauge import ReportSettings
from batchgauge.functions.clock import DAY
from batchgauge.plans.inputs import open_report
from batchgauge.plans.maintenance import report_history, report_rebuild_job
from batchgauge.plans.refresh import incremental_refresh
from batchgauge.sources.plant import read_table
from batchgauge.sources.table import Table
from tests.builders import (
    CATALOGS,
    at,
    collect_sorted_rows,
    sample,
    stored,
    write_input_tables,
)
from tests.comparison import assert_same_rows
from tests.probes import stop

UNTRIMMED = ReportSettings(trim_buckets=0)

# Batches for specs A, B and C start at 0, 30 and 60 seconds.
SAMPLES = [sample(second, "ABC"[second // 30]) for second in range(0, 90, 10)]


def test_rebuild_recovers_from_failure_and_rerun_or_refresh_leaves_report_unchanged(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        stored(1, 0, 5),
        stored(2, 0, 10, shift_name="night", behind_zk_cpk_avg=9.0),
        stored(3, 60, 70),
        stored(4, 80, 99),
        stored(5, 30, 40, line_id=2),
        {"pk": 6, "id": "no-times", "line_id": 1},
        stored(7, -40 * DAY, -39 * DAY),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", **CATALOGS, sensor_samples=SAMPLES, batch_reports=existing_rows
    )
    output_dir = str(tmp_path / "out")
    original_publish = Table._publish
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            Table,
            "_publish",
            lambda table, pending: (
                original_publish(table, pending) if "history" in table.path else stop()
            ),
        )
        report_rebuild_job(spark, input_dir, output_dir, UNTRIMMED)
    assert_same_rows(
        open_report(spark, input_dir, output_dir).read(),
        read_table(spark, input_dir, "batch_reports"),
    )

    changes_df = report_rebuild_job(spark, input_dir, output_dir, UNTRIMMED)
    assert collect_sorted_rows(
        changes_df, "pk", "action", "stored_pk", "behind_end_datetime"
    ) == [
        (1, "delete", 1, at(5)),
        (4, "delete", 4, at(99)),
        (8, "replace", 2, at(20)),
        (9, "insert", None, at(50)),
        (10, "replace", 3, at(80)),
    ]
    rebuilt_df = open_report(spark, input_dir, output_dir).read()
    assert collect_sorted_rows(
        rebuilt_df.filter("pk = 8"), "id", "shift_name", "behind_zk_cpk_avg"
    ) == [("row-2", "night", None)]
    assert_same_rows(
        rebuilt_df.filter("pk < 8"),
        read_table(spark, input_dir, "batch_reports").filter("pk > 4"),
    )
    history_df = report_history(spark, output_dir).read()
    assert collect_sorted_rows(history_df, "pk", "successor_pk") == [
        (1, None),
        (2, 8),
        (3, 10),
        (4, None),
    ]
    assert_same_rows(
        history_df.select(*rebuilt_df.columns),
        read_table(spark, input_dir, "batch_reports").filter("pk <= 4"),
    )

    assert (
        collect_sorted_rows(
            report_rebuild_job(spark, input_dir, output_dir, UNTRIMMED), "action"
        )
        == [("replace",)] * 3
    )
    assert incremental_refresh(spark, input_dir, output_dir, UNTRIMMED).count() == 0
    assert_same_rows(open_report(spark, input_dir, output_dir).read(), rebuilt_df)


def test_rebuild_preserves_checkpoint_newer_than_sensor_data(spark, tmp_path):
    tables = {**CATALOGS, "batch_reports": [stored(1, 0, 20), stored(2, 90, 100)]}
    output_dir = str(tmp_path / "out")
    report_rebuild_job(
        spark,
        write_input_tables(tmp_path / "old", **tables, sensor_samples=SAMPLES),
        output_dir,
        UNTRIMMED,
    )

    extended_samples = [*SAMPLES, *(sample(second, "D") for second in (90, 100, 110))]
    input_dir = write_input_tables(
        tmp_path / "new", **tables, sensor_samples=extended_samples
    )
    assert collect_sorted_rows(
        incremental_refresh(spark, input_dir, output_dir, UNTRIMMED), "pk", "action"
    ) == [(2, "update")]
    sorted_rows = collect_sorted_rows(
        open_report(spark, input_dir, output_dir).read(), "pk", "behind_norm_name"
    )
    assert [spec for _, spec in sorted_rows] == list("ABCD")
