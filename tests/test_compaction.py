"""Tests for small-file compaction of landing and quarantine tables. The historian and its errors are simulated."""

from __future__ import annotations

from datetime import timedelta
from threading import Barrier

from batchgauge import ReportSettings, ResumeSettings
from batchgauge.functions.clock import DAY
from batchgauge.plans.refresh import report_refresh_job
from batchgauge.sources.historian import FetchSettings, open_landing_table
from batchgauge.streaming.feed import LatestTagValues, PayloadIngest
from batchgauge.streaming.increments import IncrementalTable
from batchgauge.streaming.reports import LiveReport
from batchgauge.streaming.targets import ArchivedTargets
from tests.builders import (
    CATALOGS,
    at,
    make_dataframe,
    make_payload,
    make_response,
    collect_sorted_rows,
    sample,
    write_input_tables,
)
from tests.probes import collect_scan_metrics

REJECTED_PAYLOADS = [
    make_payload(n, start, start, "busy")
    for n, start in enumerate((-2 * DAY, 5 - 2 * DAY, -DAY), 1)
]


def test_refresh_compacts_closed_landing_partitions_and_retains_all_responses(
    spark, tmp_path
):
    input_dir = write_input_tables(tmp_path / "in", **CATALOGS)
    output_dir = f"{tmp_path}/out"
    response = make_response(sample(0))
    for row in REJECTED_PAYLOADS:
        open_landing_table(spark, output_dir).append(
            make_dataframe(spark, "tag_payloads", [row]).selectExpr(
                "*", "false AS usable"
            )
        )

    resume_settings = ResumeSettings(
        default_start=at(60), end=at(100), sensor_lookback=timedelta(minutes=1)
    )
    source_options = {
        "historian": lambda *_: response,
        "fetch": FetchSettings(connections=1),
    }
    changes = report_refresh_job(
        spark,
        input_dir,
        output_dir,
        ReportSettings(trim_buckets=0),
        resume_settings,
        **source_options,
        compact=True,
    )
    assert collect_sorted_rows(changes, "action", "behind_end_datetime") == [
        ("insert", at(90))
    ]
    landing_table = open_landing_table(spark, output_dir)
    assert collect_sorted_rows(landing_table.read(), "payload_id", "usable") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert (
        collect_scan_metrics(landing_table.read())["numFiles"],
        landing_table.notes["last_payload_id"],
    ) == (3, 4)


def test_stream_quarantine_still_deduplicates_after_compaction(spark, tmp_path):
    tags_df, lines_df = (
        make_dataframe(spark, name, CATALOGS[name])
        for name in ("tag_catalog", "line_catalog")
    )
    job = PayloadIngest(spark, str(tmp_path), tags_df, lines_df)
    for micro_batch_id, row in enumerate(REJECTED_PAYLOADS):
        job.absorb(make_dataframe(spark, "tag_payloads", [row]), micro_batch_id)
    assert job.compact()[f"{tmp_path}/quarantine/payloads"] == [at(-2 * DAY).date()]

    job.absorb(
        make_dataframe(spark, "tag_payloads", REJECTED_PAYLOADS), len(REJECTED_PAYLOADS)
    )
    assert collect_scan_metrics(job.quarantine.read("payloads")) == {
        "numFiles": 2,
        "numOutputRows": 3,
    }


def test_stream_tables_are_compacted_concurrently(spark, tmp_path, monkeypatch):
    start_barrier = Barrier(3, timeout=20)
    output_dir = str(tmp_path)

    def fake_compact(incremental_table):
        start_barrier.wait()
        return [incremental_table.table.path]

    monkeypatch.setattr(IncrementalTable, "compact", fake_compact)
    paths = [
        f"{output_dir}/{name}"
        for name in ("sensor_cells", "batch_figures", "quality_report")
    ]
    assert LiveReport(
        spark, output_dir, ArchivedTargets(spark, output_dir)
    ).compact() == {path: [path] for path in paths}
    assert (
        LatestTagValues(
            spark, output_dir, make_dataframe(spark, "tag_catalog")
        ).compact()
        == {}
    )
