"""Tests for bulk payload ingestion, where production lines share data files. The historian is stubbed."""

from __future__ import annotations

from batchgauge.functions.clock import DAY
from batchgauge.sources.historian import ingest_slices, open_landing_table, plan_slices
from tests.builders import at, make_dataframe, collect_sorted_rows
from tests.probes import collect_scan_metrics

RANGE_SCHEMA = {
    "line_code": "string",
    "range_start": "timestamp_ntz",
    "range_end": "timestamp_ntz",
}
LINE_CODES = [f"L'{line} é" for line in range(101)]


def test_backfill_writes_one_file_per_date_and_later_runs_are_incremental(
    spark, tmp_path
):
    tags_df = make_dataframe(
        spark, "tag_catalog", [{"tag": code, "line_code": code} for code in LINE_CODES]
    )

    def ingest(line_codes, days):
        ranges = [
            {"line_code": code, "range_start": at(0), "range_end": at(days * DAY - 1)}
            for code in line_codes
        ]
        slices_df = plan_slices(make_dataframe(spark, RANGE_SCHEMA, ranges))
        landing_table = open_landing_table(spark, str(tmp_path))
        return ingest_slices(
            slices_df, tags_df, lambda *_: '{"Result": {}}', landing_table
        )

    assert collect_sorted_rows(ingest(LINE_CODES, 4), "payload_id") == [
        (payload_id,) for payload_id in range(1, 809)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 4

    second_run_df = ingest(LINE_CODES[:1], 5)
    assert collect_sorted_rows(second_run_df, "line_code", "slice_start") == [
        (LINE_CODES[0], at(half_day * DAY // 2)) for half_day in range(10)
    ]
    assert collect_scan_metrics(second_run_df) == {"numFiles": 5, "numOutputRows": 10}
    assert open_landing_table(spark, str(tmp_path)).read().count() == 810
