"""Tests for fetching time slices from a fake historian with configurable failures."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from batchgauge.functions.clock import DAY, HOUR
from batchgauge.sources.historian import (
    FetchError,
    FetchSettings,
    summarize_ingested_slices,
    ingest_slices,
    open_landing_table,
    plan_slices,
)
from tests.builders import at, make_dataframe, collect_sorted_rows

RANGE_SCHEMA = {
    "line_code": "string",
    "range_start": "timestamp_ntz",
    "range_end": "timestamp_ntz",
}
FAST_FETCH_SETTINGS = FetchSettings(
    pause=timedelta(0), connections=2, slices_per_commit=2
)
NOON = "2022/03/13 12:00:00"


@pytest.fixture
def slices(spark):
    return plan_slices(
        make_dataframe(
            spark,
            RANGE_SCHEMA,
            [{"line_code": "L1", "range_start": at(0), "range_end": at(DAY)}],
        )
    )


@pytest.fixture
def fetch(spark, slices, tmp_path):
    """Return a fetch function that fails the noon slice `failures` times and logs each requested slice's start."""
    line_by_tag = {"a": "L1", "b": "L1", "c": "L2"}
    tags_df = make_dataframe(
        spark,
        "tag_catalog",
        [{"tag": tag, "line_code": line} for tag, line in line_by_tag.items()],
    )

    def run_fetch(log_path, failures):
        def fake_historian(line_code, line_tags, start, end):
            with log_path.open("a") as file:
                file.write(f"{start}\n")
            if start == NOON and log_path.read_text().count(NOON) <= failures:
                raise ConnectionError("reset")
            return json.dumps(
                {"Result": {tag: {start: 1, end: 2} for tag in line_tags}}
            )

        log_path.touch()
        return ingest_slices(
            slices,
            tags_df,
            fake_historian,
            open_landing_table(spark, str(tmp_path)),
            FAST_FETCH_SETTINGS,
        )

    return run_fetch


def test_slice_bounds_are_inclusive_and_fetch_succeeds_on_third_attempt(
    fetch, slices, tmp_path
):
    summary_df = summarize_ingested_slices(slices, fetch(tmp_path / "log", failures=2))
    assert collect_sorted_rows(
        summary_df, "slice_start", "slice_end", "tag_count", "entry_count"
    ) == [
        (at(0), at(12 * HOUR - 1), 2, 4),
        (at(12 * HOUR), at(DAY - 1), 2, 4),
        (at(DAY), at(DAY), 2, 2),
    ]


def test_error_identifies_failed_slice_and_restart_fetches_only_missing_slices(
    fetch, tmp_path
):
    first_log, second_log, third_log = (
        tmp_path / name for name in ("first", "second", "third")
    )
    with pytest.raises(FetchError, match=f"L1, {NOON} to 2022/03/13 23:59:59"):
        fetch(first_log, failures=3)
    assert first_log.read_text().count(NOON) == 3

    assert collect_sorted_rows(fetch(second_log, failures=0), "payload_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert sorted(second_log.read_text().splitlines()) == [NOON, "2022/03/14 00:00:00"]
    assert (fetch(third_log, failures=0).count(), third_log.read_text()) == (3, "")


def test_payload_ids_continue_from_max_id_and_scan_old_slices_only_without_metadata(
    spark, fetch, tmp_path
):
    old_payload = {
        "payload_id": 40,
        "line_code": "L1",
        "slice_start": at(-99 * DAY),
        "slice_end": at(-99 * DAY),
    }
    open_landing_table(spark, str(tmp_path)).append(
        make_dataframe(spark, "tag_payloads", [old_payload]).selectExpr(
            "*", "true AS usable"
        )
    )
    (old_file,) = tmp_path.rglob("*.parquet")
    with pytest.raises(FetchError):
        fetch(tmp_path / "first", failures=3)

    old_file.write_text("Made unreadable for this test.")
    assert collect_sorted_rows(
        fetch(tmp_path / "second", failures=0), "payload_id"
    ) == [(41,), (42,), (43,)]


def test_refetches_only_rejected_and_partial_slices_and_retains_all_responses(
    spark, tmp_path
):
    tags_df = make_dataframe(spark, "tag_catalog", [{"tag": "a", "line_code": "L/1 é"}])
    log_path = tmp_path / "log"

    def run_fetch(end, rejected_start=None):
        def fake_historian(line_code, line_tags, start, end):
            with log_path.open("a") as file:
                file.write(f"{start[8:13]}\n")
            return (
                "busy"
                if start == rejected_start
                else json.dumps({"Result": {"a": {start: 1}}})
            )

        log_path.write_text("")
        slices = plan_slices(
            make_dataframe(
                spark,
                RANGE_SCHEMA,
                [{"line_code": "L/1 é", "range_start": at(0), "range_end": at(end)}],
            )
        )
        payloads_df = ingest_slices(
            slices,
            tags_df,
            fake_historian,
            open_landing_table(spark, str(tmp_path)),
            FAST_FETCH_SETTINGS,
        )
        return sorted(log_path.read_text().splitlines()), [
            payload_id
            for (payload_id,) in collect_sorted_rows(payloads_df, "payload_id")
        ]

    assert run_fetch(DAY + 5, rejected_start=NOON) == (
        ["13 00", "13 12", "14 00"],
        [1, 2, 3],
    )
    assert run_fetch(DAY + 9) == (["13 12", "14 00"], [1, 4, 5])
    landing_table = open_landing_table(spark, str(tmp_path))
    assert collect_sorted_rows(landing_table.read(), "payload_id", "usable") == [
        (n, n != 2) for n in range(1, 6)
    ]
    assert landing_table.superseded_files().count() == 0
