"""Test the refresh jobs across successive runs. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from batchgauge import ReportSettings, ResumeSettings
from batchgauge.functions.clock import HOUR
from batchgauge.plans import ingest, refresh
from batchgauge.plans.inputs import open_report
from batchgauge.sources.historian import FetchSettings, http_source
from batchgauge.sources.table import Table
from tests.builders import (
    CATALOGS,
    at,
    make_payload,
    make_response,
    collect_sorted_rows,
    sample,
    make_standard,
    write_input_tables,
)
from tests.probes import stop

UNTRIMMED = ReportSettings(trim_buckets=0)
SPAN_COLUMNS = ("behind_start_datetime", "behind_end_datetime")


@pytest.fixture
def plant(tmp_path):
    valid_payload = make_payload(
        1,
        0,
        299,
        make_response(sample(0), sample(200, "B"), stray={"2022/03/13 00:00:00": 1}),
    )
    tables = {
        "tag_payloads": [valid_payload, make_payload(2, 300, 599, "busy")],
        "front_standards": [make_standard("f", 0, 9, spec=None)],
    }
    return write_input_tables(tmp_path / "in", **CATALOGS, **tables)


def test_refresh_fetches_time_range_from_historian(spark, tmp_path):
    response_path = tmp_path / "L1 2022/03/13 00:00:00 2022/03/13 00:01:39"
    response_path.parent.mkdir(parents=True)
    response_path.write_text(make_response(sample(0)))
    historian = http_source(f"{tmp_path.as_uri()}/{{line}}%20{{start}}%20{{end}}")

    resume_settings = ResumeSettings(
        default_start=at(60), end=at(100), sensor_lookback=timedelta(minutes=1)
    )
    input_dir = write_input_tables(tmp_path / "in", **CATALOGS)
    output_dir = str(tmp_path / "out")
    changes_df = refresh.report_refresh_job(
        spark, input_dir, output_dir, UNTRIMMED, resume_settings, historian=historian
    )
    assert collect_sorted_rows(changes_df, *SPAN_COLUMNS) == [(at(0), at(90))]


def test_refresh_caps_future_end_at_now_and_retries_failed_slice_on_next_run(
    spark, tmp_path
):
    input_dir = write_input_tables(tmp_path / "in", **CATALOGS)
    output_dir = str(tmp_path / "out")
    noon = 12 * HOUR
    specs = {noon - 200: "A", noon - 100: "B", noon + 150: "C", noon + 250: "D"}
    full_response = make_response(
        *(sample(second, spec) for second, spec in specs.items())
    )

    def run_refresh(now_seconds, response):
        def fake_historian(line_code, tags, start, end):
            assert end < f"{current_time:%Y/%m/%d %H:%M:%S}"
            return response

        current_time = at(now_seconds)
        resume_settings = ResumeSettings(
            default_start=at(noon), end=datetime(2035, 1, 1), now=current_time
        )
        source_kwargs = {
            "historian": fake_historian,
            "fetch": FetchSettings(connections=2),
        }
        refresh.report_refresh_job(
            spark, input_dir, output_dir, UNTRIMMED, resume_settings, **source_kwargs
        )
        return collect_sorted_rows(
            open_report(spark, input_dir, output_dir).read(),
            "behind_norm_name",
            "behind_end_datetime",
        )

    assert run_refresh(noon + 50, "busy") == []
    assert run_refresh(noon + 100, full_response) == [
        ("A", at(noon - 110)),
        ("B", at(noon + 90)),
    ]
    expected_ends = [at(noon - 110), at(noon + 140), at(noon + 240), at(noon + 290)]
    assert run_refresh(noon + 300, full_response) == list(
        zip("ABCD", expected_ends, strict=True)
    )


def test_sensor_frame_rebuild_does_not_duplicate_rows(spark, plant, tmp_path):
    assert [
        ingest.sensor_frame_build(spark, plant, str(tmp_path / "out")).count()
        for _ in range(2)
    ] == [300, 300]
