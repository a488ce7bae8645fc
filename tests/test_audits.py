"""Tests for the target, payload and feed audits against hand-computed results. The payloads are synthetic."""

from __future__ import annotations

import json
from functools import partial

from batchgauge import ReportSettings
from batchgauge.analytics import queries
from batchgauge.plans.quality import unreported_batches
from batchgauge.plans.refresh import late_data_restatement
from batchgauge.schemas import CHANNELS, SIGNALS
from tests.builders import CATALOGS, at, make_payload, readings, sample, make_standard


def test_match_audit_assigns_first_applicable_verdict(worked):
    front = [
        make_standard("a", 0, 20),
        make_standard("b", 0, 20),
        make_standard("c", 0, 19),
        make_standard("d", 0, 99, std1=None),
        make_standard("e", 7, 9, std2=0.0),
        make_standard("f", 0, 9, line_no=2),
        make_standard("g", 1, 9),
        make_standard("h", 5, 9, spec="A\n"),
    ]
    behind = [
        make_standard("i", 0, 15, std1=None),
        make_standard("j", 0, 0, std2=0.0, line_no=2),
    ]
    tables = {
        "sensor_samples": [sample(0), sample(0), sample(5, "A\n"), sample(7)],
        "behind_standards": behind,
    }
    assert worked(
        queries.standard_match_audit,
        "id anchor_dt verdict",
        front_standards=front,
        **tables,
    ) == [
        ("a", at(0), "outranked"),
        ("b", at(0), "anchored"),
        ("c", at(0), "outranked"),
        ("d", at(0), "incomplete"),
        ("e", at(7), "anchored"),
        ("f", at(0), "line_not_archived"),
        ("g", at(1), "no_sample"),
        ("h", at(5), "spec_mismatch"),
        ("i", at(7), "anchored"),
        ("j", at(0), "not_positive"),
    ]


def test_overlaps_exclude_records_that_share_only_an_endpoint(worked):
    front = [
        make_standard("a", 0, 10),
        make_standard("b", 10, 20),
        make_standard("C", 9, 11, std1=3.0),
        make_standard("d", 5, 5),
    ]
    behind = [
        make_standard("x", 0, 10, spec=None, std1=9),
        make_standard("y", 0, 10, spec=None),
        make_standard("z", 0, 9, line_no=2),
    ]
    columns = "id_a id_b overlap_start overlap_seconds same_spec same_targets"
    assert worked(
        queries.standard_overlaps,
        columns,
        front_standards=front,
        behind_standards=behind,
    ) == [
        ("C", "a", at(9), 1, True, False),
        ("C", "b", at(10), 1, True, False),
        ("x", "y", at(0), 10, True, True),
    ]


def test_reverting_to_earlier_target_starts_new_version(worked):
    conflicting_records = [
        make_standard("c", 20, 25, std2=301.0),
        make_standard("d", 20, 25, std2=302.0),
        make_standard("e", 20, 24, std2=999.0),
    ]
    front = [
        make_standard("a", 0, 5),
        make_standard("b", 10, 15),
        *conflicting_records,
        make_standard("f", 30, 35),
        make_standard("g", 40, 45, std1=0),
    ]
    columns = "version_no std2 valid_from valid_to record_count"
    assert worked(queries.spec_target_history, columns, front_standards=front) == [
        (1, 300, at(0), at(20), 2),
        (2, 302, at(20), at(30), 1),
        (3, 300, at(30), None, 1),
    ]


def test_detects_one_second_gap_between_valid_slices(worked):
    valid_payloads = [
        make_payload(n, *bounds, '{"Result":{}}')
        for n, bounds in enumerate([(0, 9), (10, 19), (21, 29), (22, 23)])
    ]
    payloads = [
        *valid_payloads,
        make_payload(5, 29, 39, "busy"),
        make_payload(6, 5, 19, "[]"),
        make_payload(7, 100, 99, "busy"),
    ]
    columns = "gap_start gap_end gap_seconds failed_count"
    assert worked(
        queries.payload_coverage_gaps, columns, tag_payloads=payloads, **CATALOGS
    ) == [
        (at(20), at(20), 1, 0),
        (at(30), at(39), 10, 1),
    ]


def test_reports_only_tag_gaps_longer_than_ten_minutes(worked):
    seconds_by_tag = {
        "status": [0, 600, 600, 1201],
        "control": [600, 700, 700, 1201],
        "uncatalogued": [800, 9000],
    }
    feed = readings(
        (tag, second, "null")
        for tag, seconds in seconds_by_tag.items()
        for second in seconds
    )
    columns = "tag silent_from silent_until silent_seconds line_active_seconds"
    assert worked(queries.tag_silence_gaps, columns, tag_readings=feed, **CATALOGS) == [
        ("status", at(600), at(1201), 601, 1)
    ]


def test_forward_fill_is_capped_at_ten_minutes_and_crosses_hour_boundaries(worked):
    values = [(3000, "1"), (3100, '"9"'), (3400, "4"), (5000, "2"), (6600, "7")]
    feed = readings(("front_zk_op", second, value) for second, value in values)
    columns = "hour_start covered_seconds mean_value min_value max_value"
    assert worked(
        queries.tag_time_weighted_hourly, columns, tag_readings=feed, **CATALOGS
    ) == [
        (at(0), 600, 2, 1, 4),
        (at(3600), 1600, 4.375, 2, 7),
    ]


def test_detects_sensor_frozen_for_two_minutes_without_long_gaps(worked):
    seconds_by_value = {
        1.0: [0, 60, 60, 120],
        2.0: [121, 180, 240],
        0.0: [300, 361, 421, 481],
        3.0: [500, 560, 620],
    }
    rows = [
        sample(second, f"spec {second}", status=second != 560)
        | dict.fromkeys(CHANNELS)
        | {"front_zk_op": value}
        for value, seconds in seconds_by_value.items()
        for second in seconds
    ]
    assert worked(
        queries.frozen_sensor_spans,
        "first_dt last_dt row_count frozen_value",
        sensor_samples=rows,
    ) == [
        (at(0), at(120), 3, 1),
        (at(361), at(481), 3, 0),
    ]


def test_each_unreported_batch_has_a_reason(worked):
    rows = [
        *(sample(second) for second in (0, 10, 20)),
        *(sample(second, "B") for second in (30, 40)),
        sample(50, "C", status=False),
        *(sample(second, "D", behind_norm_name="E") for second in (60, 70, 80)),
    ]
    query = partial(unreported_batches, settings=ReportSettings(trim_buckets=1))
    assert worked(
        query, "spec station first_dt running_buckets reason", sensor_samples=rows
    ) == [
        ("B", "behind", at(30), 2, "too_short"),
        ("B", "front", at(30), 2, "too_short"),
        ("C", "behind", at(50), 0, "never_ran"),
        ("C", "front", at(50), 0, "never_ran"),
        ("D", "front", at(60), 3, "unpaired"),
    ]


def test_spec_change_arriving_over_a_minute_late_restates_two_batches(worked):
    initial_values = [(signal, 0, json.dumps(sample(0)[signal])) for signal in SIGNALS]
    spec_changes = [
        ("behind_norm_name", second, spec)
        for second, spec in [(100, '"B"'), (200, '"C"'), (250, '"C"')]
    ]
    feed = readings(
        [*initial_values, *spec_changes, ("status", 300, "true")],
        delays={0: 60, 200: 61},
    )
    query = partial(late_data_restatement, settings=ReportSettings(trim_buckets=0))
    assert worked(
        query,
        "behind_start_datetime outcome early_end final_end",
        tag_readings=feed,
        **CATALOGS,
    ) == [
        (at(0), "same", at(90), at(90)),
        (at(100), "changed", at(240), at(190)),
        (at(200), "added", None, at(300)),
        (at(250), "removed", at(300), None),
    ]
