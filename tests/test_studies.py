"""Tests for uptime, control chart and process study queries against hand-calculated results."""

from __future__ import annotations

from datetime import date
from functools import partial

from batchgauge import ReportSettings
from batchgauge.analytics import queries
from batchgauge.schemas import CHANNELS
from tests.builders import at, sample, make_standard

DAY_START = 30_600


def without_trimming(query):
    return partial(query, settings=ReportSettings(trim_buckets=0))


def make_width_samples(values, start=0):
    """Build input tables for one front channel with target 300, spec limits 296-304 and valid range 290-310."""
    rows = [
        sample(start + 10 * i) | dict.fromkeys(CHANNELS) | {"front_zk_op": value}
        for i, value in enumerate(values)
    ]
    return {
        "sensor_samples": rows,
        "front_standards": [make_standard("f", start, 10**6)],
    }


def test_stop_uses_first_row_cause_and_resumes_only_if_next_row_is_within_one_minute(
    worked,
):
    rows = [
        sample(0),
        sample(1, top_extruder_velocity=5.0),
        sample(61, status=False),
        sample(121),
        sample(130, top_extruder_velocity=None),
        sample(191),
    ]
    columns = "station first_dt last_dt row_count resumed_at stop_seconds cause"
    assert worked(queries.stop_episodes, columns, sensor_samples=rows * 2) == [
        ("behind", at(61), at(61), 1, at(121), 60, "machine_off"),
        ("front", at(1), at(61), 2, at(121), 120, "slow"),
        ("front", at(130), at(130), 1, None, None, "unknown"),
    ]


def test_row_duration_extends_to_next_row_if_within_one_minute(worked):
    rows = [
        sample(DAY_START - 60),
        sample(
            DAY_START, line_velocity_real=30.0, line_velocity_set=40.0, control=False
        ),
        sample(
            DAY_START + 30,
            top_extruder_velocity=5.0,
            line_velocity_real=60.0,
            line_velocity_set=0.0,
        ),
        sample(DAY_START + 91, status=False),
    ]
    columns = """production_day observed_seconds front_running_seconds behind_running_seconds auto_seconds
        availability metres speed_attainment"""
    assert worked(queries.line_availability, columns, sensor_samples=rows * 2) == [
        (date(2022, 3, 12), 60, 60, 60, 60, 1, 20, 1),
        (date(2022, 3, 13), 32, 30, 31, 0, 0.9688, 16, 0.75),
    ]


def test_material_usage_includes_last_second_of_target_validity(worked):
    rows = [
        sample(0, front_zl_op=2.5),
        sample(60),
        sample(90),
        sample(93, top_extruder_velocity=5.0),
    ]
    rows += [sample(94, "B", line_velocity_real=60.0), sample(95, "")]
    columns = "spec metres weighed_metres used_weight target_weight usage_ratio"
    assert worked(
        queries.material_usage,
        columns,
        sensor_samples=rows * 2,
        front_standards=[make_standard("f", 0, 60)],
    ) == [
        ("A", 31, 30, 130, 120, 1.0833),
        ("B", 1, 0, 0, 0, None),
    ]


def test_changeover_requires_named_specs_and_gap_of_at_most_three_hours(worked):
    batches = [
        (0, "A"),
        (10, "B"),
        (10_810, "A"),
        (10_840, "B"),
        (10_850, None),
        (10_860, "A"),
        (21_670, "B"),
    ]
    rows = [
        *(sample(*batch) for batch in batches),
        sample(0, "A", line_id=2),
        sample(100, "B", line_id=2),
    ]
    columns = "from_spec to_spec changeover_count line_count total_seconds max_seconds median_seconds"
    assert worked(
        without_trimming(queries.spec_changeovers), columns, sensor_samples=rows
    ) == [
        ("A", "B", 3, 2, 140, 100, 30),
        ("B", "A", 1, 1, 10_800, 10_800, 10_800),
    ]


def test_excursion_requires_three_consecutive_valid_values_beyond_same_limit(worked):
    values = [
        305,
        310,
        306,
        304,
        305,
        305,
        310.5,
        305,
        295,
        290,
        295,
        None,
        295,
        295,
        296,
    ]
    columns = "first_dt last_dt direction bucket_count peak_value"
    assert worked(
        without_trimming(queries.out_of_spec_excursions),
        columns,
        **make_width_samples(values),
    ) == [
        (at(0), at(20), "high", 3, 310),
        (at(80), at(100), "low", 3, 290),
    ]


def test_xbar_r_chart_uses_only_complete_subgroups_of_five(worked):
    stable_subgroup = [300, 300, 300, 300, 301]
    values = [
        *stable_subgroup,
        300,
        300,
        311,
        300,
        300,
        *stable_subgroup,
        300,
        310,
        305,
        305,
        305,
        300,
    ]
    columns = "subgroup first_dt xbar sample_range centre xbar_lcl xbar_ucl range_ucl xbar_alarm range_alarm"
    limits = (301.8, 299.492, 304.108, 8.456)
    assert worked(
        without_trimming(queries.xbar_r_chart), columns, **make_width_samples(values)
    ) == [
        (0, at(0), 300.2, 1, *limits, False, False),
        (2, at(100), 300.2, 1, *limits, False, False),
        (3, at(150), 305, 10, *limits, True, True),
    ]


def test_control_rule_sigma_thresholds_are_exclusive(worked):
    # These deviations have a mean of exactly 0 and a standard deviation of exactly 1.
    deviations = [
        3.5,
        2,
        2.5,
        1,
        1.5,
        1.5,
        0.5,
        0.5,
        0,
        -3,
        *[0, -1] * 10,
        0.5,
        -0.5,
        *[0] * 16,
    ]
    tables = make_width_samples([300 + deviation for deviation in deviations])
    assert worked(
        without_trimming(queries.control_rule_violations),
        "dt rule_name direction",
        **tables,
    ) == [
        (at(0), "one_beyond_3", "high"),
        (at(20), "two_of_three_beyond_2", "high"),
        (at(40), "four_of_five_beyond_1", "high"),
        (at(50), "four_of_five_beyond_1", "high"),
        (at(70), "eight_on_one_side", "high"),
    ]


def test_batch_spanning_two_production_days_is_counted_in_both(worked):
    tables = make_width_samples([302, 302, 304, 294, 311], start=DAY_START - 20)
    columns = "production_day sample_count batch_count pass_rate pp ppk"
    assert worked(
        without_trimming(queries.production_day_capability), columns, **tables
    ) == [
        (date(2022, 3, 12), 2, 1, 1, None, None),
        (date(2022, 3, 13), 2, 1, 0.5, 0.2667, 0.2),
    ]


def test_scaled_tolerance_limits_are_inclusive(worked):
    columns = "tolerance_percent valid_count pass_count pass_rate clean_batch_count"
    assert worked(
        without_trimming(queries.tolerance_what_if),
        columns,
        **make_width_samples([302, 297, 304, 305, 294, 311]),
    ) == [
        (50, 5, 1, 0.2, 0),
        (75, 5, 2, 0.4, 0),
        (100, 5, 3, 0.6, 0),
        (125, 5, 4, 0.8, 0),
        (150, 5, 5, 1, 1),
    ]


def test_trim_sensitivity_drops_batch_of_twice_the_trim_length(worked):
    tables = make_width_samples([*[305] * 12, *[299, 301] * 18, 300, *[305] * 12])
    tables["sensor_samples"] += [
        sample(1000 + 10 * i, "B") | dict.fromkeys(CHANNELS) for i in range(24)
    ]
    columns = (
        "station metric trim_buckets batch_count valid_count qualified_count median_cpk"
    )
    assert [
        row[2:]
        for row in worked(queries.trim_sensitivity, columns, **tables)
        if row[:2] == ("front", "zk")
    ] == [
        (0, 2, 61, 37, 0.2646),
        (12, 1, 37, 37, 1.3517),
        (30, 1, 1, 1, None),
    ]


def test_transport_lag_requires_thirty_pairs_and_breaks_ties_by_shortest_lag(worked):
    wave = [299, 300, 301, 300] * 9
    tables = make_width_samples(wave[:35]) | {
        "behind_standards": [make_standard("b", 0, 0)]
    }
    for i, row in enumerate(tables["sensor_samples"]):
        row["behind_zk_op"] = wave[i - 1]
    lags = worked(
        without_trimming(queries.station_transport_lag),
        "lag_seconds pair_count is_best correlation",
        **tables,
    )
    assert [row[:3] for row in lags[::2]] == [
        (0, 35, False),
        (20, 33, False),
        (40, 31, False),
    ]
    assert lags[1::2] == [(10, 34, True, 1), (30, 32, False, -1), (50, 30, False, 1)]
