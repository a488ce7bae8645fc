"""Tests for analytics queries on the stored report, using hand-calculated results that cover each rule's boundary."""

from __future__ import annotations

from datetime import date

from batchgauge.analytics import queries
from batchgauge.functions.clock import DAY, HOUR, WEEK
from batchgauge.plans.maintenance import report_integrity_audit
from tests.builders import at, stored

DAY_START = 8 * HOUR + 1800


def make_report_row(pk, spec="A", cpk=None, start=None, **values):
    start = 10 * pk if start is None else start
    return stored(
        pk, start, start + 5, behind_norm_name=spec, behind_zk_cpk_avg=cpk, **values
    )


def channel(gauge, side, **metrics):
    return {f"{gauge}_{name}_{side}": value for name, value in metrics.items()}


def make_pass_counts(side, qualified, valid):
    return channel("behind_zk", side, qualified_count=qualified, valid_count=valid)


def test_long_view_has_one_row_per_non_null_count_including_zero(worked):
    front = {
        "front_norm_name": "F",
        "front_start_datetime": at(-5),
        "front_zl_mean_mc": 9.0,
    }
    weight = channel("front_zl", "op", valid_count=0, mean=2.0)
    rows = [
        make_report_row(
            1,
            "B",
            start=0,
            **front,
            **weight,
            **make_pass_counts("mc", 6, 7),
            behind_zk_standard=300.0,
        ),
        make_report_row(2, None, start=0, **make_pass_counts("op", 1, 1)),
    ]
    columns = "pk station metric side spec start_datetime standard mean valid_count"
    assert worked(queries.report_long_view, columns, batch_reports=rows) == [
        (1, "behind", "zk", "mc", "B", at(0), 300, None, 7),
        (1, "front", "zl", "op", "F", at(-5), None, 2, 0),
        (2, "behind", "zk", "op", None, at(0), None, None, 1),
    ]


def test_daily_quality_starts_day_at_0830_and_deduplicates_batches(worked):
    rows = [
        make_report_row(1, start=DAY_START - 1, **make_pass_counts("op", 0, 0)),
        make_report_row(2, "stored again as row 3", 9.0, DAY_START),
        make_report_row(
            3,
            "A",
            1.0,
            DAY_START,
            control_rate=1.0,
            front_count=30,
            **make_pass_counts("op", 8, 10),
        ),
        make_report_row(
            4,
            "a",
            2.0,
            40_000,
            control_rate=0.5,
            front_count=10,
            **make_pass_counts("op", 1, 5),
            **make_pass_counts("mc", 3, 5),
        ),
        make_report_row(5, None, None, 50_000, control_rate=0.0, front_count=0),
    ]
    columns = "production_day batch_count spec_count behind_zk_pass_rate mean_cpk control_rate"
    assert worked(queries.daily_line_quality, columns, batch_reports=rows) == [
        (date(2022, 3, 12), 1, 1, None, None, None),
        (date(2022, 3, 13), 3, 2, 0.6, 1.5, 0.875),
    ]


def test_rollup_has_four_levels_and_excludes_null_specs(worked):
    rows = [
        make_report_row(1, "A", 1.33, **make_pass_counts("mc", 3, 4)),
        make_report_row(2, "A", 1.32),
        make_report_row(3, "B", line_id=2),
        make_report_row(4, None, 5.0),
    ]
    columns = (
        "level spec line_id batch_count capable_count pass_rate min_cpk median_cpk"
    )
    assert worked(queries.spec_quality_rollup, columns, batch_reports=rows) == [
        ("line", None, 1, 2, 1, 0.75, 1.32, 1.325),
        ("line", None, 2, 1, 0, None, None, None),
        ("plant", None, None, 3, 1, 0.75, 1.32, 1.325),
        ("spec", "A", None, 2, 1, 0.75, 1.32, 1.325),
        ("spec", "B", None, 1, 0, None, None, None),
        ("spec_line", "A", 1, 2, 1, 0.75, 1.32, 1.325),
        ("spec_line", "B", 2, 1, 0, None, None, None),
    ]


def test_long_term_performance_pools_batches_across_tolerance_threshold_at_400(worked):
    batches = [
        (399.0, 1.0, 1.0, 1),
        (400.0, -2.5, 1.0, 3),
        (400.0, 9.0, 0.0, 5),
        (400.0, 9.0, 1.0, 0),
    ]
    rows = [
        make_report_row(
            pk,
            behind_zk_standard=target,
            **channel("behind_zk", "op", ca=ca, cp=cp, valid_count=count),
        )
        for pk, (target, ca, cp, count) in enumerate(batches)
    ]
    columns = "side batch_count sample_count mean_offset within_variance between_variance pp ppk"
    assert worked(queries.long_term_performance, columns, batch_reports=rows) == [
        ("op", 2, 4, -0.125, 0.1111, 0.0469, 0.8386, 0.7338)
    ]


def test_five_worst_batches_per_month_break_ties_by_pk_and_channel_name(worked):
    rows = [
        make_report_row(pk, start=100 - pk, behind_zk_cpk_op=cpk)
        for pk, cpk in enumerate([1, 0.5, 0.5, 2, 3, 3, None])
    ]
    rows[1] |= {"front_zl_cpk_op": 0.5, "behind_zk_cpk_mc": 0.5}
    rows.append(make_report_row(8, start=19 * DAY, front_zk_cpk_mc=9.0))
    march, april = date(2022, 3, 1), date(2022, 4, 1)
    assert worked(
        queries.worst_batches_per_line,
        "month_start place pk worst_channel",
        batch_reports=rows,
    ) == [
        (march, 1, 1, "behind_zk_mc"),
        (march, 2, 2, "behind_zk_op"),
        (march, 3, 0, "behind_zk_op"),
        (march, 4, 3, "behind_zk_op"),
        (march, 5, 4, "behind_zk_op"),
        (april, 1, 8, "front_zk_mc"),
    ]


def test_lines_with_equal_pass_rates_have_same_rank(worked):
    counts = [(1, 9, 10), (2, 4, 5), (2, 5, 5), (3, 1, 2), (4, 0, 0)]
    rows = [
        make_report_row(pk, line_id=line, **make_pass_counts("op", qualified, valid))
        for pk, (line, qualified, valid) in enumerate(counts)
    ]
    columns = "line_id batch_count pass_rate place gap_to_best"
    assert worked(queries.line_ranking_per_spec, columns, batch_reports=rows) == [
        (1, 1, 0.9, 1, 0),
        (2, 2, 0.9, 1, 0),
        (3, 1, 0.5, 3, 0.4),
    ]


def test_trend_windows_span_five_batches_and_less_than_one_week(worked):
    starts = [0, WEEK - 1, WEEK, WEEK + 1, WEEK + 2, WEEK + 3]
    rows = [
        *(
            make_report_row(pk, "A", float(pk), start)
            for pk, start in enumerate(starts, 1)
        ),
        make_report_row(7, "a", 9.0),
        make_report_row(8),
    ]
    assert worked(
        queries.capability_trend,
        "pk previous_cpk cpk_change moving_cpk week_cpk",
        batch_reports=rows,
    ) == [
        (1, None, None, 1, 1),
        (2, 1, 1, 1.5, 1.5),
        (3, 2, 1, 2, 2.5),
        (4, 3, 1, 2.5, 3),
        (5, 4, 1, 3, 3.5),
        (6, 5, 1, 4, 4),
        (7, None, None, 9, 9),
    ]


def test_streak_requires_three_batches_with_cpk_below_one_and_ignores_nulls(worked):
    cpk_values = [0.5, 0.9, None, 0.8, 1.0, 0.7, 0.7, 1.0, 0.25, 0.6, 0.6]
    rows = [make_report_row(pk, "AB"[pk > 8], cpk) for pk, cpk in enumerate(cpk_values)]
    columns = "first_start last_start batch_count spec_count min_cpk ongoing"
    assert worked(queries.low_capability_streaks, columns, batch_reports=rows) == [
        (at(0), at(30), 3, 1, 0.5, False),
        (at(80), at(100), 3, 2, 0.25, True),
    ]


def test_control_rate_of_at_least_half_counts_as_automatic(worked):
    batches = [(0.5, 2.0), (1.0, 4.0), (0.49, 1.0), (0.0, 1.0), (None, 9.0)]
    rows = [
        make_report_row(pk, control_rate=rate, front_zk_cpk_avg=cpk)
        for pk, (rate, cpk) in enumerate(batches)
    ]
    rows[0]["front_zl_cpk_avg"] = 1.5
    columns = "metric auto_count manual_count auto_cpk manual_cpk cpk_gain t_value"
    assert worked(queries.auto_control_effect, columns, batch_reports=rows) == [
        ("zk", 2, 2, 3, 1, 2, 2),
        ("zl", 1, 0, 1.5, None, None, None),
    ]


def test_side_differences_are_relative_to_a_positive_standard(worked):
    batches = [(101.0, 100.0), (100.0, 100.0), (96.0, 100.0), (500.0, 0.0)]
    rows = [
        make_report_row(
            pk, front_zk_mean_op=mean, front_zk_mean_mc=100.0, front_zk_standard=target
        )
        for pk, (mean, target) in enumerate(batches)
    ]
    rows[0] |= {
        "behind_zk_mean_op": 201.0,
        "behind_zk_mean_mc": 200.0,
        "behind_zk_standard": 200.0,
    }
    columns = "station batch_count op_higher_count mean_difference sd_difference max_abs_difference"
    assert worked(queries.side_imbalance, columns, batch_reports=rows) == [
        ("behind", 1, 1, 0.005, None, 0.005),
        ("front", 3, 1, -0.01, 0.0265, 0.04),
    ]


def test_width_shift_fits_linear_regression_and_handles_zero_variance(worked):
    def make_width_metrics(side, front_ca, behind_ca):
        return channel("front_zk", side, mean=300.0, ca=front_ca) | channel(
            "behind_zk", side, mean=299 - front_ca, ca=behind_ca
        )

    rows = [
        make_report_row(
            x, **make_width_metrics("op", x, y), **make_width_metrics("mc", x, 1)
        )
        for x, y in [(0, 1), (1, 3), (2, 2)]
    ]
    rows.append(make_report_row(3, line_id=2, **make_width_metrics("op", 0, 1)))
    columns = "line_id side batch_count mean_shrink slope intercept correlation"
    assert worked(queries.station_width_shift, columns, batch_reports=rows) == [
        (1, "mc", 3, 2, 0, 1, None),
        (1, "op", 3, 2, 0.5, 1.5, 0.5),
        (2, "op", 1, 1, None, None, None),
    ]


def test_pareto_marks_defects_vital_until_cumulative_share_reaches_80_percent(worked):
    rows = [
        make_report_row(
            1,
            "A",
            behind_zk_gt_usl_count_op=3,
            behind_zk_gt_usl_count_mc=1,
            behind_zk_lt_lsl_count_op=4,
        ),
        make_report_row(2, "a", front_zl_gt_usl_count_op=2, front_zl_lt_lsl_count_op=0),
        make_report_row(3, None, front_zl_gt_usl_count_op=50),
    ]
    columns = "place spec station direction defect_count share cumulative_share vital"
    assert worked(queries.nonconformance_pareto, columns, batch_reports=rows) == [
        (1, "A", "behind", "high", 4, 0.4, 0.4, True),
        (2, "A", "behind", "low", 4, 0.4, 0.8, True),
        (3, "a", "front", "high", 2, 0.2, 1, False),
    ]


def test_audit_flags_each_rule_violation_and_accepts_boundary_values(worked):
    def make_counts(valid, below_lsl):
        return channel(
            "front_zl",
            "mc",
            valid_count=valid,
            qualified_count=1,
            gt_usl_count=1,
            lt_lsl_count=below_lsl,
        )

    rows = [
        stored(1, 0, 10, **make_counts(3, 1)),
        stored(2, 10, 20, **make_counts(9, None)),
        stored(3, 19, 30),
        stored(4, 40, 40),
        stored(5, 40, 39),
        stored(6, 50, 55) | {"behind_end_datetime": None},
        stored(7, 60, 65, **make_counts(4, 1)),
        stored(8, 70, 75, front_start_datetime=at(75 - 3 * HOUR), front_norm_name="A"),
        stored(9, 80, 85, front_start_datetime=at(84 - 3 * HOUR)),
        stored(10, 90, 95, front_start_datetime=at(95)),
        stored(
            11,
            100,
            105,
            front_start_datetime=at(106),
            front_norm_name="A",
            behind_norm_name="a",
        ),
    ]
    assert worked(report_integrity_audit, "pk rule_name", batch_reports=rows) == [
        (3, "overlap"),
        (4, "repeated_start"),
        (5, "backwards"),
        (6, "missing_time"),
        (7, "counts_disagree"),
        (9, "bad_pairing"),
        (11, "bad_pairing"),
        (11, "spec_mismatch"),
    ]
