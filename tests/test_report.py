"""Test the batch quality report against hand-calculated results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from batchgauge import RelativeLimits, ReportSettings
from batchgauge.operators import batches
from batchgauge.operators.cells import sensor_cells
from batchgauge.operators.report import quality_report
from batchgauge.operators.standards import target_records
from batchgauge.schemas import (
    SIDE_COUNTS,
    SIDE_STATS,
    TABLE_SCHEMAS,
    WRITTEN_REPORT_SCHEMA,
)
from tests.builders import (
    at,
    make_dataframe,
    collect_sorted_rows,
    sample,
    make_standard,
)

UNTRIMMED = ReportSettings(trim_buckets=0)


def records(spark, front=(), behind=()):
    return target_records(
        make_dataframe(spark, "front_standards", front),
        make_dataframe(spark, "behind_standards", behind),
    )


def report(spark, samples, settings=UNTRIMMED, schema="sensor_samples", **standards):
    report_df = quality_report(
        make_dataframe(spark, schema, samples), records(spark, **standards), settings
    )
    assert report_df.dtypes == list(WRITTEN_REPORT_SCHEMA.items())
    return sorted(
        report_df.toArrow().to_pylist(),
        key=lambda row: (row["line_id"], row["behind_start_datetime"]),
    )


def test_batch_statistics_when_second_sample_pair_spans_midnight(spark):
    op_widths = [300, 302, 306, 294, 304, 308, 320, 300, None, 299, 296]
    mc_widths = [299, 301, 300, 300, 298, 302, 301, 299, 300, 303, 300]
    samples = [
        sample(10 * n - 30, behind_zk_op=op, behind_zk_mc=mc)
        for n, (op, mc) in enumerate(zip(op_widths, mc_widths, strict=True))
    ]
    (row,) = report(spark, samples, behind=[make_standard("b", -30, 70)])

    def get_side_metrics(side):
        return [row[f"behind_zk_{name}_{side}"] for name in SIDE_STATS + SIDE_COUNTS]

    assert get_side_metrics("op") == pytest.approx(
        [301, 0.3123, 1, 0.2342, 0.666667, 6, 2, 1, 9]
    )
    assert get_side_metrics("mc") == pytest.approx(
        [300.2727, 0.9844, 0.2727, 0.9173, 1, 11, 0, 0, 11]
    )
    assert (row["behind_zk_cpk_avg"], row["behind_zk_rate_avg"]) == pytest.approx(
        (0.5758, 0.85)
    )
    assert (
        row["front_zk_mean_op"],
        row["front_zk_cp_op"],
        row["front_zk_cpk_avg"],
    ) == (300, None, None)
    assert (row["front_count"], row["control_rate"], row["behind_count"]) == (
        11,
        1,
        None,
    )


def test_partial_target_coverage_blends_target_with_measured_values(spark):
    samples = [
        sample(second, front_zk_op=302.0, front_zk_mc=306.0, front_zl_mc=None)
        for second in (-20, -10, 0, 10)
    ]
    (row,) = report(spark, samples, front=[make_standard("f", -20, -10)])
    assert (row["front_zk_standard"], row["front_zl_standard"]) == (302, 2)
    assert (
        row["front_zl_valid_count_mc"],
        row["front_zl_mean_mc"],
        row["front_zl_rate_mc"],
    ) == (0, None, None)


def test_trim_counts_only_running_buckets_and_drops_short_batches(spark):
    samples = [
        sample(10 * n - 400, line_id=length)
        for length in (60, 61, 100)
        for n in range(length)
    ]
    samples += [sample(10 * n, line_id=1, status=n % 2 == 0) for n in range(122)]
    rows = report(spark, samples, ReportSettings())
    spans = [
        (row["line_id"], row["behind_start_datetime"], row["front_count"])
        for row in rows
    ]
    assert spans == [(1, at(600), 1), (61, at(-100), 1), (100, at(-100), 40)]


def test_front_standard_requires_exact_start_match_and_does_not_resume_once_superseded(
    spark,
):
    front_standards = [
        make_standard("early", -1, 100),
        make_standard("long", 1, 100),
        make_standard("nested", 3, 4),
    ]
    front_standards.append(make_standard("other", 6, 9, spec="a"))
    settings = ReportSettings(bucket_seconds=1)
    cells = sensor_cells(
        make_dataframe(spark, "sensor_samples", map(sample, range(8))), settings
    )
    samples_df = batches.explode_samples(
        batches.build_sampled_segments(cells, records(spark, front_standards), settings)
    )
    targets = collect_sorted_rows(
        samples_df.filter("station = 'front'").selectExpr("second", "target.id"),
        "second",
        "id",
    )
    assert [target_id for _, target_id in targets] == [
        None,
        "long",
        "long",
        "nested",
        "nested",
        None,
        None,
        None,
    ]


def test_cutting_station_weight_is_reported_when_columns_are_present(spark):
    schema = {
        **TABLE_SCHEMAS["sensor_samples"],
        "behind_zl_op": "double",
        "behind_zl_mc": "double",
    }
    samples = [
        sample(10 * n, behind_zl_op=4 + n / 16, behind_zl_mc=4.0) for n in (-1, 0, 1)
    ]
    (row,) = report(spark, samples, schema=schema)
    assert (
        row["behind_count"],
        row["behind_zl_standard"],
        row["behind_zl_qualified_count_op"],
    ) == (3, 4, 3)


def test_report_applies_custom_bucket_speed_limit_spec_and_pairing_settings(spark):
    settings = ReportSettings(
        width_limits=RelativeLimits(0.001, 0.5),
        min_speed=10,
        bucket_seconds=300,
        trim_buckets=1,
        pairing_window=timedelta(minutes=5),
        spec_pattern=r"^\d*(\D.*)$",
    )
    samples = [
        sample(
            second,
            spec=f"{second}A",
            line_velocity_real=8.0 if second == 600 else 20.0,
            behind_zk_op=301.0,
        )
        for second in range(0, 1800, 50)
    ]
    (row,) = report(spark, samples, settings, behind=[make_standard("b", 0, 100)])
    assert (row["behind_norm_name"], row["front_norm_name"]) == ("A", None)
    assert (row["behind_start_datetime"], row["behind_end_datetime"]) == (
        at(300),
        at(1200),
    )
    assert (row["behind_zk_gt_usl_count_op"], row["behind_zk_qualified_count_mc"]) == (
        3,
        3,
    )


def test_additional_signals_can_split_batches(spark):
    schema = {
        **TABLE_SCHEMAS["sensor_samples"],
        "front_order": "int",
        "behind_order": "int",
    }
    samples = [
        sample(10 * n, behind_order=order) for n, order in enumerate([7, 7, None, 7])
    ]
    rows = report(
        spark, samples, ReportSettings(trim_buckets=0, split_by=("order",)), schema
    )
    starts = [
        (row["behind_start_datetime"], row["front_start_datetime"]) for row in rows
    ]
    assert starts == [(at(second), at(0)) for second in (0, 20, 30)]


def test_empty_inputs_preserve_schema(spark):
    assert report(spark, []) == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"bucket_seconds": 0},
        {"trim_buckets": -1},
        {"pairing_window": timedelta(hours=-1)},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ReportSettings(**wrong)
