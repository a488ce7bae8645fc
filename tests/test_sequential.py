"""Compare queries that cannot be expressed in SQL with sequential reference implementations.

Each query runs with whole batches in one task, and again with chunks small enough to split batches across tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from batchgauge.analytics import distributions, drift, queries, resampling, segments
from batchgauge.definitions import load_sql_definition
from batchgauge.functions.clock import DAY
from batchgauge.operators.capability import CHANNEL_KEY
from batchgauge.operators.series import SAMPLES_PER_CHUNK
from batchgauge.plans.inputs import read_channel_segments, read_samples
from batchgauge.session import materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from tests.builders import (
    at,
    collect_sorted_rows,
    sample,
    make_standard,
    write_input_tables,
)
from tests.comparison import assert_same_rows, run_sql

chunk_sizes = pytest.mark.parametrize("chunk_size", [SAMPLES_PER_CHUNK, 150])


@pytest.fixture(scope="module")
def pieces(spark, awkward_plant):
    return materialize(read_channel_segments(spark, awkward_plant, DEFAULT_REPORT))


@pytest.fixture(scope="module")
def all_series(awkward_plant):
    return run_sql(load_sql_definition("valid_series"), awkward_plant).to_pylist()


@pytest.fixture(scope="module")
def raw_values(awkward_plant):
    return run_sql(load_sql_definition("running_values"), awkward_plant).to_pylist()


def key_of(series):
    return tuple(series[column] for column in CHANNEL_KEY)


def assert_rows(actual, expected):
    actual = actual.toArrow()
    assert expected
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(rows, actual.schema))


def group_values(rows, key_columns, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in key_columns)].append(row[value_column])
    return groups


def assert_near_quantile(estimate, values, probability):
    sorted_values, size = sorted(values), len(values)
    min_rank = math.floor((probability - 0.001) * size)
    max_rank = math.ceil((probability + 0.001) * size) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, size) - 1]
    )


@chunk_sizes
def test_ewma(pieces, all_series, chunk_size):
    expected = []
    for series in all_series:
        mean = series["standard"]
        for time, value in zip(series["times"], series["readings"], strict=True):
            mean = 0.2 * value + 0.8 * mean
            alarm = (
                abs(mean - series["standard"])
                > (series["usl"] - series["lsl"]) / 6 + 1e-9
            )
            expected.append((*key_of(series), time, value, mean, alarm))
    assert_rows(
        drift.compute_ewma_chart(pieces, samples_per_chunk=chunk_size), expected
    )


@chunk_sizes
def test_cusum(pieces, all_series, chunk_size):
    expected = []
    for series in all_series:
        sums = {"high": 0, "low": 0}
        samples_since_reset = 0
        for time, value in zip(series["times"], series["readings"], strict=True):
            score = (value - series["standard"]) / ((series["usl"] - series["lsl"]) / 6)
            sums = {
                "high": max(0, sums["high"] + score - 0.5),
                "low": max(0, sums["low"] - score - 0.5),
            }
            samples_since_reset += 1
            direction = max(sums, key=sums.get)
            if sums[direction] > 5 + 1e-9:
                expected.append(
                    (
                        *key_of(series),
                        time,
                        direction,
                        sums[direction],
                        samples_since_reset,
                    )
                )
                sums = {"high": 0, "low": 0}
                samples_since_reset = 0
    assert_rows(
        drift.detect_cusum_alarms(pieces, samples_per_chunk=chunk_size), expected
    )


@chunk_sizes
def test_mean_shift_segmentation(pieces, all_series, chunk_size):
    def split(times, values, min_shift):
        shifts = {
            split_index: values[:split_index].mean() - values[split_index:].mean()
            for split_index in range(12, len(values) - 11)
        }
        gains = {
            split_index: split_index * (len(values) - split_index) * shift**2
            for split_index, shift in shifts.items()
        }
        max_gain = max(gains.values(), default=0)
        split_index = next(
            (
                split_index
                for split_index, gain in gains.items()
                if gain >= max_gain * (1 - 1e-9)
            ),
            None,
        )
        if split_index is None or abs(shifts[split_index]) <= min_shift + 1e-9:
            return [(times[0], times[-1], len(values), values.mean())]
        return split(times[:split_index], values[:split_index], min_shift) + split(
            times[split_index:], values[split_index:], min_shift
        )

    expected = []
    for series in all_series:
        series_segments = split(
            series["times"],
            np.array(series["readings"]),
            (series["usl"] - series["lsl"]) / 4,
        )
        expected += [
            (*key_of(series), number, *segment)
            for number, segment in enumerate(series_segments, 1)
        ]
    assert len(expected) > len(all_series)
    assert_rows(
        segments.segment_by_mean_shift(pieces, samples_per_chunk=chunk_size), expected
    )


def make_daily_samples(spark, directory, widths_by_day):
    """Return the segments for one channel of a batch that spans many days, with a few samples per day."""
    samples = [
        sample(day * DAY + 10 * n, behind_zk_op=width)
        for day, widths in enumerate(widths_by_day)
        for n, width in enumerate(widths)
    ]
    input_dir = write_input_tables(
        directory, sensor_samples=samples, behind_standards=[make_standard("b", 0, 0)]
    )
    return read_channel_segments(
        spark, input_dir, ReportSettings(trim_buckets=0), "behind"
    ).filter("side = 'op'")


def test_cusum_converges_when_state_carries_across_all_chunks(spark, tmp_path):
    """A constant score of 0.75 raises an alarm at every 21st sample, so each day depends on all earlier ones."""
    alarms_df = drift.detect_cusum_alarms(
        make_daily_samples(spark, tmp_path, [[301.0] * 10] * 12), samples_per_chunk=10
    )
    assert collect_sorted_rows(alarms_df, "dt", "samples_since") == [
        (at(2 * n * DAY + 10 * (n - 1)), 21) for n in range(1, 6)
    ]


def test_finds_all_segments_when_each_iteration_splits_off_only_one(spark, tmp_path):
    channel_df = make_daily_samples(spark, tmp_path, [[292.0] * 12, [308.0] * 12] * 6)
    actual = collect_sorted_rows(
        segments.segment_by_mean_shift(channel_df, samples_per_chunk=12),
        "first_dt",
        "mean",
    )
    assert actual == [(at(day * DAY), (292, 308)[day % 2]) for day in range(12)]


@chunk_sizes
def test_bootstrap_bounds_approximate_reference_percentiles(
    pieces, all_series, chunk_size
):
    rows = (
        resampling.compute_cpk_intervals(pieces, samples_per_chunk=chunk_size)
        .toArrow()
        .to_pylist()
    )
    intervals = {key_of(row): row for row in rows}
    eligible = [
        series
        for series in all_series
        if len(series["readings"]) >= 30 and len(set(series["readings"])) > 1
    ]
    assert eligible and intervals.keys() == set(map(key_of, eligible))

    rng = np.random.default_rng(0)
    for series in eligible:
        resamples = rng.choice(series["readings"], (4000, len(series["readings"])))
        resamples = resamples[np.ptp(resamples, axis=1) > 0]
        cpk_values = (
            (series["usl"] - series["lsl"]) / 2
            - abs(resamples.mean(1) - series["standard"])
        ) / (3 * resamples.std(1))
        p01, p10, p90, p99 = np.quantile(cpk_values, [0.01, 0.1, 0.9, 0.99])
        interval = intervals[key_of(series)]
        assert p01 <= interval["cpk_low"] <= p10 and p90 <= interval["cpk_high"] <= p99
        assert interval["valid_count"] == len(series["readings"])


def test_resample_size_equals_batch_valid_count(pieces, all_series):
    draw_counts = {}
    for row in (
        resampling.resample_chunks(pieces, resamples=20, samples_per_chunk=50)
        .toArrow()
        .to_pylist()
    ):
        draw_counts.setdefault(key_of(row), []).append(row["sums"][::3])
    assert any(
        len(chunks) > 1 and len(set(chunks[0])) > 1 for chunks in draw_counts.values()
    )
    totals = {key: set(np.sum(chunks, axis=0)) for key, chunks in draw_counts.items()}
    assert totals == {
        key_of(series): {len(series["readings"])} for series in all_series
    }


def test_bootstrap_is_deterministic_after_repartitioning(pieces):
    assert_same_rows(
        resampling.compute_cpk_intervals(pieces),
        resampling.compute_cpk_intervals(pieces.repartition(7)),
    )


@pytest.mark.parametrize("values_per_task", [distributions.VALUES_PER_TASK, 45])
def test_sigma_clipping(spark, awkward_plant, raw_values, values_per_task):
    expected = []
    for group, values in group_values(
        raw_values, ("line_id", "spec", "channel"), "value"
    ).items():
        inliers, iterations = np.array(values), 0
        while (
            iterations < 20
            and (
                outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~outlier_mask]
            iterations = iterations + 1
        mean, sigma = inliers.mean(), inliers.std()
        expected.append(
            (
                *group,
                len(values),
                len(inliers),
                iterations,
                mean,
                sigma,
                mean - 3 * sigma,
                mean + 3 * sigma,
            )
        )
    running_df = distributions.get_running_rows(read_samples(spark, awkward_plant))
    assert_rows(
        distributions.compute_clipped_limits(running_df, values_per_task), expected
    )


def test_channel_quantiles_are_within_rank_error(spark, awkward_plant, raw_values):
    groups = group_values(raw_values, ("spec", "channel"), "value")
    rows = queries.approx_channel_quantiles(spark, awkward_plant).collect()
    counts = {(row.spec, row.channel): row.sample_count for row in rows}
    assert counts == {key: len(group) for key, group in groups.items()}
    for row in rows:
        for name, probability in distributions.QUANTILES.items():
            assert_near_quantile(row[name], groups[row.spec, row.channel], probability)


def test_feed_health_estimates_are_within_error_bounds(spark, awkward_plant):
    deliveries = run_sql(
        """SELECT line_code, dt::DATE AS day, dt, epoch(received_at - dt) AS delay
        FROM tag_readings JOIN tag_catalog USING (tag)""",
        awkward_plant,
    ).to_pylist()
    times, delays = (
        group_values(deliveries, ("line_code", "day"), column)
        for column in ("dt", "delay")
    )
    health_rows = queries.approx_feed_health(spark, awkward_plant).collect()
    rows_by_key = {(row.line_code, row.reading_date): row for row in health_rows}
    assert rows_by_key.keys() == times.keys()
    for key, row in rows_by_key.items():
        assert row.delivery_count == len(times[key])
        assert row.active_seconds == pytest.approx(len(set(times[key])), rel=0.03)
        assert_near_quantile(row.delay_p50, delays[key], 0.5)
        assert_near_quantile(row.delay_p99, delays[key], 0.99)
