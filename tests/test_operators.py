"""Test the generic operators against brute-force implementations across block sizes."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest

from batchgauge.functions.clock import DAY, HOUR
from batchgauge.operators import ordered
from batchgauge.operators.asof import asof_join
from batchgauge.operators.intervals import IntervalIndex, flatten_intervals
from batchgauge.operators.quantiles import exact_median
from batchgauge.session import BROADCAST_BYTES
from tests.builders import at, make_dataframe, collect_sorted_rows

SERIES_SCHEMA = {"key": "int", "second": "bigint", "x": "bigint"}


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    return {
        key: [
            (time, rng.choice((None, None, 1, 1, 2, -5)))
            for time in sorted(rng.sample(range(-90, 90), size))
        ]
        for key, size in enumerate((1, 2, 60))
    }


@pytest.fixture
def rows(spark, series):
    points = [
        {"key": key, "second": second, "x": x}
        for key in series
        for second, x in series[key]
    ]
    return make_dataframe(spark, SERIES_SCHEMA, reversed(points))


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_scan_and_run_numbers_are_independent_of_block_size(rows, series, block_length):
    series_spec = ordered.Series(["key"], ["second"], f"floor(second / {block_length})")
    aggregations = {
        "so_far": ordered.running_sum("x"),
        "rows": ordered.series_sum("1"),
        "peak": ordered.preceding_max("x"),
        "before": ordered.lag_value("second"),
        "after": ordered.lead_value("second"),
        "recent": ordered.preceding_items("array(second)", 3),
    }
    result_df = ordered.scan(
        ordered.number_runs(rows, series_spec, "run", "x"), series_spec, **aggregations
    )
    result_df = ordered.forward_fill(result_df, series_spec, ["x"])

    expected = []
    for key, points in series.items():
        seconds, values = (list(column) for column in zip(*points, strict=True))
        for n, second in enumerate(seconds):
            non_null_values = [x for x in values[: n + 1] if x is not None]
            preceding_max = max((x for x in values[:n] if x is not None), default=None)
            neighbours = (
                [None, *seconds][n],
                [*seconds, None][n + 1],
                seconds[:n][::-1][:3],
            )
            run_number = len(list(groupby(values[: n + 1])))
            filled_value = non_null_values[-1] if non_null_values else None
            expected.append(
                (
                    key,
                    second,
                    run_number,
                    sum(non_null_values),
                    len(points),
                    preceding_max,
                    *neighbours,
                    filled_value,
                )
            )
    assert (
        collect_sorted_rows(result_df, "key", "second", "run", *aggregations, "x")
        == expected
    )


def test_forward_fill_keeps_leading_nulls(spark):
    sparse_df = make_dataframe(
        spark,
        SERIES_SCHEMA,
        [
            {"key": 0, "second": n, "x": x}
            for n, x in enumerate([None, 1, None, 2, None])
        ],
    )
    filled_df = ordered.forward_fill(
        sparse_df, ordered.Series(["key"], ["second"], "second DIV 2"), ["x"]
    )
    assert [x for _, x in collect_sorted_rows(filled_df, "second", "x")] == [
        None,
        1,
        1,
        2,
        2,
    ]


def test_rows_are_numbered_without_gaps(rows):
    numbered_rows = collect_sorted_rows(
        ordered.number_rows(rows, ["key", "second"], "n"), "key", "second", "n"
    )
    assert [n for *_, n in numbered_rows] == list(range(1, rows.count() + 1))
    assert ordered.number_rows(rows.limit(0), ["key"], "n").count() == 0


def test_next_second_lookup_crosses_midnight(spark):
    seconds = [DAY - 100, DAY - 1, DAY + 59, DAY + 120]
    df = make_dataframe(
        spark, SERIES_SCHEMA, [{"key": 0, "second": second} for second in seconds]
    )
    actual = collect_sorted_rows(
        ordered.add_next_second_within(df, ["key"], 60), "second", "next_second"
    )
    assert actual == list(zip(seconds, [None, DAY + 59, None, None], strict=True))


def test_asof_join_matches_latest_row_within_inclusive_tolerance(spark):
    ends = [-HOUR - 10, -HOUR, -30, 3 * HOUR - 60, 3 * HOUR - 50]
    left_rows = [{"k": k, "end": at(end)} for k in ("A", None) for end in ends]
    right_rows = [
        {"k": k, "start": at(start)} for k in ("A", None) for start in (-HOUR, -60)
    ]
    left_df = make_dataframe(spark, {"k": "string", "end": "timestamp_ntz"}, left_rows)
    right_df = make_dataframe(
        spark, {"k": "string", "start": "timestamp_ntz"}, right_rows
    )
    joined_rows = collect_sorted_rows(
        asof_join(left_df, right_df, ["k"], "end", "start", timedelta(hours=3)),
        "k",
        "end",
        "start",
    )
    assert [start for *_, start in joined_rows] == [None] * 6 + [
        at(-HOUR),
        at(-60),
        at(-60),
        None,
    ]


def test_exact_median(spark):
    rng = random.Random(5)
    population = [0.0, -1e-30, 1e-30, 1e12, *(rng.gauss(0, 2) for _ in range(20))]
    groups = {size: rng.choices(population, k=size) for size in range(1, 30)}
    rows = [
        {"key": key, "x": x}
        for key, values in {**groups, 0: []}.items()
        for x in (*values, None)
    ]
    medians_df = exact_median(
        make_dataframe(spark, {"key": "int", "x": "double"}, rows),
        ["key"],
        "x",
        "median",
    )
    assert collect_sorted_rows(medians_df, "key", "median") == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


class TestIntervals:
    SCHEMA = {
        "key": "int",
        "first_second": "bigint",
        "last_second": "bigint",
        "rank": "int",
    }
    POINTS = range(-70, 140)

    @pytest.fixture
    def spans(self):
        rng = random.Random(7)
        starts = rng.choices(range(-60, 60), k=40)
        lengths = (-1, 0, 1, 5, 31, 64, 10**11)
        return [
            (start, start + rng.choice(lengths), rank)
            for rank, start in enumerate(starts)
        ]

    def tables(self, spark, spans):
        intervals_df = make_dataframe(
            spark,
            self.SCHEMA,
            [dict(zip(self.SCHEMA, (0, *span), strict=True)) for span in spans],
        )
        points = [
            {"key": key, "second": second} for key in (0, 1) for second in self.POINTS
        ]
        return intervals_df, make_dataframe(spark, SERIES_SCHEMA, points)

    @pytest.mark.parametrize("grain_bits", [0, 4])
    @pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
    def test_range_join_matches_each_covering_interval_once(
        self, spark, spans, monkeypatch, grain_bits, broadcast_bytes
    ):
        monkeypatch.setattr("batchgauge.session.BROADCAST_BYTES", broadcast_bytes)
        monkeypatch.setattr("batchgauge.operators.intervals.LANE_TILES", 2)
        intervals_df, points_df = self.tables(spark, spans)
        matched_df = IntervalIndex(intervals_df, ["key"], grain_bits).covering(
            points_df
        )
        expected = [
            (second, rank)
            for second in self.POINTS
            for start, end, rank in spans
            if start <= second <= end
        ]
        assert collect_sorted_rows(matched_df, "second", "rank") == expected

    def test_flatten_intervals_keeps_max_rank_per_second(self, spark, spans):
        intervals_df, points_df = self.tables(spark, spans)
        matched_df = IntervalIndex(
            flatten_intervals(intervals_df, ["key"], "rank"), ["key"]
        ).covering(points_df)
        ranks_by_second = {
            second: [rank for start, end, rank in spans if start <= second <= end]
            for second in self.POINTS
        }
        assert collect_sorted_rows(matched_df, "second", "rank") == [
            (second, max(ranks)) for second, ranks in ranks_by_second.items() if ranks
        ]
