"""Tests for the scalar SQL expressions. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from batchgauge import RelativeLimits, TieredLimits
from batchgauge.functions import clock, numbers, quality, signals
from batchgauge.functions.sql import record
from tests.builders import at, make_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, data_type: str, values: list) -> list:
        df = make_dataframe(spark, {"x": data_type}, [{"x": value} for value in values])
        return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()

    return evaluate_expression


@pytest.mark.parametrize(
    ("signal", "cases"),
    [
        (
            "front_zk_op",
            {"1": 1.0, " -1.5e2\n": -150.0}
            | dict.fromkeys(['"1.5"', "true", "01", "NaN", "1 2"]),
        ),
        (
            "status",
            {"true": True, " false": False}
            | dict.fromkeys(["1", '"true"', "True", "null"]),
        ),
        (
            "front_norm_name",
            {'""': "", '" gr\\u00f6\\n"': " grö\n"}
            | dict.fromkeys(["7", '"a" x', '"a","b"', "'a'"]),
        ),
    ],
)
def test_json_and_variant_values_are_strictly_typed(evaluate, signal, cases):
    column = signals.value_column(signal)
    assert evaluate(
        signals.typed_json("x", f"'{signal}'")[column], "string", list(cases)
    ) == list(cases.values())

    parsed_expr = signals.parse_json_with_sentinel("x")
    variant_expr = f"CASE WHEN {signals.is_valid_json(parsed_expr, 'x')} THEN variant_get({parsed_expr}, '$[0]') END"
    typed_expr = signals.typed_variant(variant_expr, f"'{signal}'")[column]
    assert evaluate(typed_expr, "string", list(cases)) == list(cases.values())


def test_is_valid_json_requires_exactly_one_complete_value(evaluate):
    valid = ["1", " {} ", "null", '"a"']
    invalid = [None, "", "1,2", "1] x", "{}{}", "{'a': 1}", "[1,]", '{"a": ']
    is_json = signals.is_valid_json(signals.parse_json_with_sentinel("x"), "x")
    assert evaluate(is_json, "string", valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_clean_spec_preserves_values_unless_empty_or_malformed(evaluate):
    assert evaluate(
        signals.clean_spec("x"), "string", ["", " ", "A", "A\n", "a\r"]
    ) == [None, " ", "A", None, "a\r"]
    assert evaluate(
        signals.clean_spec("x", r"^\d*(\D.*)$"), "string", ["050KV1", "KV1", "7"]
    ) == ["KV1", "KV1", None]


def test_historian_timestamps_must_be_valid_and_match_exact_format(evaluate):
    out_of_range = ["2022/02/30 00:00:00", "2022/03/13 24:00:00"]
    invalid = [
        *out_of_range,
        "2022/3/13 02:30:00",
        "2022-03-13 02:30:00",
        "2022/03/13 02:30:00\n",
    ]
    parsed = evaluate(
        clock.parse_historian_time("x"), "string", ["2022/03/13 02:30:00", *invalid]
    )
    assert parsed == [at(9000)] + [None] * len(invalid)
    assert evaluate(clock.format_historian_time("x"), "timestamp_ntz", [at(9000)]) == [
        "2022/03/13 02:30:00"
    ]


def test_midpoint_rounds_down_before_and_after_epoch(evaluate):
    midpoint_expr = clock.from_epoch_second(
        clock.midpoint_second("x + INTERVAL 3 SECOND", "x")
    )
    times = [at(9000), datetime(1969, 12, 31, 23, 0, 1)]
    assert evaluate(midpoint_expr, "timestamp_ntz", times) == [
        time + timedelta(seconds=1) for time in times
    ]


def test_timezone_aware_datetime_round_trips_through_plant_time(evaluate):
    local_expr = clock.plant_time_literal(
        datetime(2022, 3, 12, 18, 30, tzinfo=UTC), "+08:00"
    )
    struct_expr = record(local=local_expr, utc=clock.to_utc(local_expr, "+08:00"))
    assert evaluate(struct_expr, "int", [0]) == [
        {"local": at(9000), "utc": datetime(2022, 3, 12, 18, 30)}
    ]


def test_rounds_ties_to_even(evaluate):
    assert evaluate(
        numbers.round_half_even("x", 1), "double", [0.25, 0.75, -0.25, None]
    ) == [0.2, 0.8, -0.2, None]


def test_finite_float_returns_null_for_nan_infinity_and_overflow(evaluate):
    values = [1.5, float("nan"), float("-inf"), 1e39, None]
    assert evaluate(numbers.finite_float("x"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_computes_relative_and_tiered_limits(evaluate):
    def evaluate_limits(rule, standards):
        return evaluate(
            f"array({', '.join(quality.compute_limits('x', rule).values())})",
            "double",
            standards,
        )

    assert evaluate_limits(RelativeLimits(), [2.0, 100.0]) == [
        [1.94, 2.06, 1.9, 2.1],
        [97.000003, 102.999997, 94.999999, 104.999995],
    ]
    assert evaluate_limits(TieredLimits(), [399.0, 400.0]) == [
        [395, 403, 389, 409],
        [390, 410, 385, 415],
    ]
