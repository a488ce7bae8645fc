"""Rounding, float casting and dispersion expressions, as the report defines them."""

from __future__ import annotations


def round_half_even(value: str, digits: int) -> str:
    """Scale, round to the nearest integer with ties to even, and scale back, all in double precision.

    Spark's `round` and `bround` work on the decimal expansion and break many ties differently. Ties are
    common: the mean of two four-decimal values is a tie half of the time. Adding zero normalises negative zero.
    """
    return f"(rint(({value}) * 1e{digits}) / 1e{digits} + 0D)"


def finite_float(value: str) -> str:
    """Cast to the nearest float; return null for NaN, infinity and values that overflow a float."""
    float_expr = f"CAST({value} AS FLOAT)"
    return (
        f"CASE WHEN abs({float_expr}) < CAST('Infinity' AS FLOAT) THEN {float_expr} END"
    )


def zero_if_constant(aggregate: str, value: str) -> str:
    """Build a variance or standard deviation aggregate that is exactly 0 for constant input, with no rounding error."""
    return f"({aggregate}({value}) * CAST(min({value}) < max({value}) AS INT))"
