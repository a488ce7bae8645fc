"""Helpers for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ROWS_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from SQL expressions passed as keyword arguments."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{order_clause} {frame})"


def double_literal(value: float) -> str:
    """Build a double literal. Without the suffix, Spark parses a number with a decimal point as DECIMAL."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """Build an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def record(**fields: str) -> str:
    """Build a struct with the given fields."""
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in fields.items()
    )
    return f"named_struct({struct_args})"


def case_when(selector: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up the string `selector` in `cases`, returning null if no key matches."""
    branches = " ".join(
        f"WHEN '{name}' THEN {expression}" for name, expression in cases.items()
    )
    return f"CASE {selector} {branches} END"


def all_not_null(*columns: str) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def explode_variants(variants: Iterable[Mapping[str, str]]) -> Column:
    """Explode each row into one row per variant, where a variant maps column names to expressions."""
    return F.expr(
        f"inline(array({', '.join(record(**variant) for variant in variants)}))"
    )
