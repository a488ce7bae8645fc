"""A backward as-of join with a tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from batchgauge.functions.clock import DAY, epoch_second, floor_to
from batchgauge.functions.sql import (
    ROWS_THROUGH_CURRENT,
    all_not_null,
    named_columns,
    over,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row with the same join keys, at or before its time within `tolerance`.

    Unmatched left rows are kept, with nulls. Null keys and timestamps never match. Apart from the join keys, the two
    sides must have distinct column names, and right-side timestamps must be unique per key.

    To avoid a range join, both sides are unioned and windowed by key and day. A right row is replicated into the
    next day's partition if its tolerance extends into that day.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    block_seconds = max(DAY, tolerance_seconds)
    right_cols = [column for column in right.columns if column not in on]

    covered_blocks = f"sequence({floor_to('_second', block_seconds)}, {floor_to(f'_second + {tolerance_seconds}', block_seconds)}, {block_seconds})"
    binned_right = (
        right.filter(all_not_null(*on, right_time))
        .select("*", *named_columns(_second=epoch_second(right_time)))
        .select(
            *on,
            "_second",
            *named_columns(
                _offer=f"struct(_second, {', '.join(right_cols)})", _asks="false"
            ),
        )
        .select("*", *named_columns(_block=f"explode({covered_blocks})"))
    )
    binned_left = left.select(
        "*",
        *named_columns(
            _second=epoch_second(left_time),
            _asks="true",
            _block=floor_to("_second", block_seconds),
        ),
    )

    latest_right_expr = f"last(_offer, true) {over([*on, '_block'], ['_second', '_asks'], ROWS_THROUGH_CURRENT)}"
    matched_exprs = {
        column: f"CASE WHEN _second - _latest._second <= {tolerance_seconds} THEN _latest.{column} END"
        for column in right_cols
    }
    return (
        binned_left.unionByName(binned_right, allowMissingColumns=True)
        .select("*", *named_columns(_latest=latest_right_expr))
        .filter("_asks")
        .select(*left.columns, *named_columns(**matched_exprs))
    )
