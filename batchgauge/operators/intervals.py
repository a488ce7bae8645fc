"""Point-in-interval range joins implemented as equi-joins.

Each interval is decomposed exactly into tiles: aligned cells whose lengths are powers of two, with at most two of
each length (a dyadic decomposition). A point falls in exactly one cell of each length, so joining on the cell matches
every covering interval once, regardless of its duration, and never compares intervals and points that are far apart.

Intervals have the inclusive epoch seconds `first_second` and `last_second`; points have `second`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import WEEK, floor_to
from batchgauge.functions.sql import named_columns
from batchgauge.operators.ordered import Series, lead_value, scan
from batchgauge.session import (
    SIZE_IN_BYTES_EXPR,
    broadcast_if_small,
    is_broadcastable,
    prepare_lookup_table,
    materialize,
)

LANE_TILES = 200


class IntervalIndex:
    """An interval index that is built once and reused across point lookups.

    Args:
        grain_bits: The smallest cell spans `2 ** grain_bits` seconds. A coarse grain suits dense points: points in
            the same cell share one lookup, at the cost of a few false positives that must be filtered out.
        best: Keep only the maximum value of this column in each cell. Requires `grain_bits=0`.
    """

    def __init__(
        self,
        intervals: DataFrame,
        keys: Sequence[str],
        grain_bits: int = 0,
        best: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._cell = [*keys, "_level", "_cell"]
        self._grain_bits = grain_bits
        tiles = _tile_intervals(intervals, grain_bits)
        if best is not None:
            tiles = tiles.groupBy(*self._cell).agg(F.max(best).alias(best))
        tiles = materialize(tiles)
        size_bytes, self._top_level = tiles.selectExpr(
            SIZE_IN_BYTES_EXPR, "coalesce(max(_level), 0)"
        ).first()

        # A shuffle join would process all matches of a skewed cell in one task, so salt the join key with `_lane`.
        self._lanes = None
        if not is_broadcastable(size_bytes):
            self._lanes = prepare_lookup_table(
                tiles.groupBy(*self._cell).agg(
                    *named_columns(_lanes=f"ceil(count(*) / {LANE_TILES})")
                )
            )
            salt_expr = f"pmod(xxhash64({', '.join(tiles.columns)}), _lanes) AS _lane"
            tiles = materialize(
                tiles.join(self._lanes, self._cell).selectExpr(
                    *tiles.columns, salt_expr
                )
            )
        self._tiles = broadcast_if_small(tiles, size_bytes)

    def covering(self, points: DataFrame) -> DataFrame:
        """Join each point to every interval with matching keys that contains it, returning the columns of both.

        With a coarse grain, `points` is read twice.
        """
        points = points.select(
            "*", *named_columns(_grain=f"shiftright(second, {self._grain_bits})")
        )
        if self._grain_bits == 0:
            return self._probe(points).drop("_grain")
        join_keys = [*self._keys, "_grain"]
        candidates = prepare_lookup_table(
            self._probe(points.select(*join_keys).distinct())
        )
        return (
            points.join(candidates, join_keys)
            .filter("second BETWEEN first_second AND last_second")
            .drop("_grain")
        )

    def _probe(self, points: DataFrame) -> DataFrame:
        with_levels = points.select(
            "*", *named_columns(_level=f"explode(sequence(0, {self._top_level}))")
        )
        probes = with_levels.select(
            "*", *named_columns(_cell="shiftright(_grain, _level)")
        )
        if self._lanes is None:
            return probes.join(self._tiles, self._cell).drop("_level", "_cell")
        return (
            probes.join(self._lanes, self._cell)
            .select("*", *named_columns(_lane="explode(sequence(0, _lanes - 1))"))
            .join(self._tiles, [*self._cell, "_lane"])
            .drop("_level", "_cell", "_lanes", "_lane")
        )


def flatten_intervals(
    intervals: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Split intervals into non-overlapping ranges, each with the maximum `value_column` of the intervals covering it."""
    boundaries = intervals.select(
        *keys, *named_columns(second="explode(array(first_second, last_second + 1))")
    ).distinct()
    disjoint_ranges = scan(
        boundaries,
        Series(keys, ["second"], floor_to("second", WEEK)),
        next_edge=lead_value("second"),
    )
    return (
        IntervalIndex(intervals, keys, best=value_column)
        .covering(disjoint_ranges)
        .groupBy(
            *keys, *named_columns(first_second="second", last_second="next_edge - 1")
        )
        .agg(F.max(value_column).alias(value_column))
    )


def _tile_intervals(intervals: DataFrame, grain_bits: int) -> DataFrame:
    """Decompose each interval into aligned power-of-two tiles.

    At each level, the fully covered cells are `[_from, _to)`. An end cell is a tile if its sibling is out of range.
    """
    start = f"shiftright(first_second, {grain_bits})"
    stop = f"(shiftright(last_second, {grain_bits}) + 1)"
    tiles_expr = "array(CASE WHEN _from & 1 = 1 THEN _from END, CASE WHEN _to & 1 = 1 THEN _to - 1 END)"
    return (
        intervals.filter("first_second <= last_second")
        .select(
            "*",
            *named_columns(
                _level=f"explode(sequence(0, length(bin({stop} - {start})) - 1))"
            ),
        )
        .select(
            "*",
            *named_columns(
                _from=f"-shiftright(-{start}, _level)",
                _to=f"shiftright({stop}, _level)",
            ),
        )
        .filter("_from < _to")
        .select("*", *named_columns(_cell=f"explode({tiles_expr})"))
        .filter("_cell IS NOT NULL")
        .drop("_from", "_to")
    )
