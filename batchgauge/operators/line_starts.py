"""Read each line's rows from its own start time, without scanning the older history of other lines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from batchgauge.functions.clock import DAY, date_of, from_epoch_second

# Lines with similar start times share a lower bound to keep the pushed-down filter short.
MAX_BOUND_PREDICATES = 12

# Stored tables duplicate a row's timestamp in these columns, as a date and an epoch second, so Spark can skip files.
DATA_SKIPPING_COLUMNS = ("plant_date", "plant_second")


@dataclass(frozen=True)
class LineStarts:
    """Start times in epoch seconds for selected lines. A plant has few lines, so these are inlined as plan literals."""

    seconds: dict[int, int]

    @classmethod
    def of(cls, lines: DataFrame, second: str) -> LineStarts:
        """Collect start times by evaluating the `second` expression on a DataFrame with one row per `line_id`."""
        return cls(dict(lines.selectExpr("line_id", second).collect()))

    def earlier(self, lookback: timedelta) -> LineStarts:
        """Return a copy with every start time moved back by `lookback`."""
        return LineStarts(
            {
                line: second - int(lookback.total_seconds())
                for line, second in self.seconds.items()
            }
        )

    def first_date(self) -> date:
        """Return the earliest start date, or `date.max` if there are no lines."""
        return min(
            (
                date(1970, 1, 1) + timedelta(second // DAY)
                for second in self.seconds.values()
            ),
            default=date.max,
        )

    def second(self, line_expr: str = "line_id") -> str:
        """Return SQL that looks up a line's start time, yielding null for unlisted lines."""
        return f"try_element_at({self._map()}, {line_expr})"

    def keep(self, df: DataFrame, time: str | None = None) -> DataFrame:
        """Filter to these lines' rows at or after their start times, using the columns described in `time_filter`.

        The exact predicate is combined with simple comparisons that Spark can push down to the source. The per-line
        map lookup is slow, so it is evaluated only for rows before the latest start time.
        """
        lower_bound_predicate = partial(time_filter, df.columns, time, ">=")
        exact_predicate = f"{lower_bound_predicate(max(self.seconds.values(), default=0))} OR {lower_bound_predicate(self.second())}"
        return df.filter(
            f"({build_line_bounds_predicate('line_id', self.seconds, lower_bound_predicate)}) AND ({exact_predicate})"
        )

    def _map(self) -> str:
        entries = ", ".join(
            f"{line}L, {second}L" for line, second in self.seconds.items()
        )
        return f"CAST(map({entries}) AS map<bigint, bigint>)"


def time_filter(
    columns: Collection[str], time: str | None, relation: str, second: int | str
) -> str:
    """Build a `>=` or `<=` predicate comparing `time` and any available `DATA_SKIPPING_COLUMNS` to an epoch second."""
    bounds = {
        time: from_epoch_second(second),
        "plant_date": date_of(second),
        "plant_second": second,
    }
    return " AND ".join(
        f"{column} {relation} {bound}"
        for column, bound in bounds.items()
        if column in columns
    )


def prune_slices(
    slices: DataFrame, start_seconds: Mapping[str, int], other_lines: int | str = "NULL"
) -> DataFrame:
    """Prune `SliceTable` partitions and pages that end before their line's start time. Line codes are SQL literals."""
    entries = ", ".join(
        f"md5({code}), {second}L" for code, second in start_seconds.items()
    )
    start_expr = (
        f"try_element_at(CAST(map({entries}) AS map<string, bigint>), line_key)"
    )
    if start_seconds and "last_second" in slices.columns:
        start_expr = f"if(line_key = 'all', least({min(start_seconds.values())}L, {other_lines}), {start_expr})"
        # The page index treats a long IN list as a range, so use a separate predicate for each line.
        line_predicates = (
            f"line_code = {code} AND last_second >= {second}L"
            for code, second in start_seconds.items()
        )
        other_lines_predicate = " AND ".join(
            [
                *(f"line_code <> {code}" for code in start_seconds),
                f"last_second >= {other_lines}",
            ]
        )
        slices = slices.filter(
            " OR ".join(
                ["last_second IS NULL", *line_predicates, other_lines_predicate]
            )
        )
    pruned = slices.filter(
        f"last_date >= {date_of(f'coalesce({start_expr}, {other_lines})')}"
    )
    return pruned.drop("line_key", "last_date", "last_second")


def build_line_bounds_predicate(
    column: str,
    start_seconds: Mapping[int | str, int],
    lower_bound_predicate: Callable[[int], str],
) -> str:
    """Build a `column IN (...) AND ... OR ...` predicate matching a superset of the rows at or after their line's start.

    Lines are given as SQL literals. They are split into groups at the largest gaps between start times, so a new or
    long-idle line gets its own lower bound.
    """
    lines = sorted(start_seconds, key=start_seconds.get)
    split_indices = sorted(
        range(1, len(lines)),
        key=lambda i: start_seconds[lines[i - 1]] - start_seconds[lines[i]],
    )
    groups = (
        lines[start:end]
        for start, end in pairwise(
            [0, *sorted(split_indices[: MAX_BOUND_PREDICATES - 1]), len(lines)]
        )
    )
    predicates = [
        f"{column} IN ({', '.join(map(str, group))}) AND {lower_bound_predicate(start_seconds[group[0]])}"
        for group in groups
        if group
    ]
    return " OR ".join(predicates) or "1 = 0"
