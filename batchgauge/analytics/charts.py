"""Control charts per batch and channel, computed from the output of `capability.build_channel_segments`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchgauge.functions.quality import EPSILON
from batchgauge.functions.sql import double_literal, named_columns
from batchgauge.operators.capability import (
    CHANNEL_KEY,
    bucket_start,
    compute_channel_stats,
)
from batchgauge.operators.ordered import (
    Series,
    preceding_items,
    running_sum,
    scan,
    series_sum,
)
from batchgauge.operators.series import filter_valid_readings, explode_valid_samples
from batchgauge.session import materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

# Shewhart control chart constants A2 and D4 for subgroups of five.
SUBGROUP_SIZE = 5
MEAN_FACTOR = 0.577
RANGE_FACTOR = 2.114


@dataclass(frozen=True)
class ControlRule:
    """A control chart run rule.

    A sample violates the rule if it is more than `sigmas` standard deviations from the mean and at least `needed`
    of the last `among` samples, including itself, exceed that limit on the same side.
    """

    sigmas: int
    needed: int
    among: int


# The four Western Electric zone rules.
CONTROL_RULES = {
    "one_beyond_3": ControlRule(3, 1, 1),
    "two_of_three_beyond_2": ControlRule(2, 2, 3),
    "four_of_five_beyond_1": ControlRule(1, 4, 5),
    "eight_on_one_side": ControlRule(0, 8, 8),
}


def find_out_of_spec_runs(
    segments: DataFrame, settings: ReportSettings = DEFAULT_REPORT, min_buckets: int = 3
) -> DataFrame:
    """Find runs of consecutive valid samples that are all above or all below the spec limits."""
    out_of_spec = materialize(
        explode_valid_samples(segments)
        .filter("value NOT BETWEEN lsl AND usl")
        .select(*CHANNEL_KEY, "spec", "block", "sample_no", "second", "value", "usl")
        .selectExpr("* EXCEPT (usl)", "if(value > usl, 'high', 'low') AS direction")
    )
    # Gaps and islands: sample number minus rank is constant within a consecutive run.
    return (
        scan(
            out_of_spec,
            Series([*CHANNEL_KEY, "direction"], ["sample_no"], "block"),
            rank=running_sum("1"),
        )
        .groupBy(
            *CHANNEL_KEY,
            "spec",
            "direction",
            *named_columns(stretch="sample_no - rank"),
        )
        .agg(
            *named_columns(
                first_dt=bucket_start("min(second)", settings),
                last_dt=bucket_start("max(second)", settings),
                bucket_count="count(*)",
                peak_value="if(direction = 'high', max(value), min(value))",
            )
        )
        .filter(f"bucket_count >= {min_buckets}")
        .select(
            *CHANNEL_KEY,
            "first_dt",
            "last_dt",
            "spec",
            "direction",
            "bucket_count",
            "peak_value",
        )
    )


def compute_xbar_r_chart(
    segments: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute X-bar and R charts over subgroups of five consecutive samples, all of which must be valid."""
    subgroups = materialize(
        explode_valid_samples(segments)
        .groupBy(
            *CHANNEL_KEY, *named_columns(subgroup=f"sample_no DIV {SUBGROUP_SIZE}")
        )
        .agg(
            *named_columns(
                first_dt=bucket_start("min(second)", settings),
                xbar="avg(value)",
                sample_range="max(value) - min(value)",
                members="count(*)",
            )
        )
        .filter(f"members = {SUBGROUP_SIZE}")
        .drop("members")
    )
    totals = scan(
        subgroups,
        Series(CHANNEL_KEY, ["subgroup"], "CAST(first_dt AS DATE)"),
        xbar_sum=series_sum("xbar"),
        range_sum=series_sum("sample_range"),
        subgroups=series_sum("1"),
    )
    mean_range = "(range_sum / subgroups)"
    epsilon = double_literal(EPSILON)
    return totals.select(
        *subgroups.columns,
        *named_columns(
            centre="xbar_sum / subgroups",
            xbar_lcl=f"centre - {double_literal(MEAN_FACTOR)} * {mean_range}",
            xbar_ucl=f"centre + {double_literal(MEAN_FACTOR)} * {mean_range}",
            range_ucl=f"{double_literal(RANGE_FACTOR)} * {mean_range}",
            xbar_alarm=f"xbar < xbar_lcl - {epsilon} OR xbar > xbar_ucl + {epsilon}",
            range_alarm=f"sample_range > range_ucl + {epsilon}",
        ),
    )


def find_rule_violations(
    segments: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return one row per valid sample and violated run rule, using each batch's own mean and sigma."""
    segments = materialize(segments)
    channel_stats = materialize(
        compute_channel_stats(segments, settings)
        .filter("sigma > 0")
        .select(*CHANNEL_KEY, "mean", "sigma")
    )
    lookback = max(rule.among for rule in CONTROL_RULES.values()) - 1

    def violation_condition(rule: ControlRule) -> str:
        limit = f"{rule.sigmas} * sigma + {double_literal(EPSILON)}"
        exceeds_limit = [
            f"CAST(toward * (lag_{lag} - mean) > {limit} AS INT)"
            for lag in range(rule.among)
        ]
        return (
            f"{exceeds_limit[0]} = 1 AND {' + '.join(exceeds_limit)} >= {rule.needed}"
        )

    violation_exprs = ", ".join(
        f"CASE WHEN {violation_condition(rule)} THEN '{name}' END"
        for name, rule in CONTROL_RULES.items()
    )
    return (
        _with_lags(
            filter_valid_readings(segments).join(channel_stats, list(CHANNEL_KEY)),
            lookback,
            filler="mean",
        )
        .select("*", *named_columns(toward="signum(lag_0 - mean)"))
        .select("*", *named_columns(rule_name=f"explode(array({violation_exprs}))"))
        .filter("rule_name IS NOT NULL")
        .select(
            *CHANNEL_KEY,
            *named_columns(
                dt=bucket_start("sample_seconds", settings),
                rule_name="rule_name",
                direction="if(toward > 0, 'high', 'low')",
                sample_value="lag_0",
            ),
        )
    )


def _with_lags(segments: DataFrame, lookback: int, filler: str) -> DataFrame:
    """Explode segments to one row per sample, with its value in `lag_0` and previous values in `lag_1` onward.

    Lags are computed by slicing each segment's array, so only the tails of preceding segments are shuffled, never
    individual samples. `filler` pads lags that fall before the start of the batch.
    """
    tail = f"slice(readings, greatest(size(readings) - {lookback}, 0) + 1, {lookback})"
    non_empty = materialize(segments).filter("size(readings) > 0")
    history = f"reverse(slice(concat(earlier, array_repeat({filler}, {lookback})), 1, {lookback}))"
    lags = {
        f"lag_{lag}": f"slice(padded, {lookback + 1 - lag}, size(readings))"
        for lag in range(lookback + 1)
    }
    return (
        scan(
            non_empty,
            Series(CHANNEL_KEY, ["block"], "block"),
            earlier=preceding_items(tail, lookback),
        )
        .select("*", *named_columns(padded=f"concat({history}, readings)"))
        .select("*", *named_columns(**lags))
        .selectExpr(
            *CHANNEL_KEY,
            "mean",
            "sigma",
            f"inline(arrays_zip(sample_seconds, {', '.join(lags)}))",
        )
    )
