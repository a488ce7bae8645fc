"""Studies that recompute process capability from the archive using alternative groupings and rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import floor_to, production_day
from batchgauge.functions.quality import EPSILON
from batchgauge.functions.sql import (
    double_literal,
    explode_variants,
    named_columns,
    over,
)
from batchgauge.operators.batches import BATCH_KEY, trim_edges
from batchgauge.operators.capability import (
    bucket_start,
    compute_channel_stats,
    build_channel_segments,
)
from batchgauge.operators.quantiles import exact_median
from batchgauge.operators.series import explode_valid_samples
from batchgauge.schemas import CHANNELS
from batchgauge.session import materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

# A standard deviation below this is rounding noise and is never used as a divisor.
_MIN_SPREAD = double_literal(1e-6)


def compute_daily_performance(
    channel_segments: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute Pp and Ppk per line, production day and channel, across products.

    Takes the output of `build_channel_segments`. Each sample is normalized to its deviation from its batch's target,
    in units of that batch's half tolerance.
    """
    day = production_day(bucket_start("second", settings))
    sigma = f"CASE WHEN stddev_pop(deviation) >= {_MIN_SPREAD} THEN stddev_pop(deviation) END"
    return (
        explode_valid_samples(channel_segments.filter("usl > lsl"))
        .select("*", *named_columns(deviation="(value - standard) / ((usl - lsl) / 2)"))
        .groupBy(
            "line_id", *named_columns(production_day=day), "station", "metric", "side"
        )
        .agg(
            *named_columns(
                sample_count="count(*)",
                batch_count="count(DISTINCT batch)",
                pass_rate="count_if(value BETWEEN lsl AND usl) / count(*)",
                pp=f"1 / (3 * {sigma})",
                ppk=f"(1 - abs(avg(deviation))) / (3 * {sigma})",
            )
        )
    )


def evaluate_tolerance_scenarios(
    channel_segments: DataFrame, percents: Sequence[int] = (50, 75, 100, 125, 150)
) -> DataFrame:
    """Compute each spec's pass rate with its tolerance scaled to each of the given percentages.

    Takes the output of `build_channel_segments`.
    """
    distance = "abs(value - (usl + lsl) / 2)"
    epsilon = double_literal(EPSILON)
    pass_counts = {
        f"passed_{percent}": f"count_if({distance} <= {double_literal(percent / 200)} * (usl - lsl) + {epsilon})"
        for percent in percents
    }
    scenarios = (
        {"tolerance_percent": str(percent), "passed": f"passed_{percent}"}
        for percent in percents
    )
    return (
        explode_valid_samples(channel_segments.filter("spec IS NOT NULL"))
        .groupBy(*BATCH_KEY, "spec", "metric")
        .agg(*named_columns(valid="count(*)", **pass_counts))
        .select("spec", "station", "metric", "valid", explode_variants(scenarios))
        .groupBy("spec", "station", "metric", "tolerance_percent")
        .agg(
            *named_columns(
                valid_count="sum(valid)",
                pass_count="sum(passed)",
                pass_rate="sum(passed) / sum(valid)",
                batch_count="count(*)",
                clean_batch_count="count_if(passed = valid)",
            )
        )
    )


def evaluate_trim_scenarios(
    untrimmed: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    trim_sizes: Sequence[int] = (0, 12, 30, 60),
) -> DataFrame:
    """Compute each line's pass rate and median Cpk for each edge trim size.

    All scenarios reuse a single `build_sampled_segments` result.
    """
    keys = (*BATCH_KEY, "trim_buckets")
    trimmed = trim_edges(
        untrimmed.withColumn("trim_buckets", F.explode(F.lit(list(trim_sizes)))),
        "trim_buckets",
    )
    group_keys = ["line_id", "station", "metric", "trim_buckets"]
    channel_stats = materialize(
        compute_channel_stats(
            build_channel_segments(trimmed, CHANNELS, settings, keys), settings, keys
        ).select(*group_keys, "side", "valid_count", "qualified_count", "cpk")
    )
    totals = channel_stats.groupBy(*group_keys).agg(
        *named_columns(
            batch_count="count_if(side = 'op')",
            valid_count="sum(valid_count)",
            qualified_count="sum(qualified_count)",
            pass_rate="try_divide(sum(qualified_count), sum(valid_count))",
        )
    )
    return totals.join(
        exact_median(channel_stats, group_keys, "cpk", "median_cpk"), group_keys, "left"
    )


def estimate_transport_lags(
    channel_segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    max_lag_seconds: int = 600,
    min_pairs: int = 30,
) -> DataFrame:
    """Cross-correlate each line's upstream and downstream width deviations at every lag.

    The lag flagged `is_best` is the transport time between the stations. Samples are joined on time bins of
    `max_lag_seconds`, so the work per sample is constant.
    """
    deviations = explode_valid_samples(
        materialize(channel_segments.filter("metric = 'zk' AND side = 'op'"))
    ).select(
        "line_id",
        "station",
        *named_columns(
            time=floor_to("second", settings.bucket_seconds),
            deviation="value - standard",
        ),
    )
    time_bin = floor_to("time", max_lag_seconds)
    upstream = deviations.filter("station = 'front'").select(
        "line_id", *named_columns(period=time_bin, departed="time", x="deviation")
    )
    downstream = deviations.filter("station = 'behind'").select(
        "line_id",
        *named_columns(
            period=f"explode(array({time_bin}, {time_bin} - {max_lag_seconds}))",
            arrived="time",
            y="deviation",
        ),
    )
    correlation = f"""CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= {_MIN_SPREAD}
        THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    END"""
    line_window = over(["line_id"])
    return (
        upstream.join(downstream, ["line_id", "period"])
        .filter(f"arrived - departed BETWEEN 0 AND {max_lag_seconds}")
        .groupBy(
            "line_id", *named_columns(lag_seconds="CAST(arrived - departed AS INT)")
        )
        .agg(*named_columns(pair_count="count(*)", correlation=correlation))
        .filter(f"pair_count >= {min_pairs}")
        .select(
            "*",
            *named_columns(
                is_top=f"correlation >= max(correlation) {line_window} - {double_literal(EPSILON)}"
            ),
        )
        .select(
            "*",
            *named_columns(
                is_best=f"lag_seconds <=> min(CASE WHEN is_top THEN lag_seconds END) {line_window}"
            ),
        )
        .drop("is_top")
    )
