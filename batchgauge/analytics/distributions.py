"""Distribution statistics for each product's raw measurements across the whole archive."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.quality import EPSILON
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import (
    double_literal,
    explode_variants,
    named_columns,
    record,
)
from batchgauge.schemas import CHANNELS, STATIONS
from batchgauge.session import (
    broadcast_if_small,
    fits_one_task,
    repartition_by_row_count,
    materialize,
)
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
CLIP_SIGMAS = 3
MAX_CLIP_ITERATIONS = 20

# Maximum number of distinct values per group to sigma-clip in a single task.
VALUES_PER_TASK = 2**18

_GROUP_KEYS = ["line_id", "spec", "channel"]
_STATION_CHANNEL_EXPRS = {
    channel: f"CASE WHEN station = '{channel.partition('_')[0]}' THEN {channel} END"
    for channel in CHANNELS
}


def get_running_rows(
    samples: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Deduplicate sensor rows and return their channel values once for each `station` running a named `spec`."""
    specs = {
        f"{station}_spec": f"CASE WHEN {is_running(station, settings.min_speed)} THEN {station}_norm_name END"
        for station in STATIONS
    }
    running_rows = samples.select(
        "line_id", "dt", *CHANNELS, *named_columns(**specs)
    ).where(" OR ".join(f"{spec} <> ''" for spec in specs))
    # Repartition large tables first: duplicates are rare, so map-side deduplication would buffer each task's whole input.
    if not fits_one_task(row_count := samples.count()):
        running_rows = repartition_by_row_count(
            running_rows.selectExpr("*", "CAST(dt AS DATE) AS day"),
            row_count,
            "line_id",
            "day",
        )
    return (
        running_rows.distinct()
        .select(
            "line_id",
            *CHANNELS,
            explode_variants(
                {"station": f"'{name}'", "spec": f"{name}_spec"} for name in STATIONS
            ),
        )
        .where("spec <> ''")
    )


def compute_approx_quantiles(running_rows: DataFrame) -> DataFrame:
    """Estimate five quantiles per spec and channel from `get_running_rows` output, with at most 0.1% rank error."""
    probabilities = ", ".join(
        double_literal(probability) for probability in QUANTILES.values()
    )
    sketches = {
        channel: record(
            count=f"count({value})",
            estimates=f"percentile_approx({value}, array({probabilities}), 2000)",
        )
        for channel, value in _STATION_CHANNEL_EXPRS.items()
    }
    channels = (
        {
            "channel": f"'{channel}'",
            "sample_count": f"{channel}.count",
            **{
                name: f"{channel}.estimates[{index}]"
                for index, name in enumerate(QUANTILES)
            },
        }
        for channel in CHANNELS
    )
    return (
        running_rows.groupBy("spec")
        .agg(*named_columns(**sketches))
        .select("spec", explode_variants(channels))
        .where("sample_count > 0")
    )


def compute_clipped_limits(
    running_rows: DataFrame, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute natural control limits per line, spec and channel by iteratively sigma-clipping `get_running_rows` output.

    Rows are first aggregated to value counts. A gauge has few distinct readings, so a group can usually be clipped
    in a single task. Groups with more than `values_per_task` distinct values are clipped together, using one Spark
    pass per iteration.
    """
    channels = (
        {"channel": f"'{channel}'", "value": value}
        for channel, value in _STATION_CHANNEL_EXPRS.items()
    )
    values = running_rows.select("line_id", "spec", explode_variants(channels)).where(
        "value IS NOT NULL"
    )
    value_counts = materialize(
        values.groupBy(*_GROUP_KEYS, "value").agg(*named_columns(times="count(*)"))
    )
    large_groups = materialize(
        value_counts.groupBy(*_GROUP_KEYS)
        .count()
        .where(f"count > {values_per_task}")
        .drop("count")
    )
    if large_groups.isEmpty():
        clipped = _clip_within_tasks(value_counts)
    else:
        large_groups = broadcast_if_small(large_groups)
        clipped = _clip_within_tasks(
            value_counts.join(large_groups, _GROUP_KEYS, "left_anti")
        ).unionByName(
            _clip_in_passes(value_counts.join(large_groups, _GROUP_KEYS, "left_semi"))
        )
    return clipped.select(
        "*",
        *named_columns(
            lcl=f"mean - {CLIP_SIGMAS} * sigma", ucl=f"mean + {CLIP_SIGMAS} * sigma"
        ),
    )


def _clip_within_tasks(value_counts: DataFrame) -> DataFrame:
    clip_udf = F.pandas_udf(
        _sigma_clip,
        "sample_count bigint, kept_count bigint, round_count int, mean double, sigma double",
    )
    return (
        value_counts.groupBy(*_GROUP_KEYS)
        .agg(*named_columns(counts="sort_array(collect_list(struct(value, times)))"))
        .select(*_GROUP_KEYS, clip_udf("counts.value", "counts.times").alias("clipped"))
        .select(*_GROUP_KEYS, "clipped.*")
    )


def _sigma_clip(value_lists: pd.Series, count_lists: pd.Series) -> pd.DataFrame:
    results = []
    for values, counts in zip(value_lists, count_lists, strict=True):
        sample_count = counts.sum()
        for iteration in range(MAX_CLIP_ITERATIONS + 1):
            inlier_count = counts.sum()
            mean = values @ counts / inlier_count if len(values) > 1 else values[0]
            sigma = np.sqrt((values - mean) ** 2 @ counts / inlier_count)
            inlier_mask = np.abs(values - mean) <= CLIP_SIGMAS * sigma + EPSILON
            if inlier_mask.all() or iteration == MAX_CLIP_ITERATIONS:
                results.append((sample_count, inlier_count, iteration, mean, sigma))
                break
            values = values[inlier_mask]
            counts = counts[inlier_mask]
    return pd.DataFrame(
        results, columns=["sample_count", "kept_count", "round_count", "mean", "sigma"]
    )


def _clip_in_passes(value_counts: DataFrame) -> DataFrame:
    """Sigma-clip large groups using one Spark pass per iteration.

    A group's inliers always form a contiguous value range, so each pass needs only one row of state per group.
    """
    max_deviation = f"{CLIP_SIGMAS} * sigma + {double_literal(EPSILON)}"
    needs_clipping = f"greatest(high - mean, mean - low) > {max_deviation} AND round_count < {MAX_CLIP_ITERATIONS}"
    # Compute moments around the previous mean for numerical stability when values are far from zero.
    mean_shift = "(sum(times * (value - mean)) / sum(times))"
    variance = f"greatest(sum(times * pow(value - mean, 2)) / sum(times) - pow({mean_shift}, 2), 0)"

    initial_aggs = named_columns(
        sample_count="sum(times)",
        round_count="-1",
        mean="sum(times * value) / sum(times)",
        sigma="max(value) - min(value)",
        low="min(value)",
        high="max(value)",
    )
    active = materialize(value_counts.groupBy(*_GROUP_KEYS).agg(*initial_aggs))
    finished = None
    while not active.isEmpty():
        state = materialize(
            value_counts.join(broadcast_if_small(active), _GROUP_KEYS)
            .where(
                f"value BETWEEN low AND high AND abs(value - mean) <= {max_deviation}"
            )
            .groupBy(*_GROUP_KEYS, "sample_count")
            .agg(
                *named_columns(
                    kept_count="sum(times)",
                    round_count="any_value(round_count) + 1",
                    mean=f"if(min(value) = max(value), min(value), any_value(mean) + {mean_shift})",
                    sigma=f"if(min(value) = max(value), 0, sqrt({variance}))",
                    low="min(value)",
                    high="max(value)",
                )
            )
        )
        newly_finished = state.where(f"NOT ({needs_clipping})").drop("low", "high")
        active = state.where(needs_clipping)
        finished = (
            newly_finished if finished is None else finished.unionByName(newly_finished)
        )
    return finished
