"""Compute batch targets, limits, process capability and conformance from trimmed segments.

Functions that take `keys` use those columns as the batch key. Add columns to the default key to process several
variants of the same batches in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchgauge.functions import quality
from batchgauge.functions.clock import floor_to, from_epoch_second
from batchgauge.functions.numbers import zero_if_constant
from batchgauge.functions.sql import (
    case_when,
    explode_variants,
    named_columns,
    over,
    record,
)
from batchgauge.operators.batches import (
    BATCH_KEY,
    SEGMENT_KEY,
    get_sample_fields,
    effective_target_expr,
    explode_samples,
)
from batchgauge.schemas import METRICS, SIDES, STATIONS
from batchgauge.session import prepare_lookup_table
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

CHANNEL_KEY = (*BATCH_KEY, "metric", "side")
TARGET_COLUMNS = ("standard", *quality.LIMITS)
IS_VALID = "value BETWEEN lsl_valid AND usl_valid"


def resolve_standards(
    segments: DataFrame, channels: Sequence[str], keys: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Add the batch-level targets `zl_standard` and `zk_standard` to each segment.

    A batch's standard is the mean of its samples' targets. Missing targets are imputed with the batch mean (the
    unweighted average of each side's raw mean), so a partially covered batch gets a blended standard.
    """
    metrics = _get_channel_metrics(channels)
    value_arrays = {
        **{metric: f"targets.{metric}_standard" for metric in metrics},
        **{
            name: f"samples.{name}"
            for name in sorted({channel.partition("_")[2] for channel in channels})
        },
    }
    agg_exprs = {}
    for name, values in value_arrays.items():
        agg_exprs[f"{name}_sum"] = (
            f"aggregate({values}, 0D, (total, x) -> total + coalesce(x, 0))"
        )
        agg_exprs[f"{name}_count"] = f"size(array_compact({values}))"
    with_targets = segments.select(
        "*",
        *named_columns(
            targets=f"transform(samples, s -> {effective_target_expr('s')})"
        ),
    )
    segment_totals = with_targets.select("*", *named_columns(**agg_exprs))

    join_keys = [*SEGMENT_KEY, *(key for key in keys if key not in BATCH_KEY)]
    multi_day_totals = segment_totals.filter("batch_samples > size(samples)").select(
        *join_keys,
        *named_columns(
            whole=record(**{name: f"sum({name}) {over(keys)}" for name in agg_exprs})
        ),
    )

    standards = {
        f"{metric}_standard": _blended_standard_expr(metric, channels)
        for metric in metrics
    }
    return (
        segment_totals.join(prepare_lookup_table(multi_day_totals), join_keys, "left")
        .select(
            *segments.columns,
            *named_columns(
                **{name: f"coalesce(whole.{name}, {name})" for name in agg_exprs}
            ),
        )
        .select(*segments.columns, *named_columns(**standards))
    )


def compute_batch_limits(
    segments: DataFrame,
    channels: Sequence[str],
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Return one row per batch and measured metric, with its standard, specification limits and validity limits."""
    gauges = {channel.rpartition("_")[0] for channel in channels}
    metric_variants = (
        {"metric": f"'{metric}'", "standard": f"{metric}_standard"}
        for metric in _get_channel_metrics(channels)
    )
    return (
        resolve_standards(segments, channels)
        .filter("samples_before = 0")
        .select(*BATCH_KEY, explode_variants(metric_variants))
        .filter(_in_list_expr("concat(station, '_', metric)", sorted(gauges)))
        .select("*", *named_columns(**_limit_exprs(channels, settings)))
    )


def build_channel_segments(
    segments: DataFrame,
    channels: Sequence[str],
    settings: ReportSettings = DEFAULT_REPORT,
    keys: Sequence[str] = BATCH_KEY,
) -> DataFrame:
    """Unpivot to one row per segment and channel, with the batch's standard and limits.

    `sample_seconds`, `controls` and `readings` are parallel arrays. `next_reading` is the reading after the segment.
    """
    measurements = sorted({tuple(channel.split("_")[1:]) for channel in channels})
    channel_variants = (
        {
            "metric": f"'{metric}'",
            "side": f"'{side}'",
            "standard": f"{metric}_standard",
            "readings": f"samples.{metric}_{side}",
            "next_reading": f"next_sample.{metric}_{side}",
        }
        for metric, side in measurements
    )
    return (
        resolve_standards(segments, channels, keys)
        .select(
            *keys,
            "spec",
            "block",
            "samples_before",
            "batch_samples",
            *named_columns(sample_seconds="samples.second", controls="samples.control"),
            explode_variants(channel_variants),
        )
        .filter(_in_list_expr("concat_ws('_', station, metric, side)", channels))
        .select("*", *named_columns(**_limit_exprs(channels, settings)))
    )


def compute_channel_stats(
    segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    keys: Sequence[str] = BATCH_KEY,
) -> DataFrame:
    """Aggregate `build_channel_segments` output into time span, capability, counts and rates per batch and channel.

    `rate` evaluates non-overlapping pairs of adjacent samples by their sum, so a high and a low sample can pass
    together. An invalid sample keeps its position and causes its pair to be excluded.
    """
    stats = (
        _pair_samples(segments, keys)
        .groupBy(*keys, "spec", "metric", "side")
        .agg(
            *named_columns(
                **{name: f"any_value({name})" for name in TARGET_COLUMNS},
                start_datetime=bucket_start("min(second)", settings),
                end_datetime=bucket_start("max(second)", settings),
                sample_count="count(value)",
                control_rate=quality.rounded_rate(
                    "count_if(control AND value IS NOT NULL)", "count(value)"
                ),
                mean=quality.round_index("avg(valid)"),
                sigma=zero_if_constant("stddev_pop", "valid"),
                qualified_count="count_if(value BETWEEN lsl AND usl)",
                gt_usl_count="count_if(valid > usl)",
                lt_lsl_count="count_if(valid < lsl)",
                valid_count="count(valid)",
                rate=quality.rounded_rate(
                    "count_if(pair_sum BETWEEN 2 * lsl AND 2 * usl)", "count(pair_sum)"
                ),
            )
        )
    )
    return stats.select(
        "*",
        *named_columns(
            cp=quality.cp("sigma", "lsl", "usl"),
            ca=quality.ca("mean", "lsl", "usl"),
            cpk=quality.cpk("cp", "mean", "sigma", "standard"),
        ),
    )


def compute_side_rollups(channel_stats: DataFrame) -> DataFrame:
    """Roll up `compute_channel_stats` output to one Cpk and one pass rate per batch and metric.

    The rate counts samples, not pairs.
    """
    side_cpk_exprs = [f"max(CASE WHEN side = '{side}' THEN cpk END)" for side in SIDES]
    return channel_stats.groupBy(*BATCH_KEY, "metric").agg(
        *named_columns(
            cpk_avg=quality.side_average(*side_cpk_exprs),
            rate_avg=quality.rounded_rate("sum(qualified_count)", "sum(valid_count)"),
        )
    )


def summarize_batches(
    segments: DataFrame,
    channels: Sequence[str],
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Return one row per batch with its spec, time span and bucket count.

    Stations with a scale also get a weight sample count, and the front station gets an automatic control rate.
    """
    has_scale = _in_list_expr("concat(station, '_zl_op')", channels)
    weight = "zl_op" if "zl_op" in get_sample_fields(segments) else "NULL"
    control_rate = quality.rounded_rate(
        f"count_if(control AND {weight} IS NOT NULL)", f"count({weight})"
    )
    return (
        explode_samples(segments)
        .groupBy(*BATCH_KEY, "spec")
        .agg(
            *named_columns(
                start_datetime=bucket_start("min(second)", settings),
                end_datetime=bucket_start("max(second)", settings),
                bucket_count="count(*)",
                sample_count=f"CASE WHEN {has_scale} THEN count({weight}) END",
                control_rate=f"CASE WHEN station = 'front' THEN {control_rate} END",
            )
        )
    )


def bucket_start(second: str, settings: ReportSettings) -> str:
    """Return SQL for the start of a sample's bucket, which is used as the sample's timestamp."""
    return from_epoch_second(floor_to(second, settings.bucket_seconds))


def _pair_samples(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per sample, adding `valid` (the value, if valid) and `pair_sum` (if it starts a valid pair)."""
    next_readings = "array_append(slice(readings, 2, size(readings)), next_reading)"
    starts_valid_pair = f"(samples_before + position) % 2 = 0 AND {IS_VALID} AND partner BETWEEN lsl_valid AND usl_valid"
    return (
        segments.select("*", *named_columns(partners=next_readings))
        .selectExpr(
            "*",
            "posexplode(arrays_zip(sample_seconds, controls, readings, partners)) AS (position, sample)",
        )
        .select(
            *keys,
            "spec",
            "metric",
            "side",
            *TARGET_COLUMNS,
            *named_columns(
                second="sample.sample_seconds",
                control="sample.controls",
                value="sample.readings",
                partner="sample.partners",
                valid=f"CASE WHEN {IS_VALID} THEN value END",
                pair_sum=f"CASE WHEN {starts_valid_pair} THEN value + partner END",
            ),
        )
    )


def _blended_standard_expr(metric: str, channels: Sequence[str]) -> str:
    """Return SQL for a batch's standard from the sums and counts of its targets (prefixed by `metric`) and sides."""
    station_means = {}
    for station in STATIONS:
        sides = [
            f"{metric}_{side}"
            for side in SIDES
            if f"{station}_{metric}_{side}" in channels
        ]
        if side_means := [f"try_divide({side}_sum, {side}_count)" for side in sides]:
            station_means[station] = f"({' + '.join(side_means)}) / {len(side_means)}"
    batch_mean = case_when("station", station_means)
    return f"""CASE
        WHEN {metric}_count = 0 THEN {batch_mean}
        WHEN {batch_mean} IS NULL THEN {metric}_sum / {metric}_count
        ELSE ({metric}_sum + (batch_samples - {metric}_count) * {batch_mean}) / batch_samples
    END"""


def _limit_exprs(channels: Sequence[str], settings: ReportSettings) -> dict[str, str]:
    limits_by_metric = {
        metric: quality.compute_limits("standard", settings.limit_rule(metric))
        for metric in _get_channel_metrics(channels)
    }
    return {
        name: case_when(
            "metric",
            {metric: limits[name] for metric, limits in limits_by_metric.items()},
        )
        for name in quality.LIMITS
    }


def _get_channel_metrics(channels: Sequence[str]) -> list[str]:
    return [
        metric
        for metric in METRICS
        if any(f"_{metric}_" in channel for channel in channels)
    ]


def _in_list_expr(expression: str, names: Sequence[str]) -> str:
    quoted = ", ".join(f"'{name}'" for name in names)
    return f"{expression} IN ({quoted})"
