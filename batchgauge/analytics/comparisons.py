"""Cross-batch statistics: long-term variation and comparisons of control modes, sides and stations.

Each analysis is a single aggregation over the output of `integrity.current_batches`.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from batchgauge.functions.numbers import zero_if_constant
from batchgauge.functions.quality import half_tolerance
from batchgauge.functions.sql import (
    all_not_null,
    double_literal,
    explode_variants,
    named_columns,
)
from batchgauge.schemas import METRICS, SIDES, STATIONS
from batchgauge.settings import DEFAULT_REPORT, ReportSettings


def compute_pooled_performance(
    batches: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute long-term Pp and Ppk of final width per line, spec and side by pooling stored batch statistics.

    Offsets and variances are normalized by the half tolerance, so batches with different targets can be pooled.
    """
    half_tol = half_tolerance("behind_zk_standard", settings.width_limits)
    sides = (
        {
            "side": f"'{side}'",
            "offset": f"try_divide(behind_zk_ca_{side}, {half_tol})",
            "cp": _cast_to_double(f"behind_zk_cp_{side}"),
            "samples": f"behind_zk_valid_count_{side}",
        }
        for side in SIDES
    )

    def weighted_mean(value: str) -> str:
        return f"(sum(samples * {value}) / sum(samples))"

    between_variance = f"greatest({weighted_mean('pow(offset, 2)')} - pow({weighted_mean('offset')}, 2), 0)"
    return (
        batches.filter(all_not_null("behind_norm_name", "behind_zk_standard"))
        .select(
            "line_id", *named_columns(spec="behind_norm_name"), explode_variants(sides)
        )
        .filter("offset IS NOT NULL AND cp > 0 AND samples > 0")
        .groupBy("line_id", "spec", "side")
        .agg(
            *named_columns(
                batch_count="count(*)",
                sample_count="sum(samples)",
                mean_offset=weighted_mean("offset"),
                within_variance=weighted_mean("pow(1 / (3 * cp), 2)"),
                between_variance=f"if(min(offset) = max(offset), 0, {between_variance})",
            )
        )
        .select(
            "*",
            *named_columns(
                pp="1 / (3 * sqrt(within_variance + between_variance))",
                ppk="(1 - abs(mean_offset)) * pp",
            ),
        )
    )


def compute_control_effect(batches: DataFrame, min_auto_rate: float = 0.5) -> DataFrame:
    """Compare front-station Cpk under automatic and manual control with Welch's t-test, per line and metric."""
    metrics = (
        {"metric": f"'{metric}'", "cpk": _cast_to_double(f"front_{metric}_cpk_avg")}
        for metric in METRICS
    )
    is_automatic = f"control_rate >= {double_literal(min_auto_rate)}"
    squared_std_errors = (
        f"try_divide({zero_if_constant('var_samp', mode)}, count({mode}))"
        for mode in ("auto", "manual")
    )
    return (
        batches.select("line_id", "control_rate", explode_variants(metrics))
        .filter(all_not_null("control_rate", "cpk"))
        .select(
            "*",
            *named_columns(
                auto=f"if({is_automatic}, cpk, NULL)",
                manual=f"if({is_automatic}, NULL, cpk)",
            ),
        )
        .groupBy("line_id", "metric")
        .agg(
            *named_columns(
                auto_count="count(auto)",
                manual_count="count(manual)",
                auto_cpk="avg(auto)",
                manual_cpk="avg(manual)",
                cpk_gain="avg(auto) - avg(manual)",
                t_value=f"try_divide(avg(auto) - avg(manual), sqrt({' + '.join(squared_std_errors)}))",
            )
        )
    )


def compute_side_differences(batches: DataFrame) -> DataFrame:
    """Compute the systematic difference between the operator side and the drive side, relative to the target."""
    gauges = (
        {
            "station": f"'{station}'",
            "metric": f"'{metric}'",
            "standard": f"{station}_{metric}_standard",
            "gap": f"{_cast_to_double(f'{station}_{metric}_mean_op')} - {station}_{metric}_mean_mc",
        }
        for station, metric in product(STATIONS, METRICS)
    )
    return (
        batches.select("line_id", explode_variants(gauges))
        .filter("gap IS NOT NULL AND standard > 0")
        .select("*", *named_columns(difference="gap / standard"))
        .groupBy("line_id", "station", "metric")
        .agg(
            *named_columns(
                batch_count="count(*)",
                op_higher_count="count_if(difference > 0)",
                mean_difference="avg(difference)",
                sd_difference=zero_if_constant("stddev_samp", "difference"),
                max_abs_difference="max(abs(difference))",
            )
        )
    )


def compute_width_shift(batches: DataFrame) -> DataFrame:
    """Compute width shrinkage between extrusion and cutting, and regress downstream offsets on upstream offsets."""
    sides = (
        {
            "side": f"'{side}'",
            "shrink": f"{_cast_to_double(f'front_zk_mean_{side}')} - behind_zk_mean_{side}",
            "x": _cast_to_double(f"front_zk_ca_{side}"),
            "y": _cast_to_double(f"behind_zk_ca_{side}"),
        }
        for side in SIDES
    )
    covariance = "if(min(y) = max(y), 0, covar_pop(x, y))"
    slope = f"try_divide({covariance}, {zero_if_constant('var_pop', 'x')})"
    return (
        batches.select("line_id", explode_variants(sides))
        .filter(all_not_null("shrink", "x", "y"))
        .groupBy("line_id", "side")
        .agg(
            *named_columns(
                batch_count="count(*)",
                mean_shrink="avg(shrink)",
                slope=slope,
                intercept=f"avg(y) - {slope} * avg(x)",
                correlation=f"try_divide({covariance}, {zero_if_constant('stddev_pop', 'x')} * {zero_if_constant('stddev_pop', 'y')})",
            )
        )
    )


def _cast_to_double(column: str) -> str:
    return f"CAST({column} AS DOUBLE)"
