"""Recommend the fastest speeds at which a line is expected to meet the required Cpk for a product.

Each product has its own baseline capability on each line, which decreases with speed. A single product has too few
runs to estimate that slope, so it is pooled over a line's products and shrunk towards the plant-wide slope.
Recommendations never extrapolate: they always use the line and extruder speeds of an observed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.quality import CAPABLE_CPK, INCAPABLE_CPK
from batchgauge.functions.sql import double_literal, named_columns, record
from batchgauge.operators.report import align_batches
from batchgauge.session import prepare_lookup_table, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

# Z-score for a one-sided 90% confidence bound on the expected Cpk.
CONFIDENCE_Z_SCORE = 1.282

# Weight of the prior slope, equivalent to ten runs whose speeds deviate 3% from their product's mean.
PRIOR_SPREAD = 10 * 0.03**2

# Prior variance of Cpk between comparable runs, which matters less as more runs are observed.
PRIOR_VARIANCE = 0.1

# Minimum number of runs per line and product required for a recommendation.
MIN_RUNS = 3

_PRODUCT_KEY = ["line_id", "spec"]


def build_production_runs(
    conditions: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the speeds and worst `cpk` across stations for each front batch in `measure_conditions` that has a spec.

    `cpk` is null if it is unknown for the batch or for any behind batch that it fed, e.g. after a scale failure.
    """
    downstream = (
        align_batches(conditions, settings)
        .groupBy("line_id", *named_columns(batch="front_batch"))
        .agg(
            *named_columns(
                final_cpk="min(behind_bounded_cpk)",
                unmeasured="bool_or(behind_bounded_cpk IS NULL)",
            )
        )
    )
    worst_cpk_expr = (
        "if(bounded_cpk IS NULL OR unmeasured, NULL, least(bounded_cpk, final_cpk))"
    )
    return (
        conditions.filter("station = 'front' AND spec IS NOT NULL AND line_speed > 0")
        .join(downstream, ["line_id", "batch"], "left")
        .selectExpr(
            *_PRODUCT_KEY, "line_speed", "extruder_speed", f"{worst_cpk_expr} AS cpk"
        )
    )


def recommend_speeds(runs: DataFrame, required_cpk: float = CAPABLE_CPK) -> DataFrame:
    """Return the recommended speeds and their expected Cpk for each line and spec in `build_production_runs`.

    The `outlook` is `capable` if the lower confidence bound meets `required_cpk`, and `likely` if only the expected
    Cpk does. The fastest speed with the better of these outlooks is recommended. Otherwise the speeds are null and the
    outlook gives the reason: `too_few_runs` with known Cpk, or a best expected Cpk that is `marginal` or `incapable`.
    """
    grade_expr = f"""CASE
        WHEN run_count < {MIN_RUNS} THEN 0
        WHEN bound >= {double_literal(required_cpk)} THEN 4
        WHEN expected >= {double_literal(required_cpk)} THEN 3
        WHEN expected >= {double_literal(INCAPABLE_CPK)} THEN 2
        ELSE 1
    END"""
    when_recommended = "CASE WHEN grade >= 3 THEN {} END".format
    recommendation = record(
        line_speed=when_recommended("line_speed"),
        extruder_speed=when_recommended("extruder_speed"),
        speed_gain=when_recommended("gain"),
        expected_cpk="expected",
        cpk_lower_bound="bound",
        outlook="array('too_few_runs', 'incapable', 'marginal', 'likely', 'capable')[grade]",
    )
    ranking_key = "struct(grade, if(grade >= 3, line_speed, expected), line_speed, extruder_speed)"
    runs = materialize(runs)
    best_runs = (
        _add_expected_cpk(runs.filter("cpk IS NOT NULL"))
        .select("*", *named_columns(grade=grade_expr))
        .groupBy(*_PRODUCT_KEY, "run_count", "usual_line_speed")
        .agg(*named_columns(advice=f"max_by({recommendation}, {ranking_key})"))
        .selectExpr("* EXCEPT (advice)", "advice.*")
    )
    products = runs.select(*_PRODUCT_KEY).distinct()
    return products.join(best_runs, _PRODUCT_KEY, "left").fillna(
        {"run_count": 0, "outlook": "too_few_runs"}
    )


def _add_expected_cpk(runs: DataFrame) -> DataFrame:
    """Add each run's relative speed `gain`, the `expected` Cpk at that speed, and its lower confidence `bound`."""
    product_stats = materialize(
        runs.groupBy(*_PRODUCT_KEY).agg(
            *named_columns(
                run_count="count(*)",
                usual_line_speed="avg(line_speed)",
                mean_cpk="avg(cpk)",
                sxx="count(*) * var_pop(line_speed) / pow(avg(line_speed), 2)",
                sxy="count(*) * covar_pop(line_speed, cpk) / avg(line_speed)",
                syy="count(*) * var_pop(cpk)",
            )
        )
    )
    prior_weight = double_literal(PRIOR_SPREAD)
    plant_slope, residual_variance = product_stats.selectExpr(
        f"coalesce(sum(sxy) / (sum(sxx) + {prior_weight}), 0)",
        f"""coalesce((sum(syy) - pow(sum(sxy), 2) / (sum(sxx) + {prior_weight}) + {double_literal(PRIOR_VARIANCE)})
            / (sum(run_count - 1) + 1), 0)""",
    ).first()
    line_slopes = product_stats.groupBy("line_id").agg(
        *named_columns(
            slope=f"(sum(sxy) + {prior_weight} * {double_literal(plant_slope)}) / (sum(sxx) + {prior_weight})",
            evidence=f"sum(sxx) + {prior_weight}",
        )
    )

    return runs.join(
        prepare_lookup_table(product_stats.join(line_slopes, "line_id")), _PRODUCT_KEY
    ).select(
        "*",
        *named_columns(
            gain="line_speed / usual_line_speed - 1",
            expected="mean_cpk + slope * gain",
            error=f"sqrt({double_literal(residual_variance)} * (1 / run_count + gain * gain / evidence))",
            bound=f"expected - {double_literal(CONFIDENCE_Z_SCORE)} * error",
        ),
    )
