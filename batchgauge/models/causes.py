"""Attribute the capability loss of each low-Cpk batch to its operating conditions.

The model is additive, so a batch's shortfall decomposes exactly into one contribution per condition:

    Cpk = base + slopes * (speed, speed swings, stops, manual control, missing target) + line effect + product effect

Slopes come from a ridge regression. Line and product effects are mean residuals, shrunk towards zero for small
groups, and are backfitted with the slopes so that neither absorbs the other's contribution. Effects are
leave-one-out estimates, so a single poor batch cannot be explained by its own influence on the product effect.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.quality import INCAPABLE_CPK
from batchgauge.functions.sql import (
    double_literal,
    explode_variants,
    named_columns,
    over,
)
from batchgauge.operators.batches import BATCH_KEY
from batchgauge.session import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
)

# Maps each cause name to the SQL expression for a batch's exposure to it.
EXPOSURES = {
    "speed": "relative_speed - 1",
    "speed_swings": "speed_swing",
    "stops": "CAST(stop_count AS DOUBLE)",
    "manual_control": "manual_share",
    "missing_target": "untargeted_share",
}

# Shrinkage pseudo-count: a group's effect is estimated as if it had this many extra batches with zero residual.
PRIOR_BATCHES = 3

# One batch in five is held out of training to evaluate the model.
IS_HELD_OUT = f"pmod(xxhash64({', '.join(BATCH_KEY)}), 5) = 0"

_EFFECT_KEYS = {"line": "line_id", "product": "product_name"}
_BACKFIT_ITERATIONS = 2


def rank_causes(
    conditions: DataFrame, cpk_threshold: float = INCAPABLE_CPK, min_loss: float = 0.005
) -> DataFrame:
    """Rank the causes of capability loss for batches from `measure_conditions` with Cpk below `cpk_threshold`.

    Returns one row per batch and `cause` with a `cpk_loss` of at least `min_loss`. `cpk_loss` is the Cpk the batch
    would have gained without that condition, at its usual speed, or on an average line or product, and `place` is its
    rank within the batch. The model residual is ranked as the cause `unexplained`. `exposure` is the measured
    magnitude of a condition. `held_out_r2` is the R-squared on held-out batches and indicates how reliable the
    attribution is.
    """
    fitted, slopes = fit_capability(conditions)
    held_out_cpk = "if(held_out, bounded_cpk, NULL)"
    fitted, (r2,) = materialize_with_metrics(
        fitted,
        f"1 - try_divide(avg(pow({held_out_cpk} - expected_cpk, 2)), var_pop({held_out_cpk}))",
    )
    causes = [
        *(
            {
                "cause": f"'{name}'",
                "exposure": name,
                "cpk_loss": f"{double_literal(-slope)} * {name}",
            }
            for name, slope in slopes.items()
        ),
        *(
            {"cause": f"'{name}'", "exposure": "NULL", "cpk_loss": f"-{name}_effect"}
            for name in _EFFECT_KEYS
        ),
        {
            "cause": "'unexplained'",
            "exposure": "NULL",
            "cpk_loss": "expected_cpk - cpk",
        },
    ]
    return (
        fitted.filter(f"cpk < {double_literal(cpk_threshold)}")
        .select(
            *BATCH_KEY,
            "spec",
            "start_datetime",
            "cpk",
            "expected_cpk",
            explode_variants(causes),
        )
        .filter(f"cpk_loss >= {double_literal(min_loss)}")
        .select(
            "*",
            *named_columns(
                loss_share=f"cpk_loss / sum(cpk_loss) {over(BATCH_KEY)}",
                place=f"row_number() {over(BATCH_KEY, ['cpk_loss DESC', 'cause'])}",
            ),
            F.lit(r2).cast("double").alias("held_out_r2"),
        )
    )


def fit_capability(conditions: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the batches of known Cpk with `line_effect`, `product_effect` and `expected_cpk`, and slopes by cause."""
    initial_effects = dict.fromkeys((f"{name}_effect" for name in _EFFECT_KEYS), "0D")
    df = materialize(
        conditions.filter("bounded_cpk IS NOT NULL").select(
            "*",
            *named_columns(
                **EXPOSURES,
                product_name="coalesce(spec, '')",
                is_front="CAST(station = 'front' AS DOUBLE)",
            ),
            *named_columns(
                held_out=IS_HELD_OUT,
                known="if(held_out, NULL, bounded_cpk)",
                trend="0D",
                **initial_effects,
            ),
        )
    )
    slopes = dict.fromkeys(EXPOSURES, 0.0)
    for _ in range(0 if df.filter("NOT held_out").isEmpty() else _BACKFIT_ITERATIONS):
        df, slopes = _fit_slopes(df)
        for name, group_key in _EFFECT_KEYS.items():
            df = _fit_effect(df, f"{name}_effect", group_key)
    return (
        df.selectExpr("*", "trend + line_effect + product_effect AS expected_cpk"),
        slopes,
    )


def _fit_slopes(df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    feature_cols = [*EXPOSURES, "is_front"]
    train_df = df.filter("NOT held_out").selectExpr(
        *feature_cols, "known - line_effect - product_effect AS label"
    )
    model = LinearRegression(solver="normal", regParam=0.02).fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    slopes = dict(zip(feature_cols, model.coefficients.tolist(), strict=True))
    trend_expr = " + ".join(
        [
            double_literal(model.intercept),
            *(f"{double_literal(slope)} * {name}" for name, slope in slopes.items()),
        ]
    )
    return df.withColumn("trend", F.expr(trend_expr)), {
        name: slopes[name] for name in EXPOSURES
    }


def _fit_effect(df: DataFrame, effect_col: str, group_key: str) -> DataFrame:
    df = df.withColumn(
        "residual",
        F.expr(f"known - trend - line_effect - product_effect + {effect_col}"),
    )
    group_stats = df.groupBy(group_key).agg(
        *named_columns(
            group_total="coalesce(sum(residual), 0)", group_size="count(residual)"
        )
    )
    leave_one_out_expr = f"(group_total - coalesce(residual, 0)) / (group_size - int(NOT held_out) + {PRIOR_BATCHES})"
    joined = df.join(prepare_lookup_table(group_stats), group_key, "left")
    return joined.withColumn(effect_col, F.expr(leave_one_out_expr)).drop(
        "residual", "group_total", "group_size"
    )
