"""Predict a batch's measurements at cutting from the data available at extrusion.

Both models take the output of `integrity.current_batches`. They are trained on each line's older batches and
evaluated on its most recent ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.quality import INCAPABLE_CPK
from batchgauge.functions.sql import all_not_null, double_literal, named_columns
from batchgauge.operators.integrity import BATCH_START_SERIES
from batchgauge.operators.ordered import running_sum, scan, series_sum
from batchgauge.session import materialize

# Missing features are imputed with a neutral value so that every batch gets a prediction.
_OFFSET_FEATURES = {
    "op_offset": "front_zk_ca_op",
    "mc_offset": "front_zk_ca_mc",
    "weight_offset": "tanh(20 * coalesce(try_divide(front_zl_ca_op + front_zl_ca_mc, 2 * front_zl_standard), 0))",
    "automatic": "coalesce(control_rate, 0.5)",
}

# Capability indices have no upper bound; asinh keeps a nearly stuck gauge from dominating the fit.
_RISK_FEATURES = {
    "width_cpk": "asinh(front_zk_cpk_avg)",
    "width_cp": "asinh(coalesce((front_zk_cp_op + front_zk_cp_mc) / 2, front_zk_cpk_avg))",
    "weight_cpk": "asinh(coalesce(front_zl_cpk_avg, front_zk_cpk_avg))",
    "automatic": "coalesce(control_rate, 0.5)",
}

_LINE_BUCKETS = 512


def predict_width_offsets(batches: DataFrame, model_path: str) -> DataFrame:
    """Predict the final width's offset from its target using ridge regression with a per-line intercept."""
    offset_cols = [
        f"{station}_zk_ca_{side}"
        for station in ("front", "behind")
        for side in ("op", "mc")
    ]
    label_expr = "(CAST(behind_zk_ca_op AS DOUBLE) + behind_zk_ca_mc) / 2"
    examples = _build_examples(
        batches.filter(all_not_null(*offset_cols)), label_expr, _OFFSET_FEATURES
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["line_id"],
                categoricalCols=["line_id"],
                numFeatures=_LINE_BUCKETS,
                outputCol="line",
            ),
            VectorAssembler(
                inputCols=[*_OFFSET_FEATURES, "line"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.002, standardization=False),
        ]
    )
    scored = _fit_and_score_held_out(
        examples, pipeline, model_path, F.col("prediction")
    )
    return scored.selectExpr(
        "pk", "line_id", "label AS actual_offset", "score AS predicted_offset"
    )


def predict_incapability(batches: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that a batch's final width Cpk is below 1 using logistic regression."""
    batches_with_cpk = batches.filter(
        all_not_null("front_zk_cpk_avg", "behind_zk_cpk_avg")
    )
    examples = _build_examples(
        batches_with_cpk,
        f"behind_zk_cpk_avg < {double_literal(INCAPABLE_CPK)}",
        _RISK_FEATURES,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_RISK_FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.002, maxIter=30, tol=1e-4),
        ]
    )
    scored = _fit_and_score_held_out(
        examples, pipeline, model_path, vector_to_array("probability")[1]
    )
    return scored.selectExpr("pk", "line_id", "label = 1 AS incapable", "score AS risk")


def _build_examples(
    batches: DataFrame, label_expr: str, features: Mapping[str, str]
) -> DataFrame:
    """Compute each batch's label and features, and flag the most recent 20% of each line's batches as `held_out`."""
    columns = {
        name: f"CAST({expr} AS DOUBLE)"
        for name, expr in {"label": label_expr, **features}.items()
    }
    examples = materialize(
        batches.select(
            "pk", "line_id", "behind_start_datetime", *named_columns(**columns)
        )
    )
    numbered = scan(
        examples,
        BATCH_START_SERIES,
        batch_no=running_sum("1"),
        batch_count=series_sum("1"),
    )
    return materialize(
        numbered.selectExpr(
            "*", "batch_count - batch_no < batch_count DIV 5 AS held_out"
        )
    )


def _fit_and_score_held_out(
    examples: DataFrame, pipeline: Estimator, model_path: str, score_col: Column
) -> DataFrame:
    """Fit and save the pipeline, then score the held-out rows with the reloaded model, as production would."""
    if examples.isEmpty():
        return examples.selectExpr("*", "CAST(NULL AS DOUBLE) AS score")
    pipeline.fit(examples.filter("NOT held_out")).save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(examples.filter("held_out"))
        .withColumn("score", score_col)
    )
