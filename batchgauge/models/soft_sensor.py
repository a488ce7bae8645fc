"""Estimate weight per metre from product, widths and speeds, as a fallback when the scales fail.

Weight depends mostly on the product, so the model has two parts: a lookup table of baseline weight, width and speeds,
and a single regression of weight deviation on width and speed deviations from those baselines. A product that is new
to a line falls back to its baseline on the other lines. A product that is new to the plant falls back to the line's
average product, or else the plant's, scaled by width.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import MINUTE, epoch_second, floor_to
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import (
    double_literal,
    explode_variants,
    named_columns,
    record,
)
from batchgauge.session import prepare_lookup_table, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.folder import Folder

# Failed gauges read zero, so only positive values are valid.
_FEATURES = {
    "op_width": "front_zk_op",
    "mc_width": "front_zk_mc",
    "extruder_speed": "top_extruder_velocity",
    "line_speed": "line_velocity_real",
}

# Relative deviations beyond this are treated as spikes and clipped.
_MAX_DEVIATION = 0.1

# Keeps the slope near zero for features that vary by less than about 0.1%.
_L2_PENALTY = 1e-6

# Baseline lookup scopes, from most to least specific. The plant-wide baseline is the final fallback.
_SCOPES = {
    "line_product": ("line_id", "spec"),
    "product": ("spec",),
    "line": ("line_id",),
}


@dataclass(frozen=True)
class WeightModel:
    """Per-scope and plant-wide baselines, and the relative change in weight per relative change in each feature."""

    typical: DataFrame
    plant: Mapping[str, float | None]
    slopes: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> WeightModel:
        """Fit the model on the output of `build_weight_examples`, which is scanned twice.

        Each baseline is the median of per-minute means, which is robust to spikes and start-up transients.
        """
        value_cols = ("weight", *_FEATURES)
        product_baselines = prepare_lookup_table(
            examples.groupBy(
                "line_id",
                "spec",
                *named_columns(minute=floor_to(epoch_second("dt"), MINUTE)),
            )
            .agg(*named_columns(**{name: f"avg({name})" for name in value_cols}))
            .groupBy("line_id", "spec")
            .agg(
                *named_columns(
                    typical=record(
                        **{
                            name: f"percentile_approx({name}, 0.5, 200)"
                            for name in value_cols
                        }
                    )
                )
            )
        )
        mean_exprs = {name: f"avg(typical.{name})" for name in value_cols}
        exploded = product_baselines.select(
            "typical",
            explode_variants({"scope": _scope_key_expr(name)} for name in _SCOPES),
        )
        scope_baselines = exploded.groupBy("scope").agg(
            *named_columns(typical=record(**mean_exprs))
        )
        plant_baseline = (
            product_baselines.select(*named_columns(**mean_exprs)).first().asDict()
        )

        # The normal equations of a regression through the origin need only a single aggregation.
        moments = (
            examples.join(product_baselines, ["line_id", "spec"])
            .select(
                *named_columns(
                    **{name: _clipped_deviation_expr(name) for name in value_cols}
                )
            )
            .selectExpr(
                *(
                    f"coalesce(avg({feature} * {column}), 0)"
                    for feature in _FEATURES
                    for column in value_cols
                )
            )
            .first()
        )
        equations = np.reshape(moments, (len(_FEATURES), len(value_cols)))
        slopes = np.linalg.solve(
            equations[:, 1:] + _L2_PENALTY * np.eye(len(_FEATURES)), equations[:, 0]
        )
        return cls(
            scope_baselines,
            plant_baseline,
            dict(zip(_FEATURES, slopes.tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WeightModel:
        """Load a model written by `save`."""
        constants = json.loads(Folder(spark, path).read_text("constants.json"))
        return cls(spark.read.parquet(f"{path}/typical"), **constants)

    def save(self, path: str) -> None:
        """Write the model to `path`, which must not already exist."""
        self.typical.write.parquet(f"{path}/typical")
        constants = {"plant": self.plant, "slopes": self.slopes}
        Folder(self.typical.sparkSession, path).publish_text(
            "constants.json", json.dumps(constants)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_weight` to rows in the `build_weight_examples` schema. Null only if trained on no data."""
        joined = df
        for name in _SCOPES:
            scope_baselines = self.typical.withColumnRenamed("typical", name)
            joined = (
                joined.select("*", *named_columns(scope=_scope_key_expr(name)))
                .join(scope_baselines, "scope", "left")
                .drop("scope")
            )

        weight_deviation = " + ".join(
            f"{double_literal(slope)} * {_clipped_deviation_expr(name)}"
            for name, slope in self.slopes.items()
        )
        width_ratio = (
            "coalesce(op_width / typical.op_width, mc_width / typical.mc_width, 1)"
        )
        plant_baseline = record(
            **{
                name: "NULL" if value is None else double_literal(value)
                for name, value in self.plant.items()
            }
        )
        return joined.select(
            "*",
            *named_columns(typical=f"coalesce({', '.join(_SCOPES)}, {plant_baseline})"),
        ).select(
            *df.columns,
            *named_columns(
                predicted_weight=f"typical.weight * if(product IS NULL, {width_ratio}, 1 + {weight_deviation})"
            ),
        )


def build_weight_examples(
    samples: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return distinct rows with `weight`, `spec` and features where the front station runs and its scale works."""
    features = {
        name: f"CASE WHEN {column} > 0 THEN {column} END"
        for name, column in _FEATURES.items()
    }
    return (
        samples.filter(f"{is_running('front', settings.min_speed)} AND front_zl_op > 0")
        .select(
            "line_id",
            "dt",
            *named_columns(
                weight="front_zl_op", spec="coalesce(front_norm_name, '')", **features
            ),
        )
        .distinct()
    )


def validate_soft_sensor(examples: DataFrame, model_path: str) -> DataFrame:
    """Train on eight of every ten minutes of `build_weight_examples`, and score the rest with the reloaded model."""
    examples = materialize(examples)
    is_held_out = "minute(dt) % 10 >= 8"
    WeightModel.fit(examples.filter(f"NOT {is_held_out}")).save(model_path)
    predictions = WeightModel.load(examples.sparkSession, model_path).predict(
        examples.filter(is_held_out)
    )
    return predictions.selectExpr(
        "line_id", "dt", "weight AS actual_weight", "predicted_weight"
    )


def _scope_key_expr(scope: str) -> str:
    keys = _SCOPES[scope]
    return record(
        name=f"'{scope}'",
        line_id="line_id" if "line_id" in keys else "0L",
        spec="spec" if "spec" in keys else "''",
    )


def _clipped_deviation_expr(column: str) -> str:
    cap = double_literal(_MAX_DEVIATION)
    return (
        f"least(greatest(coalesce({column} / typical.{column} - 1, 0), -{cap}), {cap})"
    )
