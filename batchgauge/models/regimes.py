"""Cluster stored batches into operating regimes by capability and automatic control rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.numbers import zero_if_constant
from batchgauge.functions.sql import all_not_null, double_literal, named_columns
from batchgauge.session import materialize
from batchgauge.sources.table import Table

FEATURES = ("front_zl_cpk_avg", "front_zk_cpk_avg", "behind_zk_cpk_avg", "control_rate")


def cluster_regimes(
    batches: DataFrame, centroid_table: Table, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardized features of `integrity.current_batches`, skipping rows with a null feature.

    Returns each batch's `regime` and standardized `distance` from that regime's centroid. Writes each regime's
    size and centroid, in original units, to `centroid_table`.
    """
    features_df = materialize(
        batches.filter(all_not_null(*FEATURES)).select("pk", "line_id", *FEATURES)
    )
    moments = features_df.select(
        *named_columns(
            **{
                name: f"struct(avg({name}) AS mean, {zero_if_constant('stddev_pop', name)} AS sigma)"
                for name in FEATURES
            }
        )
    ).first()
    scales = {
        name: double_literal(1 / moments[name].sigma if moments[name].sigma else 0)
        for name in FEATURES
    }
    scaled_exprs = (
        f"({name} - {double_literal(moments[name].mean or 0)}) * {scale}"
        for name, scale in scales.items()
    )
    feature_vector = array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))

    weighted_points = materialize(features_df.groupBy(*FEATURES).count())
    point_count = weighted_points.count()
    if point_count > 1:
        # Initialization fails unless it samples a point per cluster, and on small inputs a step may sample only one.
        kmeans = KMeans(
            k=min(num_clusters, point_count),
            initSteps=num_clusters + 1,
            seed=seed,
            tol=0.005,
            maxIter=100,
        )
        model = (
            kmeans.setWeightCol("count")
            .setPredictionCol("regime")
            .fit(weighted_points.withColumn("features", feature_vector))
        )
        assigned = model.transform(features_df.withColumn("features", feature_vector))
    else:
        assigned = features_df.withColumn("regime", F.lit(0))

    mean_exprs = {name: f"avg({name})" for name in FEATURES}
    centroid_table.write(
        assigned.groupBy("regime").agg(
            *named_columns(batch_count="count(*)", **mean_exprs)
        )
    )
    squared_distance = " + ".join(
        f"pow(({name} - centre.{name}) * {scale}, 2)" for name, scale in scales.items()
    )
    # One row per regime, so the broadcast size is bounded by `num_clusters`.
    centroids = F.broadcast(
        centroid_table.read().selectExpr(
            "regime", f"struct({', '.join(FEATURES)}) AS centre"
        )
    )
    return assigned.join(centroids, "regime").selectExpr(
        "pk", "line_id", "regime", f"sqrt({squared_distance}) AS distance"
    )
