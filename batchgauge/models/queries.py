"""Queries that run the models over a directory of input tables. Model artifacts are saved under `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgauge.models import (
    anomalies,
    causes,
    early_warning,
    regimes,
    soft_sensor,
    speeds,
)
from batchgauge.models.conditions import CONDITIONS, measure_conditions
from batchgauge.models.storage import next_model_path
from batchgauge.operators.batches import BATCH_KEY
from batchgauge.operators.standards import target_records
from batchgauge.plans.inputs import read_batches, read_records, read_samples
from batchgauge.schemas import TRIAL_TABLES
from batchgauge.session import resolve_output_dir
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.plant import read_table
from batchgauge.sources.table import Table


def downstream_width_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each line's most recent batches with their width offset at cutting, actual and predicted at extrusion."""
    model_path = next_model_path(
        spark, resolve_output_dir(spark, output_dir), "downstream_width"
    )
    return early_warning.predict_width_offsets(
        read_batches(spark, data_dir), model_path
    )


def low_capability_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from extrusion data the risk that each line's most recent batches are incapable at cutting."""
    model_path = next_model_path(
        spark, resolve_output_dir(spark, output_dir), "low_capability"
    )
    return early_warning.predict_incapability(read_batches(spark, data_dir), model_path)


def weight_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Return held-out sensor rows with their measured weight per metre and the soft sensor's estimate."""
    model_path = next_model_path(
        spark, resolve_output_dir(spark, output_dir), "weight_soft_sensor"
    )
    return soft_sensor.validate_soft_sensor(
        soft_sensor.build_weight_examples(read_samples(spark, data_dir), settings),
        model_path,
    )


def operating_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each stored batch to one of four regimes, and write the cluster sizes and centroids to `regimes`."""
    centroid_table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/regimes")
    return regimes.cluster_regimes(read_batches(spark, data_dir), centroid_table)


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each stored batch's anomaly score from its six offsets, and write per-line models to `line_patterns`."""
    model_table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/line_patterns")
    return anomalies.score_batches(read_batches(spark, data_dir), model_table)


def capability_loss_causes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Rank the causes of capability loss for each low-Cpk batch in the archive, largest loss first."""
    return causes.rank_causes(_load_plant_conditions(spark, data_dir, settings))


def speed_setpoint_advice(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Recommend per line and product the fastest line and extruder speeds expected to keep weight and width capable."""
    return speeds.recommend_speeds(
        speeds.build_production_runs(
            _load_plant_conditions(spark, data_dir, settings), settings
        )
    )


def batch_conditions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return the capability, speeds, stops, manual control and target coverage of each trial hall batch."""
    metric_cols = ("bucket_count", "cpk", "line_speed", "extruder_speed", *CONDITIONS)
    return _load_trial_conditions(spark, data_dir, settings).select(
        *BATCH_KEY, "spec", *metric_cols
    )


def trial_loss_causes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute `capability_loss_causes` for the trial hall, whose varied conditions make effects easiest to estimate."""
    return causes.rank_causes(_load_trial_conditions(spark, data_dir, settings))


def trial_speed_advice(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute `speed_setpoint_advice` for the trial hall, where each product was run at many speeds."""
    return speeds.recommend_speeds(
        speeds.build_production_runs(
            _load_trial_conditions(spark, data_dir, settings), settings
        )
    )


def _load_plant_conditions(
    spark: SparkSession, data_dir: str, settings: ReportSettings
) -> DataFrame:
    return measure_conditions(
        read_samples(spark, data_dir), read_records(spark, data_dir), settings
    )


def _load_trial_conditions(
    spark: SparkSession, data_dir: str, settings: ReportSettings
) -> DataFrame:
    samples, front, behind = (
        read_table(spark, data_dir, name) for name in TRIAL_TABLES.values()
    )
    return measure_conditions(samples, target_records(front, behind), settings)
