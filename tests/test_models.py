"""Test models on holdout accuracy and on synthetic data with injected effects."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from batchgauge import ReportSettings
from batchgauge.definitions import load_sql_definition
from batchgauge.models import anomalies, causes, early_warning, queries, regimes, speeds
from batchgauge.models.conditions import CONDITIONS
from batchgauge.plans.inputs import read_batches
from batchgauge.schemas import CHANNELS
from batchgauge.sources.table import Table
from tests.builders import (
    make_dataframe,
    collect_sorted_rows,
    sample,
    make_standard,
    stored,
    write_input_tables,
)
from tests.comparison import assert_same_rows, run_sql


def current_batches(input_dir):
    return (
        run_sql(load_sql_definition("current_batches"), input_dir)
        .to_pandas()
        .set_index("pk")
        .sort_index()
    )


def is_held_out(batches):
    by_line = batches.groupby("line_id").behind_start_datetime
    return by_line.rank(ascending=False) <= by_line.transform("size") // 5


def test_width_model_beats_mean_baseline_without_label_leakage(
    spark, sample_plant, tmp_path
):
    offset_cols = [
        "front_zk_ca_op",
        "front_zk_ca_mc",
        "behind_zk_ca_op",
        "behind_zk_ca_mc",
    ]
    batches = current_batches(sample_plant).dropna(subset=offset_cols)
    labels = (batches.behind_zk_ca_op.astype(float) + batches.behind_zk_ca_mc) / 2
    holdout_mask = is_held_out(batches)

    predictions_df = queries.downstream_width_model(spark, sample_plant, str(tmp_path))
    predictions = predictions_df.toPandas().set_index("pk").sort_index()
    assert predictions.actual_offset.to_dict() == labels[holdout_mask].to_dict()
    baseline_error = np.linalg.norm(
        labels[~holdout_mask].mean() - predictions.actual_offset
    )
    assert (
        np.linalg.norm(predictions.predicted_offset - predictions.actual_offset)
        < 0.6 * baseline_error
    )

    corrupted_label = F.when(
        F.col("pk").isin(predictions.index.tolist()), 99
    ).otherwise(F.col("behind_zk_ca_op"))
    corrupted_df = read_batches(spark, sample_plant).withColumn(
        "behind_zk_ca_op", corrupted_label
    )
    rerun_df = early_warning.predict_width_offsets(corrupted_df, f"{tmp_path}/again")
    assert_same_rows(
        rerun_df.drop("actual_offset"), predictions_df.drop("actual_offset")
    )


def test_low_capability_classifier_ranks_incapable_batches_higher(spark, sample_plant):
    batches = current_batches(sample_plant).dropna(
        subset=["front_zk_cpk_avg", "behind_zk_cpk_avg"]
    )
    scores = (
        queries.low_capability_classifier(spark, sample_plant)
        .toPandas()
        .set_index("pk")
    )
    assert (
        scores.incapable.to_dict()
        == (batches.behind_zk_cpk_avg < 1)[is_held_out(batches)].to_dict()
    )
    assert scores.risk.between(0, 1).all()
    assert (
        np.greater.outer(
            scores.risk[scores.incapable].to_numpy(),
            scores.risk[~scores.incapable].to_numpy(),
        ).mean()
        > 0.85
    )


@pytest.mark.parametrize(("cpk", "risk"), [(0.5, 1), (2.0, 0)])
def test_risk_is_constant_for_single_class_training_data(spark, tmp_path, cpk, risk):
    rows = [
        stored(n, n, n, front_zk_cpk_avg=n / 4, behind_zk_cpk_avg=cpk)
        for n in range(10)
    ]
    scored_df = early_warning.predict_incapability(
        make_dataframe(spark, "batch_reports", rows), f"{tmp_path}/model"
    )
    assert collect_sorted_rows(scored_df, "pk", "risk") == [(8, risk), (9, risk)]


def test_soft_sensor_median_relative_error_is_within_tolerance(spark, sample_plant):
    predictions = queries.weight_soft_sensor(spark, sample_plant).toPandas()
    holdout_sql = """SELECT DISTINCT line_id, dt FROM sensor_samples
        WHERE status AND top_extruder_velocity > 5 AND front_zl_op > 0 AND minute(dt) % 10 >= 8"""
    assert len(predictions) == run_sql(holdout_sql, sample_plant).num_rows
    assert np.isfinite(predictions.predicted_weight).all()
    assert (
        predictions.predicted_weight / predictions.actual_weight - 1
    ).abs().median() < 0.012


def test_soft_sensor_falls_back_for_unseen_lines_products_and_missing_features(
    spark, tmp_path
):
    null_features = dict.fromkeys(("front_zk_op", "front_zk_mc", "line_velocity_real"))
    holdout_rows = [
        sample(480, line_id=2),
        sample(481, "new", front_zk_op=450.0),
        sample(482, None, line_id=3, **null_features),
    ]
    input_dir = write_input_tables(
        tmp_path / "a", sensor_samples=[sample(0), sample(1), *holdout_rows]
    )
    predictions = collect_sorted_rows(
        queries.weight_soft_sensor(spark, input_dir), "dt", "predicted_weight"
    )
    assert [weight for _, weight in predictions] == [2, 3, 2]

    untrained_df = queries.weight_soft_sensor(
        spark, write_input_tables(tmp_path / "b", sensor_samples=holdout_rows)
    )
    assert collect_sorted_rows(untrained_df, "predicted_weight") == [(None,)] * 3


def test_regime_clusters_are_compact_and_centroids_are_persisted(
    spark, sample_plant, tmp_path
):
    features = (
        current_batches(sample_plant)[list(regimes.FEATURES)].dropna().astype(float)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    assignments = (
        queries.operating_regime_clusters(spark, sample_plant, str(tmp_path))
        .toPandas()
        .set_index("pk")
        .sort_index()
    )

    distances = np.linalg.norm(
        scaled.to_numpy()[:, None]
        - scaled.groupby(assignments.regime).mean().to_numpy(),
        axis=2,
    )
    assert distances.shape == (len(assignments), 4)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.regime]
    )
    assert (distances.argmin(axis=1) == assignments.regime).mean() >= 0.98
    assert (assignments.distance**2).sum() < 0.4 * (scaled**2).to_numpy().sum()

    centroids = (
        Table(spark, f"{tmp_path}/regimes")
        .read()
        .toPandas()
        .set_index("regime")
        .sort_index()
    )
    assert centroids[features.columns].to_numpy() == pytest.approx(
        features.groupby(assignments.regime).mean().to_numpy()
    )


def test_identical_batches_share_a_regime(spark, tmp_path):
    batches_df = make_dataframe(
        spark,
        "batch_reports",
        [stored(n, n, n, **dict.fromkeys(regimes.FEATURES, 0.1)) for n in range(3)],
    )
    assert (
        collect_sorted_rows(
            regimes.cluster_regimes(batches_df, Table(spark, str(tmp_path))),
            "regime",
            "distance",
        )
        == [(0, 0)] * 3
    )


@pytest.mark.parametrize("points", [2, 5, 99, 5000])
def test_clustering_finds_expected_regime_count_across_input_sizes(
    spark, tmp_path, points
):
    features = np.random.default_rng(points).normal(
        np.arange(points)[:, None] % 4 * 9, 1, (points, 4)
    )
    rows = [
        stored(n, n, n, **dict(zip(regimes.FEATURES, vector, strict=True)))
        for n, vector in enumerate(features)
    ]
    assignments = regimes.cluster_regimes(
        make_dataframe(spark, "batch_reports", rows), Table(spark, str(tmp_path))
    ).toPandas()
    assert assignments.regime.nunique() == min(points, 4)
    assert (assignments.distance**2).mean() < 0.2 * len(regimes.FEATURES)


def test_anomaly_scores_are_squared_mahalanobis_distances(
    spark, awkward_plant, tmp_path
):
    batches = current_batches(awkward_plant)
    stuck_sensor_col = F.expr("if(line_id = 7, CAST(0 AS FLOAT), front_zl_ca_op)")
    batches.loc[batches.line_id == 7, "front_zl_ca_op"] = 0
    offsets = {}
    for channel in CHANNELS:
        gauge, _, side = channel.rpartition("_")
        targets = batches[f"{gauge}_standard"].astype(float)
        offsets[channel] = batches[f"{gauge}_ca_{side}"] / targets.where(targets > 0)

    input_df = read_batches(spark, awkward_plant).withColumn(
        "front_zl_ca_op", stuck_sensor_col
    )
    scores = (
        anomalies.score_batches(input_df, Table(spark, str(tmp_path)))
        .toPandas()
        .set_index("pk")
        .score
    )
    offsets_by_line = pd.DataFrame(offsets).dropna().groupby(batches.line_id)
    assert len(scores) == offsets_by_line.size().sum() and scores.notna().any()
    for line_id, vectors in offsets_by_line:
        if line_id == 7 or len(vectors) < 10:
            assert scores[vectors.index].isna().all()
        else:
            centred = (vectors - vectors.mean()).to_numpy()
            expected = (centred @ np.linalg.inv(vectors.cov()) * centred).sum(axis=1)
            assert scores[vectors.index].to_numpy() == pytest.approx(expected)


def test_batch_conditions(spark, tmp_path):
    samples = [
        sample(
            10 * n,
            front_zk_op=300.0 + n % 2,
            top_extruder_velocity=speed,
            control=n > 0,
        )
        for n, speed in enumerate([18.0, 22.0, 0.0, 0.0, 18.0, 22.0, 0.0])
    ]
    samples += [sample(70, "B"), sample(80, top_extruder_velocity=30.0)]
    input_dir = write_input_tables(
        tmp_path,
        trial_samples=samples,
        trial_front_standards=[make_standard("f", 0, 10)],
    )
    conditions_df = queries.batch_conditions(
        spark, input_dir, ReportSettings(trim_buckets=0)
    )
    (row,) = collect_sorted_rows(
        conditions_df.where("station = 'front' AND batch = 1"),
        "extruder_speed",
        *CONDITIONS,
        "cpk",
    )
    assert row == pytest.approx((20, 0.8, 0.1, 1, 0.25, 0.5, None))


def test_rank_causes_recovers_injected_causes_and_predicts_holdout_cpk(spark):
    rng, num_batches = np.random.default_rng(2), 1500
    true_causes = rng.choice(
        ["none", "manual_control", "stops", "line", "product"],
        num_batches,
        p=[0.8] + [0.05] * 4,
    )
    true_causes[0] = "unexplained"
    history = pd.DataFrame(
        {
            "batch": range(num_batches),
            "station": "front",
            "start_datetime": 0,
            "line_id": np.where(
                true_causes == "line", 99, rng.integers(5, size=num_batches)
            ),
            "spec": np.where(
                true_causes == "product",
                "hard",
                rng.choice(list("ABCDEFG"), num_batches),
            ),
            "manual_share": (true_causes == "manual_control") * 1.0,
            "stop_count": (true_causes == "stops") * 3,
            "relative_speed": 0.9 + rng.random(num_batches) / 5,
            "speed_swing": rng.random(num_batches) / 10,
            "untargeted_share": rng.random(num_batches),
            "cpk": 1.7 - (true_causes != "none") + rng.normal(0, 0.08, num_batches),
        }
    )
    history.loc[0, "spec"] = "made only once"
    ranked_df = causes.rank_causes(
        spark.createDataFrame(history.assign(bounded_cpk=history.cpk))
    )
    top_causes = ranked_df.where(
        f"place = 1 AND ({causes.IS_HELD_OUT} OR batch = 0)"
    ).toPandas()
    assert len(top_causes) > 40
    assert (top_causes.cause == true_causes[top_causes.batch]).all()
    assert (top_causes.cpk - top_causes.expected_cpk)[top_causes.batch > 0].std() < 0.12
    assert top_causes.held_out_r2[0] > 0.85


def test_injected_sensor_effects_propagate_to_loss_causes_and_speed_advice(
    spark, tmp_path
):
    def generate_batch_samples(batch_index, spec, speed, cpk, **overrides):
        # Values alternate one sigma above and below the target.
        for n in range(40):
            width, weight = (
                target + (-1) ** n * tolerance / (3 * cpk)
                for target, tolerance in ((300, 4), (2, 0.06))
            )
            readings = {
                channel: weight if "_zl_" in channel else width for channel in CHANNELS
            }
            velocities = {
                "line_velocity_real": speed,
                "top_extruder_velocity": 1.5 * speed,
            }
            yield sample(
                400 * batch_index + 10 * n, spec, **velocities
            ) | readings | overrides

    batches = []
    for speed in list(range(20, 31)) * 3:
        cpk_loss = 0.1 * (speed - 20)
        batches += [
            ("limited", speed, 1.88 - cpk_loss, {}),
            ("by hand", speed, 1.2 - cpk_loss, {"control": False}),
            (
                "unweighed",
                speed,
                2.9 - cpk_loss,
                {"front_zl_mc": None, "behind_zk_mc": None},
            ),
        ]
    batches.append(("once", 22, 2.5, {}))
    rows = [
        row
        for n, (*params, overrides) in enumerate(batches)
        for row in generate_batch_samples(n, *params, **overrides)
    ]
    input_dir = write_input_tables(tmp_path, sensor_samples=rows)
    settings = ReportSettings(trim_buckets=0)

    advice_df = queries.speed_setpoint_advice(spark, input_dir, settings)
    assert collect_sorted_rows(
        advice_df, "spec", "run_count", "outlook", "line_speed", "extruder_speed"
    ) == [
        ("by hand", 33, "marginal", None, None),
        ("limited", 33, "capable", 25, 37.5),
        ("once", 1, "too_few_runs", None, None),
        ("unweighed", 0, "too_few_runs", None, None),
    ]
    top_causes_df = (
        queries.capability_loss_causes(spark, input_dir, settings)
        .where("place = 1")
        .select("spec", "cause")
    )
    assert collect_sorted_rows(top_causes_df.distinct(), "spec", "cause") == [
        ("by hand", "manual_control"),
        ("limited", "speed"),
    ]


def test_trial_conditions_explain_most_cpk_variance(spark):
    trial_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ranked_causes = queries.trial_loss_causes(spark, trial_dir).toPandas()
    assert (
        set(ranked_causes.cause) >= set(causes.EXPOSURES)
        and ranked_causes.held_out_r2[0] > 0.5
    )


def test_speed_advice_stays_below_simulated_capability_limit(spark):
    rng = np.random.default_rng(4)
    cpk_at_20 = {"limited": 1.85, "easy": 2.9, "hopeless": 0.9}
    runs = [
        (
            1,
            spec,
            float(speed),
            1.5 * speed,
            base_cpk - 0.1 * (speed - 20) + float(rng.normal(0, 0.05)),
        )
        for spec, base_cpk in cpk_at_20.items()
        for speed in list(range(20, 31)) * 4
    ]
    runs += [(2, "barely", 22.0, 30.0, 1.35), (2, "tight", 21.0, 29.0, 1.1)] * 3 + [
        (2, "once", 22.0, 30.0, 2.5)
    ]
    columns = ["line_id", "spec", "line_speed", "extruder_speed", "cpk"]
    advice_df = speeds.recommend_speeds(spark.createDataFrame(runs, columns))
    advice_by_spec = {
        spec: rest
        for spec, *rest in collect_sorted_rows(
            advice_df, "spec", "outlook", "line_speed", "extruder_speed"
        )
    }
    assert advice_by_spec.pop("limited") in (["capable", 24, 36], ["capable", 25, 37.5])
    assert advice_by_spec == {
        "easy": ["capable", 30, 45],
        "barely": ["likely", 22, 30],
        "once": ["too_few_runs", None, None],
        "tight": ["marginal", None, None],
        "hopeless": ["incapable", None, None],
    }


def test_trial_speed_advice_is_within_observed_range_and_meets_cpk_threshold(spark):
    trial_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    advice = (
        queries.trial_speed_advice(spark, trial_dir)
        .toPandas()
        .set_index(["line_id", "spec"])
    )
    recommended = advice[advice.outlook.isin(["capable", "likely"])]
    assert (
        advice.index.is_unique
        and advice.line_speed.count() == len(recommended) > len(advice) / 4
    )
    assert recommended.expected_cpk.min() >= 1.33

    observed = (
        run_sql(load_sql_definition("batch_conditions"), trial_dir)
        .to_pandas()
        .groupby(["line_id", "spec"])
        .line_speed
    )
    assert recommended.line_speed.between(
        observed.min()[recommended.index] - 1e-6,
        observed.max()[recommended.index] + 1e-6,
    ).all()
