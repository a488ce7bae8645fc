"""Detect multivariate anomalies in batches using the covariance of each line's six channels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.sql import all_not_null, double_literal, named_columns
from batchgauge.schemas import CHANNELS
from batchgauge.session import materialize
from batchgauge.sources.table import Table

# The 99.9th percentile of chi-squared with six degrees of freedom.
ANOMALY_THRESHOLD = 22.458

MIN_BATCHES = 10
MIN_DETERMINANT = 1e-9


def score_batches(batches: DataFrame, model_table: Table) -> DataFrame:
    """Score each batch from `integrity.current_batches` by its squared Mahalanobis distance from its line's mean.

    A batch's feature vector holds its channel offsets relative to their targets. Each line's mean, covariance and
    inverse covariance are written to `model_table`, with matrices flattened row-major in `schemas.CHANNELS` order.
    A line with too few batches, or with constant or collinear channels, gets a null inverse and null scores.
    """
    offsets = {}
    for channel in CHANNELS:
        gauge, _, side = channel.rpartition("_")
        offsets[channel] = (
            f"CAST({gauge}_ca_{side} AS DOUBLE) / if({gauge}_standard > 0, {gauge}_standard, NULL)"
        )
    vectors = materialize(
        batches.select("pk", "line_id", *named_columns(**offsets)).where(
            all_not_null(*CHANNELS)
        )
    )

    pairs = list(product(range(len(CHANNELS)), repeat=2))
    covariances = (
        f"covar_samp({CHANNELS[min(pair)]}, {CHANNELS[max(pair)]})" for pair in pairs
    )
    all_channels_vary = " AND ".join(
        f"min({channel}) < max({channel})" for channel in CHANNELS
    )
    invert_udf = F.pandas_udf(_invert_covariances, "array<double>")
    model_table.write(
        vectors.groupBy("line_id")
        .agg(
            *named_columns(
                batch_count="count(*)",
                mean=f"array({', '.join(f'avg({channel})' for channel in CHANNELS)})",
                covariance=f"array({', '.join(covariances)})",
                is_usable=f"count(*) >= {MIN_BATCHES} AND {all_channels_vary}",
            )
        )
        .withColumn(
            "inverse", invert_udf(F.expr("CASE WHEN is_usable THEN covariance END"))
        )
        .drop("is_usable")
    )

    terms = (
        f"({CHANNELS[i]} - mean[{i}]) * inverse[{flat_index}] * ({CHANNELS[j]} - mean[{j}])"
        for flat_index, (i, j) in enumerate(pairs)
    )
    return vectors.join(model_table.read(), "line_id").select(
        "pk",
        "line_id",
        *named_columns(
            score=" + ".join(terms),
            anomalous=f"score > {double_literal(ANOMALY_THRESHOLD)}",
        ),
    )


def _invert_covariances(covariances: pd.Series) -> pd.Series:
    return covariances.map(_invert_matrix, na_action="ignore")


def _invert_matrix(flat: np.ndarray) -> np.ndarray | None:
    """Invert a flattened covariance via the much better conditioned correlation matrix. None if near-singular."""
    covariance = flat.reshape(len(CHANNELS), len(CHANNELS))
    sigmas = np.sqrt(np.diag(covariance))
    scale = np.outer(sigmas, sigmas)
    correlation = covariance / scale
    return (
        (np.linalg.inv(correlation) / scale).ravel()
        if np.linalg.det(correlation) >= MIN_DETERMINANT
        else None
    )
