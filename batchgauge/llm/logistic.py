"""Logistic regression on a bounded sample of sparse examples, for the small models in this package."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

_MAX_SWEEPS = 100
_MAX_STEP = 1.0
_TOLERANCE = 1e-2


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def fit_logistic(
    examples: Sequence[Mapping[str, float]],
    targets: Sequence[float],
    prior: Mapping[str, float],
    ridge: float,
    lasso: float = 0.0,
    intercept: float = 0.0,
    floor: float = -np.inf,
) -> dict[str, float]:
    """Fit by coordinate descent and return the non-zero feature weights. With no examples, they equal the prior.

    Args:
        targets: Each example's probability of being positive.
        prior: Weights that both penalties shrink towards; zero for features not listed.
        intercept: Fixed log-odds of an example without features.
        floor: Lower bound on the weights.
    """
    values_by_feature = defaultdict(dict)
    for row, example in enumerate(examples):
        for feature, value in example.items():
            values_by_feature[feature][row] = value
    targets, weights = np.asarray(targets, float), defaultdict(float, prior)
    columns = [
        (name, np.fromiter(rows, int), np.fromiter(rows.values(), float))
        for name, rows in values_by_feature.items()
    ]
    # Update the most predictive features first, leaving no residual for features that merely co-occur with them.
    columns.sort(key=lambda column: (-(2 * targets[column[1]] - 1).sum(), column[0]))
    logits = np.full(len(targets), intercept, float)
    for feature, rows, values in columns:
        logits[rows] += weights[feature] * values

    active = columns
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for feature, rows, values in active:
            prior_weight = prior.get(feature, 0.0)
            probabilities = sigmoid(logits[rows])
            curvature = (probabilities * (1 - probabilities)) @ values**2
            linear_term = (targets[rows] - probabilities) @ values + curvature * (
                weights[feature] - prior_weight
            )
            proposed_weight = max(
                floor,
                prior_weight
                + np.sign(linear_term)
                * max(0.0, abs(linear_term) - lasso)
                / (curvature + ridge),
            )
            if step := max(
                -_MAX_STEP, min(_MAX_STEP, proposed_weight - weights[feature])
            ):
                weights[feature] += step
                logits[rows] += step * values
                max_change = max(max_change, abs(step))
        if max_change >= _TOLERANCE:
            active = [column for column in active if weights[column[0]]]
        elif active is columns:
            break
        else:
            active = columns
    return {feature: float(weight) for feature, weight in weights.items() if weight}
