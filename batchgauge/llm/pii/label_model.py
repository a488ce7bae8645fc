"""Estimate labeler accuracies from their agreement alone, using expectation-maximisation (EM)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from batchgauge.llm.logistic import sigmoid

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20

_ACCURACY_RANGE = (0.55, 0.995)
_PREVALENCE_RANGE = (0.01, 0.9)
_MAX_STEPS = 200


@dataclass(frozen=True)
class LabelModel:
    """Models the prevalence of PII among candidates and each labeler's accuracy when it does not abstain."""

    prevalence: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model on distinct vote patterns and their counts. Assumes labelers are better than random."""
        model = cls(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
        for _ in range(_MAX_STEPS):
            expected_positives = counts * model.probability(votes)
            expected_correct = expected_positives @ (votes > 0) + (
                counts - expected_positives
            ) @ (votes < 0)
            accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
                counts @ (votes != 0) + PRIOR_VOTES
            )
            prevalence = (expected_positives.sum() + PRIOR_VOTES / 2) / (
                counts.sum() + PRIOR_VOTES
            )
            previous = model
            model = cls(
                np.clip(prevalence, *_PREVALENCE_RANGE),
                np.clip(accuracies, *_ACCURACY_RANGE),
            )
            if np.allclose(previous.log_odds(), model.log_odds(), rtol=0, atol=1e-6):
                break
        return model

    def log_odds(self) -> np.ndarray:
        """Return the prior log-odds of PII, followed by the log-odds weight of each labeler's vote."""
        probabilities = np.append(self.prevalence, self.accuracies)
        return np.log(probabilities / (1 - probabilities))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is PII, given its votes."""
        weights = self.log_odds()
        return sigmoid(weights[0] + votes @ weights[1:])
