"""Positive-unlabelled (PU) learning.

The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The class prior uses the best-bin estimator of Garg et al., "Mixture Proportion
Estimation and PU Learning: A Modern Approach" (2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4
# A prior of exactly 0 or 1 would give one of the classes zero weight in the risk.
PRIOR_RANGE = (0.001, 0.999)


@dataclass(frozen=True)
class TrainingExamples:
    """A feature matrix (`inputs`) with positive and unlabelled example counts for each row."""

    inputs: np.ndarray
    positives: np.ndarray
    unlabelled: np.ndarray

    @property
    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row's fraction of all positive examples and of all unlabelled examples."""
        return (
            self.positives / self.positives.sum(),
            self.unlabelled / self.unlabelled.sum(),
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with non-positive weights, since every feature is negative evidence.

    The constraint prevents overitting to random differences between a few positives and the rest.
    """

    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class score, from 0 to 1."""
        return 0.5 + 0.5 * np.tanh((features @ self.weights + self.bias) / 2)


def estimate_prior(examples: TrainingExamples) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    A labelled-versus-unlabelled classifier ranks examples correctly without knowing the prior.
    Above any score threshold, the fraction of unlabelled examples is at least the prior times the
    fraction of positives, with equality if no negatives exceed it. The estimate is that ratio at
    the threshold that minimises it after adding a margin for sampling error.
    """
    positive, unlabelled = examples.shares
    ranker = _minimise_with_adam(
        examples.inputs, lambda score: unlabelled * score - positive * (1 - score)
    )
    _, ranks = np.unique(-ranker.scores(examples.inputs).round(3), return_inverse=True)
    positive_tail, unlabelled_tail = (
        np.bincount(ranks, shares).cumsum() for shares in examples.shares
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    error_margin = examples.positives.sum() ** -0.5 + examples.unlabelled.sum() ** -0.5
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *PRIOR_RANGE)
    )


def fit_non_negative_risk(examples: TrainingExamples, prior: float) -> LogisticModel:
    """Minimise `prior * R_p(+) + max(0, R_u(-) - prior * R_p(-))` under the sigmoid loss.

    The second term estimates the negative-class risk without negative labels. It only drops below
    zero through overfitting, in which case the step performs gradient ascent on that term instead.
    """
    positive, unlabelled = examples.shares
    negative = unlabelled - prior * positive

    def risk_gradient(score: np.ndarray) -> np.ndarray:
        weights = negative - prior * positive if negative @ score >= 0 else -negative
        return weights * score * (1 - score)

    return _minimise_with_adam(examples.inputs, risk_gradient)


def _minimise_with_adam(
    features: np.ndarray, grad_fn: Callable[[np.ndarray], np.ndarray]
) -> LogisticModel:
    """Run full-batch Adam. `grad_fn` maps all scores to the risk gradient for each logit."""
    params, first_moment, second_moment = (
        np.zeros(1 + features.shape[1]) for _ in range(3)
    )
    for step in range(1, STEPS + 1):
        logit_grad = grad_fn(LogisticModel(params[1:], params[0]).scores(features))
        grad = np.append(
            logit_grad.sum(), logit_grad @ features + WEIGHT_DECAY * params[1:]
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        params[1:] = params[1:].clip(max=0)
    return LogisticModel(params[1:], params[0])
