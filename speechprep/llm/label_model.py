"""Generative label model that combines the votes of noisy labelling functions (LFs) into a latent label probability.

Conditional on the label, the log-odds that an LF fires are its bias plus a dependency weight for each earlier LF that
fired. The biases model LF accuracies and the dependency weights model correlations, so an LF that duplicates another
adds no evidence. The model is fitted by expectation-maximisation (EM) on the counts of the distinct vote patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
EM_STEPS = 25
RIDGE = 0.02

# Priors are encoded as labelled pseudo-observations: a few per observed pattern, one for each LF firing alone,
# and some with no votes.
PRIOR_ROWS_PER_PATTERN = 3
PRIOR_NO_VOTE_ROWS = 20

# Lower bound on the labelled row count used to scale the weight of the unlabelled rows.
MIN_LABELLED_WEIGHT = 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """`weights[label, lf]` holds the LF's bias followed by its dependency weights on the earlier LFs.

    `accuracies` is the probability of label 1 given that an LF fires. `correlations` holds the correlations between
    votes, conditional on the label.
    """

    prior: float
    weights: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior_accuracies: Sequence[float],
        unlabelled_weight: float = 1.0,
    ) -> "LabelModel":
        """Fit the model. `votes` has one binary row per pattern, each with a count and a label or UNLABELLED.

        `prior_accuracies` gives the assumed accuracy of each LF, which identifies the classes when there are no labels.

        All unlabelled rows are used in their true proportions, but their total weight is capped at `unlabelled_weight`
        times that of the labelled rows. Infinity disables the cap; on a large corpus the latent label then drifts to
        whatever best explains the votes, such as the language.
        """
        n_lfs = len(prior_accuracies)
        is_labelled = labels != UNLABELLED
        scale = (
            unlabelled_weight
            * max(counts[is_labelled].sum(), MIN_LABELLED_WEIGHT)
            / max(counts[~is_labelled].sum(), 1)
        )
        counts = np.where(is_labelled, counts, counts * min(scale, 1))

        pseudo_votes = np.vstack([votes[~is_labelled], np.eye(n_lfs + 1, n_lfs)])
        pseudo_counts = [
            *np.minimum(counts[~is_labelled], PRIOR_ROWS_PER_PATTERN),
            *[1] * n_lfs,
            PRIOR_NO_VOTE_ROWS,
        ]
        votes = np.vstack([votes, pseudo_votes])
        counts = np.append(counts, pseudo_counts)
        prior_probs = 1 - np.prod(1 - votes * prior_accuracies, axis=1)
        soft_labels = np.append(labels, prior_probs[len(labels) :])
        is_labelled = soft_labels != UNLABELLED
        positive_probs = np.where(is_labelled, soft_labels, prior_probs)
        # If there are positive labels, initialise from the labelled rows only.
        sample_weights = counts * is_labelled if (labels == 1).any() else counts

        weights = np.zeros((2, n_lfs, n_lfs + 1))
        for _ in range(EM_STEPS):
            prior = float(np.average(positive_probs, weights=sample_weights))
            for label, class_probs in enumerate((1 - positive_probs, positive_probs)):
                _refit(weights[label], votes, sample_weights * class_probs)
            positive_probs = np.where(
                is_labelled, soft_labels, _posterior(prior, weights, votes)
            )
            sample_weights = counts
        accuracies = (counts * positive_probs) @ votes / (counts @ votes)
        return cls(
            prior, weights, accuracies, _correlations(votes, counts, positive_probs)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _posterior(self.prior, self.weights, votes)


def _add_intercept(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes])


def _log_likelihood(log_odds: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return outcomes * log_odds - np.logaddexp(0, log_odds)


def _posterior(prior: float, weights: np.ndarray, votes: np.ndarray) -> np.ndarray:
    loglik_0, loglik_1 = (
        _log_likelihood(_add_intercept(votes) @ class_weights.T, votes).sum(axis=1)
        for class_weights in weights
    )
    return sigmoid(np.log(prior / (1 - prior)) + loglik_1 - loglik_0)


def _refit(weights: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> None:
    features = _add_intercept(votes)
    for lf, lf_weights in enumerate(weights):
        lf_weights[: lf + 1] = _logistic_regression(
            features[:, : lf + 1], votes[:, lf], counts, lf_weights[: lf + 1]
        )


def _logistic_regression(
    features: np.ndarray,
    outcomes: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return RIDGE * weights @ weights / 2 - counts @ _log_likelihood(
            features @ weights, outcomes
        )

    weights, previous_loss = initial_weights, np.inf
    while previous_loss - (current_loss := loss(weights)) > 1e-6:
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - outcomes)) + RIDGE * weights
        )
        while loss(weights - step) > current_loss:
            step /= 2
        weights, previous_loss = weights - step, current_loss
    return weights


def _correlations(
    votes: np.ndarray, counts: np.ndarray, positive_probs: np.ndarray
) -> np.ndarray:
    covariance = 0
    for class_counts in (counts * (1 - positive_probs), counts * positive_probs):
        centred = votes - np.average(votes, axis=0, weights=class_counts)
        covariance = covariance + (centred.T * class_counts) @ centred
    std = np.sqrt(np.diag(covariance))
    return covariance / np.outer(std, std)
