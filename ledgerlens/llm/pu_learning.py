"""Non-negative positive-unlabelled learning of a linear classifier in numpy.

Only confirmed positives are labelled; the other examples are a mixture of
both classes with a known share of positives (the class prior).  The risk on
negatives is that on the mixture minus the prior's share of positives.  It
cannot really be negative, so whenever the estimate falls below zero the
step goes the other way, which keeps the model from fitting the mixture's
own positives as negatives.  Steps at that boundary leave the bias
undetermined, so it is set last, where the mean probability over the mixture
equals the prior.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS = 600
RATE = 0.05
RIDGE = 1e-4


class Examples(NamedTuple):
    """A sparse 0/1 matrix: entry i sets feature ``columns[i]`` in example ``rows[i]``."""

    n: int
    rows: np.ndarray
    columns: np.ndarray

    @staticmethod
    def of(features: list[list[int]]) -> Examples:
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        return Examples(len(features), rows, np.array([c for f in features for c in f], np.int64))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n)

    def transposed_times(self, values: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], n_features)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit(positive: Examples, unlabelled: Examples, n_features: int, prior: float) -> np.ndarray:
    """Weights of the features, then the bias; sigmoid of the sum is the probability of a positive."""
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zp, zu = positive.times(w) + w[-1], unlabelled.times(w) + w[-1]
        negative_risk = softplus(zu).mean() - prior * softplus(zp).mean()
        # Derivatives by the example scores of both parts of the risk.
        up, uu = -prior * sigmoid(-zp) / positive.n, np.zeros(unlabelled.n)
        np_, nu = -prior * sigmoid(zp) / positive.n, sigmoid(zu) / unlabelled.n
        gp, gu = (up + np_, uu + nu) if negative_risk >= 0 else (-np_, -nu)
        gradient = np.append(
            positive.transposed_times(gp, n_features) + unlabelled.transposed_times(gu, n_features),
            gp.sum() + gu.sum(),
        )
        gradient[:-1] += RIDGE * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    w[-1] = matching_bias(unlabelled.times(w), prior)
    return w


def matching_bias(scores: np.ndarray, prior: float) -> float:
    """The bias at which the mean probability of ``scores`` is ``prior``."""
    low, high = -50.0 - scores.max(), 50.0 - scores.min()
    for _ in range(80):
        middle = (low + high) / 2
        if sigmoid(scores + middle).mean() > prior:
            high = middle
        else:
            low = middle
    return low
