"""Labels from many imperfect voters, and linear models trained on them."""

from __future__ import annotations

import numpy as np

from filingscope.tasks import ship_by_value


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 50,
                     counts: np.ndarray | None = None) -> np.ndarray:
    """Probability that each row is positive, from boolean ``votes[row, voter]``.

    With ``counts``, a row stands for that many equal ones.

    Expectation-maximisation over a generative model: given the unseen label,
    each voter fires with a rate of its own.  Voters that fire together more
    often than the labels explain tell the same thing, so each voter's say is
    divided by how much it is correlated with the others within the classes.
    The start, a row with any vote being positive, settles which class is which.
    """
    votes = votes.astype(float)
    if not votes.size:
        return np.full(len(votes), prior)
    counts = np.ones(len(votes)) if counts is None else counts.astype(float)
    positive = np.where(votes.any(axis=1), 0.9, 0.1 * prior)
    for _ in range(rounds):
        share = np.clip(np.average(positive, weights=counts), 0.001, 0.999)
        rates = [(weight @ votes + 0.5) / (weight.sum() + 1.0)
                 for weight in (counts * positive, counts * (1 - positive))]
        say = 1 / np.maximum(1, _shared_say(votes, positive, rates, counts))
        evidence = np.log(share / (1 - share)) + (
            votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))) @ say
        positive = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return positive


def _shared_say(votes: np.ndarray, positive: np.ndarray, rates: list[np.ndarray],
                counts: np.ndarray) -> np.ndarray:
    """1 + the sum of each voter's positive correlations with the others, given the label."""
    left = votes - positive[:, None] * rates[0] - (1 - positive)[:, None] * rates[1]
    covariance = left.T @ (left * counts[:, None]) / counts.sum()
    spread = np.sqrt(np.diag(covariance)) + 1e-9
    correlation = np.clip(covariance / spread / spread[:, None], 0, 1)
    np.fill_diagonal(correlation, 1)
    return np.where(correlation > 0.1, correlation, 0).sum(axis=1)


def fit_linear(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray,
               width: int, penalty: float = 1e-5, rounds: int = 400, rate: float = 0.2) -> np.ndarray:
    """Logistic regression on sparse features and soft labels.

    Entry i says that feature ``columns[i]`` of row ``rows[i]`` is ``values[i]``.
    Returns ``width`` weights followed by the constant.
    """
    weights = np.zeros(width + 1)
    weights[-1] = np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        sums = np.bincount(rows, values * weights[columns], minlength=len(labels)) + weights[-1]
        wrong = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(columns, values * wrong[rows], minlength=width), wrong.sum())
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


ship_by_value(__name__)
