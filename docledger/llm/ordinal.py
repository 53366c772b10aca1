"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight vector, and ordered thresholds map the resulting score to a grade:
P(grade > k) = sigmoid(score - threshold[k]).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from docledger.llm.features import SparseMatrix

_L2_PENALTY = 1e-3
_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 8
# Log-likelihood ratio threshold for feature selection. With three grades, this corresponds to a
# significance level of about 0.05.
_EVIDENCE = 3.0
# Features that occur in less than this fraction of rows are down-weighted.
_RARE_SHARE = 0.02


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseMatrix) -> np.ndarray:
        """Return P(grade >= g) for each row and each g in `grades`."""
        lower_thresholds = np.append(-np.inf, self.thresholds)[: len(self.grades)]
        return _sigmoid(features.times(self.weights)[:, None] - lower_thresholds)


def fit_ordinal(
    features: SparseMatrix, ratings: np.ndarray, width: int
) -> OrdinalModel:
    """Fit by penalized maximum likelihood. The model covers the grades present in `ratings`."""
    grades, grade_ids = np.unique(ratings, return_inverse=True)
    num_thresholds = len(grades) - 1
    weights = np.zeros(width, np.float32)
    if num_thresholds < 1:
        return OrdinalModel(grades, np.zeros(0), weights)
    scale = _prior_scale(features, grade_ids, width)
    selected_columns = np.flatnonzero(scale)
    selected_entries = np.flatnonzero((scale > 0)[features.columns])
    columns = features.columns[selected_entries]
    offsets = selected_entries.searchsorted(features.offsets)
    scaled = SparseMatrix(
        selected_columns.searchsorted(columns),
        features.values[selected_entries] * scale[columns],
        offsets,
    )

    solution = _minimize_lbfgs(
        lambda params: penalized_loss(params, scaled, grade_ids),
        np.zeros(num_thresholds + len(selected_columns)),
    )
    weights[selected_columns] = solution[num_thresholds:] * scale[selected_columns]
    return OrdinalModel(grades, _thresholds(solution[:num_thresholds]), weights)


def penalized_loss(
    params: np.ndarray, features: SparseMatrix, grade_ids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient at `params` (threshold increments followed by weights)."""
    increments, weights = np.split(params, [grade_ids.max()])
    cutpoints = np.concatenate([[-np.inf], _thresholds(increments), [np.inf]])
    scores = features.times(weights)
    # sigmoid(upper) - sigmoid(lower), written as a product whose logarithm cannot underflow.
    lower = cutpoints[grade_ids] - scores
    upper = cutpoints[grade_ids + 1] - scores
    gap_factor = -np.expm1(cutpoints[grade_ids] - cutpoints[grade_ids + 1])
    loss = (np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)).sum()

    grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
    grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
    grad_cutpoints = (
        np.bincount(grade_ids, grad_lower)[1:] + np.bincount(grade_ids, grad_upper)[:-1]
    )
    grad_increments = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
        1, _sigmoid(increments[1:])
    )
    grad_scores = np.repeat(-grad_lower - grad_upper, np.diff(features.offsets))
    grad_weights = np.bincount(
        features.columns, features.values * grad_scores, len(weights)
    )
    return loss + _L2_PENALTY / 2 * weights @ weights, np.append(
        grad_increments, grad_weights + _L2_PENALTY * weights
    )


def _thresholds(increments: np.ndarray) -> np.ndarray:
    """Sum increments into ordered thresholds, applying softplus to all but the first."""
    return np.cumsum(np.append(increments[0], np.logaddexp(0, increments[1:]) + 1e-6))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _prior_scale(
    features: SparseMatrix, grade_ids: np.ndarray, width: int
) -> np.ndarray:
    """Compute each weight's prior scale from a G-test of feature occurrence against grade.

    Without this, the many uninformative words would outweigh the few that signal low quality.
    """
    nnz_per_row = np.diff(features.offsets)
    doc_freq = np.zeros(width)
    log_likelihood_ratio = np.zeros(width)
    np.add.at(doc_freq, features.columns, 1.0)
    for grade_id in range(grade_ids.max() + 1):
        observed = np.zeros(width)
        np.add.at(
            observed,
            features.columns[np.repeat(grade_ids == grade_id, nnz_per_row)],
            1.0,
        )
        nonzero = np.flatnonzero(observed)
        log_likelihood_ratio[nonzero] += observed[nonzero] * np.log(
            observed[nonzero] / doc_freq[nonzero] * doc_freq.sum() / observed.sum()
        )
    return np.sqrt(
        np.maximum(log_likelihood_ratio - _EVIDENCE, 0)
        / (doc_freq + _RARE_SHARE * len(grade_ids))
    )


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize `loss_fn` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), []
    for _ in range(_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        if grad_delta @ step > 1e-12:
            history = [*history, (step, grad_delta)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        gradient = gradient + step * (
            alphas.pop() - grad_delta @ gradient / (step @ grad_delta)
        )
    return gradient
