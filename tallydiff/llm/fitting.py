"""Fitting sparse linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

from tallydiff.llm.features import BUCKETS, SparseRows

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""Maps parameters to the objective value and its gradient."""

RowLoss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]
"""Maps row scores and intercepts to the total loss and its gradients with respect to both."""

_MAX_WORKING_SET_EXPANSIONS = 6
_BUCKETS_PER_EXPANSION = 384
_KKT_SLACK = 1.05
_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 60
_MAX_LINE_SEARCH_STEPS = 40
_TOLERANCE = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_weights(
    features: SparseRows, loss: RowLoss, intercepts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the bucket weights and intercepts that minimise ``loss + penalty * sum(|weights|)``.

    The solution is sparse, so the problem is solved on a working set. The set is expanded with the
    buckets whose gradient most exceeds the penalty, until none remain or the expansion limit is hit.
    """
    weights = np.zeros(BUCKETS)
    scores = np.zeros(len(features.lengths))
    norms = np.sqrt(1 + features.squared_norms(BUCKETS))
    for expansion in range(_MAX_WORKING_SET_EXPANSIONS):
        gradient = features.transposed_times(loss(scores, intercepts)[1], BUCKETS)
        working_set = weights != 0
        candidates = np.flatnonzero(
            ~working_set & (np.abs(gradient) > _KKT_SLACK * penalty)
        )
        if expansion and not len(candidates):
            break
        kkt_violations = (np.abs(gradient[candidates]) - penalty) / norms[candidates]
        working_set[
            candidates[np.argsort(-kkt_violations)[:_BUCKETS_PER_EXPANSION]]
        ] = True
        submatrix = features.with_columns(working_set)
        weights[working_set], intercepts = _solve_working_set(
            submatrix, loss, weights[working_set], intercepts, penalty
        )
        scores = submatrix.times(weights[working_set])
    return weights.astype(np.float32), intercepts


def minimize(
    objective: Objective, params: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``objective + penalties @ |params|`` by orthant-wise L-BFGS (Andrew, Gao 2007)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    is_penalised = penalties > 0
    value, gradient = objective(params)
    value += penalties @ np.abs(params)
    for _ in range(_MAX_ITERATIONS):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + penalties * np.sign(params)
        )
        if not pseudo_gradient.any():
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for n_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            trial_params = params + direction / 2**n_backtracks
            trial_params[is_penalised & (np.sign(trial_params) != orthant)] = 0
            trial_value, trial_gradient = objective(trial_params)
            trial_value += penalties @ np.abs(trial_params)
            if trial_value < value + 1e-4 * min(
                pseudo_gradient @ (trial_params - params), 0
            ):
                break
        else:
            break
        step = trial_params - params
        gradient_delta = trial_gradient - gradient
        if step @ gradient_delta > 1e-12:
            history.append((step, gradient_delta))
        improvement = value - trial_value
        params = trial_params
        value = trial_value
        gradient = trial_gradient
        if improvement <= _TOLERANCE * max(value, 1):
            break
    return params


def _solve_working_set(
    features: SparseRows,
    loss: RowLoss,
    weights: np.ndarray,
    intercepts: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    n_features = len(weights)
    # Diagonal preconditioning equalises the curvature of common and rare features.
    squared_norms = features.squared_norms(n_features)
    scales = 1 / np.sqrt(
        1 + np.append(squared_norms, np.full(len(intercepts), len(features.lengths)))
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        trial_weights, trial_intercepts = np.split(params * scales, [n_features])
        value, score_gradient, intercept_gradient = loss(
            features.times(trial_weights), trial_intercepts
        )
        return value, scales * np.append(
            features.transposed_times(score_gradient, n_features), intercept_gradient
        )

    penalties = (
        np.append(np.full(n_features, penalty), np.zeros(len(intercepts))) * scales
    )
    solution = minimize(objective, np.append(weights, intercepts) / scales, penalties)
    return np.split(solution * scales, [n_features])


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - gradient_delta @ result / (step @ gradient_delta))
    return result
