"""Cumulative-link ordinal regression on a bounded set of examples with sparse binary features.

An example's score is the sum of its feature weights, and its level exceeds ``k`` with probability
``sigmoid(score - thresholds[k])``. All levels share the weights. See McCullagh, "Regression models for ordinal
data", 1980.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Smooths the L1 penalty at zero, so that it is differentiable everywhere.
_SMOOTHING = 1e-3
_RIDGE = 1e-2
_LBFGS_HISTORY_SIZE = 20
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Examples:
    """Training examples in sparse coordinate (COO) format.

    Example ``owners[i]`` has feature ``features[i]``. Example ``j`` has label ``levels[j]`` and occurs ``counts[j]``
    times.
    """

    owners: np.ndarray
    features: np.ndarray
    levels: np.ndarray
    counts: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    examples: Examples, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with L1 regularisation of strength ``penalty``.

    Levels must be numbered from 0, with at least one example each. The thresholds are parameterised as the first
    threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_thresholds = int(examples.levels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_features, n_features + 1]
        )
        return weights, np.cumsum([*first_threshold, *np.exp(log_gaps)])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_parameters(parameters)
        scores = np.bincount(
            examples.owners, weights[examples.features], len(examples.levels)
        )
        bounds = np.array([-np.inf, *thresholds, np.inf])
        logit_above = scores - bounds[examples.levels + 1]
        logit_below = bounds[examples.levels] - scores
        gaps = np.diff(bounds)[examples.levels]
        losses = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(-np.expm1(-gaps))
        )
        grad_above, grad_below, grad_gap = examples.counts * np.array(
            [sigmoid(logit_above), sigmoid(logit_below), 1 / np.expm1(gaps)]
        )

        smooth_abs = np.sqrt(weights**2 + _SMOOTHING)
        grad_weights = np.bincount(
            examples.features, (grad_above - grad_below)[examples.owners], n_features
        )
        upper_terms, lower_terms = (
            np.bincount(examples.levels, grad + grad_gap)
            for grad in (grad_above, grad_below)
        )
        grad_threshold_params = np.cumsum((lower_terms[1:] - upper_terms[:-1])[::-1])[
            ::-1
        ] * [1, *np.diff(thresholds)]
        loss = (
            examples.counts @ losses
            + penalty * smooth_abs.sum()
            + _RIDGE * weights @ weights / 2
        )
        return loss, np.concatenate(
            [
                grad_weights + (penalty / smooth_abs + _RIDGE) * weights,
                grad_threshold_params,
            ]
        )

    # Scaling each parameter by its support (the number of examples that affect it) greatly improves conditioning.
    support = np.bincount(
        examples.features, examples.counts[examples.owners], n_features
    )
    scales = (
        1
        / (1 + np.concatenate([support, np.full(n_thresholds, examples.counts.sum())]))
        ** 0.5
    )
    with np.errstate(all="ignore"):
        return unpack_parameters(_minimize_lbfgs(loss_and_gradient, scales))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], scales: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` by L-BFGS from the origin, with ``scales`` as the initial inverse Hessian diagonal."""
    x = np.zeros(len(scales))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * scales
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while not (trial := objective(x + step))[0] <= loss + 1e-4 * gradient @ step:
            step = step / 2
        improvement = loss - trial[0]
        delta_grad = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= _TOLERANCE * loss:
            break
        if step @ delta_grad > 0:
            history.append((step, delta_grad))
            scales = scales * (step @ delta_grad) / (delta_grad @ (scales * delta_grad))
    return x
