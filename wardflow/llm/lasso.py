"""L1-regularized logistic regression on binary features, for a sample of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_SWEEPS = 400
# Zero-weight features are revisited only at this interval; other sweeps update the active set.
FULL_SWEEP_EVERY = 20
TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_lasso(
    features: Sequence[np.ndarray],
    n_positives: np.ndarray,
    n_examples: np.ndarray,
    penalty: float,
    only_positive: bool = False,
    ridge: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing total log loss + ``penalty * sum(abs(weights))``.

    Row ``i`` aggregates ``n_examples[i]`` examples, of which ``n_positives[i]`` have label 1. Each
    feature is an array of the row indices where it is true. Fitting uses coordinate descent with
    clipped Newton steps. The intercept gets a pseudocount of 0.5 per label, so that it stays finite
    on single-class or empty input. ``ridge`` adds an L2 penalty of ``ridge * sum(weights**2) / 2``,
    which spreads weight across correlated features.
    """
    intercept = float(
        np.log((n_positives.sum() + 0.5) / ((n_examples - n_positives).sum() + 0.5))
    )
    logits = np.full(len(n_examples), intercept)
    weights = np.zeros(len(features))

    def compute_grad_and_hessian(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        expected = n_examples[rows] * probs
        return (expected - n_positives[rows]).sum(), (
            expected * (1 - probs)
        ).sum() + 1e-9

    for sweep in range(MAX_SWEEPS):
        is_full_sweep = sweep % FULL_SWEEP_EVERY == 0
        largest_step = 0.0
        for index in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            grad, hessian = compute_grad_and_hessian(features[index])
            linear_term = weights[index] * hessian - grad
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalty, 0.0)
                / (hessian + ridge)
            )
            new_weight = max(new_weight, 0.0) if only_positive else new_weight
            step = min(max(new_weight - weights[index], -1.0), 1.0)
            weights[index] += step
            logits[features[index]] += step
            largest_step = max(largest_step, abs(step))

        grad, hessian = compute_grad_and_hessian(slice(None))
        prior = sigmoid(intercept)
        step = min(
            max(-(grad + prior - 0.5) / (hessian + prior * (1 - prior)), -1.0), 1.0
        )
        intercept += step
        logits += step
        if is_full_sweep and max(largest_step, abs(step)) < TOLERANCE:
            break
    return float(intercept), weights
