"""Newton's method for low-dimensional likelihoods evaluated with Spark aggregations."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100


class LikelihoodEvaluation(NamedTuple):
    """The log-likelihood, gradient and negative Hessian at a given parameter vector."""

    value: float | np.ndarray
    gradient: np.ndarray
    information: np.ndarray


def maximize(
    evaluate: Callable[[np.ndarray], LikelihoodEvaluation],
    initial_params: np.ndarray,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize a concave log-likelihood and return the optimal parameters and maximum value.

    Each evaluation scans the data once. Convergence is quadratic, so about six are enough, and
    once a step is below ``tolerance`` the remaining error is roughly its square. A step that
    overshoots is halved. If no finite maximum exists, iteration stops when the value plateaus.

    Multiple problems can be batched along the leading axes. They share data scans but are
    otherwise independent: each takes the same steps as it would if solved alone.
    """
    params, current, step_size = (
        initial_params,
        evaluate(initial_params),
        np.ones(initial_params.shape[:-1]),
    )
    for _ in range(_MAX_ITERATIONS):
        inverse = np.linalg.pinv(current.information, rcond=1e-12, hermitian=True)
        step = step_size[..., None] * (inverse @ current.gradient[..., None])[..., 0]
        gain = (current.gradient * step).sum(axis=-1) / 2
        converged = (np.abs(step).max(axis=-1) < tolerance) | (
            gain < 1e-14 * (1 - current.value)
        )
        if converged.all():
            return params + step, current.value + gain

        candidate = evaluate(params + step)
        accepted = (
            ~converged
            & np.isfinite(candidate.value)
            & (candidate.value >= current.value)
        )
        params = _select_by_mask(accepted, params + step, params)
        current = LikelihoodEvaluation(
            *(
                _select_by_mask(accepted, new, old)
                for new, old in zip(candidate, current)
            )
        )
        step_size = np.select([converged, accepted], [step_size, 1.0], step_size / 2)
    return params, current.value


def _select_by_mask(mask: np.ndarray, new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Select ``new`` where ``mask`` is true, else ``old``, broadcasting over trailing axes."""
    trailing_axes = tuple(range(mask.ndim, np.ndim(new)))
    return np.where(np.expand_dims(mask, trailing_axes), new, old)
