"""L-BFGS minimisation of smooth loss functions for small models fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 12
MAX_HALVINGS = 50


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Find the weights that minimise a convex ``objective``, which must return its value and gradient.

    Runs L-BFGS (Liu and Nocedal, 1989) from zero, stopping once the relative improvement is at most ``tolerance``.
    """
    weights = np.zeros(n_weights)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(MAX_HALVINGS):
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        if not loss - new_loss > tolerance * abs(loss):
            break
        if (curvature := _dot(step, new_gradient - gradient)) > 0:
            history.append((step, new_gradient - gradient, curvature))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead outweighs the gain on vectors this short."""
    return float((a * b).sum())
