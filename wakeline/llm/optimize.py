"""Smooth loss minimisation for models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss: LossFunction, x0: np.ndarray, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search from ``x0``. ``loss`` must return its value and gradient."""
    x, (value, gradient) = x0, loss(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        for _ in range(40):
            new_value, new_gradient = loss(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        else:
            history.clear()
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1):
            break
    return x


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
