"""L-BFGS (Nocedal, 1980) for minimizing a smooth convex function where each evaluation is a Spark job."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

log = logging.getLogger(__name__)

HISTORY_SIZE = 8
MAX_EVALUATIONS = 200
# A step must achieve this fraction of the decrease predicted by the gradient.
ARMIJO_CONSTANT = 1e-4

# Returns the objective value and gradient at a point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, point: np.ndarray, tolerance: float) -> np.ndarray:
    """Minimize ``objective`` from ``point`` until the total decrease over three steps is below ``tolerance``."""
    value, gradient = objective(point)
    history = deque(maxlen=HISTORY_SIZE)
    recent_values = deque([np.inf, value], maxlen=4)
    step_size = 1.0
    for _ in range(MAX_EVALUATIONS):
        if recent_values[0] - value < tolerance:
            return point
        step = step_size * _compute_search_direction(gradient, history)
        trial_value, trial_gradient = objective(point + step)
        if trial_value <= value + ARMIJO_CONSTANT * (gradient @ step):
            if step @ (trial_gradient - gradient) > 0:
                history.append((step, trial_gradient - gradient))
            point = point + step
            value = trial_value
            gradient = trial_gradient
            step_size = 1.0
            recent_values.append(value)
        elif -(gradient @ step) < tolerance:
            return point
        else:
            step_size /= 4
    log.warning(
        "the search has not settled after %d evaluations; its best point is used",
        MAX_EVALUATIONS,
    )
    return point


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over the recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
