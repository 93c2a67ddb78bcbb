"""Simple linear regression with Huber loss, vectorized across the rows of a batch."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from indicator_mart.models.batches import register_pickle_by_value, unpack

_MAX_STEPS = 500
_GRADIENT_TOLERANCE = 1e-12
_MIN_DAMPING = 1e-10


def fit_huber_line(points: Column | str, threshold: float) -> Column:
    """Fit a line to an array of (x, y, weight) and return its ``intercept`` and ``slope``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. The points
    must have at least two distinct x values. The task fails if a fit does not converge.
    """

    @arrow_udf("intercept double, slope double")
    def fit(lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _fit_damped_newton(*unpack(lists), threshold), ["intercept", "slope"]
        )

    return fit(points)


def _fit_damped_newton(
    line: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the Huber loss with damped Newton steps. ``line`` is each point's line index.

    A fully damped step is reweighted least squares, which never increases the loss. An undamped
    step is a pure Newton step, which reaches the optimum once the outliers are identified.
    """
    num_lines = line.max(initial=-1) + 1
    intercept = np.zeros(num_lines)
    slope = np.zeros(num_lines)
    damping = np.ones(num_lines)
    active = np.arange(num_lines)
    for _ in range(_MAX_STEPS):
        line_sum = partial(np.bincount, line)
        residual = y - intercept[active][line] - slope[active][line] * x
        score = weight * np.clip(residual, -threshold, threshold)
        magnitude = np.maximum(np.abs(residual), threshold)
        curvature = weight * np.where(
            magnitude > threshold, damping[line] * threshold / magnitude, 1
        )

        x_mean = line_sum(curvature * x) / line_sum(curvature)
        dx = x - x_mean[line]
        level_step = line_sum(score) / line_sum(curvature)
        slope_step = line_sum(score * dx) / line_sum(curvature * dx * dx)
        new_residual = residual - level_step[line] - slope_step[line] * dx
        loss, new_loss = (
            line_sum(weight * _huber_loss(r, threshold))
            for r in (residual, new_residual)
        )
        accepted = new_loss <= loss * (1 + 1e-14)
        intercept[active] += np.where(accepted, level_step - slope_step * x_mean, 0)
        slope[active] += np.where(accepted, slope_step, 0)
        damping = np.clip(np.where(accepted, damping / 4, damping * 8), _MIN_DAMPING, 1)

        unconverged = np.hypot(
            line_sum(score), line_sum(score * dx)
        ) > _GRADIENT_TOLERANCE * line_sum(weight)
        if not unconverged.any():
            return intercept, slope
        x, y, weight = (column[unconverged[line]] for column in (x, y, weight))
        line = (np.cumsum(unconverged) - 1)[line[unconverged[line]]]
        active = active[unconverged]
        damping = damping[unconverged]
    raise ArithmeticError(
        f"{len(active)} Huber fits did not converge in {_MAX_STEPS} steps"
    )


def _huber_loss(residual: np.ndarray, threshold: float) -> np.ndarray:
    quadratic_part = np.minimum(np.abs(residual), threshold)
    return quadratic_part * (np.abs(residual) - quadratic_part / 2)


register_pickle_by_value(__name__)
