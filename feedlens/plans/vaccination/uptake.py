"""Fit a logistic curve to each location's cumulative first doses."""

from datetime import date

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from feedlens.feeds import VACCINATION
from feedlens.operators.series import summarise_series
from feedlens.plans.vaccination.counters import get_daily_readings
from feedlens.sources.tables import read_table

# Parameters are (log plateau, log growth rate, midpoint). These bounds keep all values finite.
_LOWER_BOUNDS = np.array([-30.0, -25.0, -1e9])
_UPPER_BOUNDS = np.array([60.0, 3.5, 1e9])

# A fit converges when the relative reduction in squared error falls below a threshold. Some series
# have no finite optimum: the fit keeps improving as the rate or plateau grows. A much larger
# reduction is therefore required to continue once the error is negligible relative to the peak.
_MIN_GAIN, _MIN_GAIN_WHEN_CLOSE = 1e-3, 0.1
_TOLERANCE = 5e-4


def _sigmoid(t: np.ndarray, log_rate: np.ndarray, midpoint: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(np.exp(log_rate) * (midpoint - t), -300, 300)))


def _grid_search(t: np.ndarray, y: np.ndarray, *grid: ArrayLike) -> np.ndarray:
    """Return the best-fit parameters over a grid of log rates, days and midpoint offsets.

    Offsets from each day are in units of 1 / rate, so they cover both tails at any growth rate.
    """
    log_rate, day, offset = (axis.ravel() for axis in np.meshgrid(*grid))
    return _fit_plateau(t, y, log_rate, day + offset / np.exp(log_rate))


def _fit_plateau(
    t: np.ndarray, y: np.ndarray, log_rate: np.ndarray, midpoint: np.ndarray
) -> np.ndarray:
    """Fit a plateau for each (log rate, midpoint) pair and return the best-fit parameters."""
    sigmoids = _sigmoid(t, log_rate[:, None], midpoint[:, None])
    # For a fixed sigmoid, linear regression through the origin gives the optimal plateau.
    plateau = np.clip(sigmoids @ y / (sigmoids**2).sum(axis=1), 1e-12, 1e24)
    best_index = ((plateau[:, None] * sigmoids - y) ** 2).sum(axis=1).argmin()
    return np.array(
        [np.log(plateau[best_index]), log_rate[best_index], midpoint[best_index]]
    )


def _get_initial_guesses(t: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Return initial parameters for the best-fit step function and for each growth rate range."""
    # Rates range from nearly flat over the whole series to a jump between two adjacent dates.
    log_rates = np.arange(np.log(0.25 / np.ptp(t)), np.log(2 / np.diff(t).min()), 0.75)
    days = np.unique(np.quantile(t, np.linspace(0, 1, 20), method="nearest"))
    rate_ranges = np.split(log_rates, range(3, len(log_rates), 3))
    guesses = [
        _grid_search(t, y, rate_range, days, [-2, 0, 2]) for rate_range in rate_ranges
    ]

    suffix_sums = np.maximum(np.cumsum(y[::-1]), 0)
    step_index = len(t) - 1 - np.argmax(suffix_sums**2 / np.arange(1, len(t) + 1))
    step_days = np.linspace(t[max(step_index - 1, 0)], t[step_index], 3)
    return [_grid_search(t, y, [0, 3], step_days, range(-6, 7)), *guesses]


def _refine_fit(
    t: np.ndarray, y: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Refine ``params`` with Levenberg-Marquardt. Return the squared error and final parameters."""

    def evaluate(candidate: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sigmoid = _sigmoid(t, *candidate[1:])
        fitted = np.exp(candidate[0]) * sigmoid
        slope = fitted * (1 - sigmoid) * np.exp(candidate[1])
        jacobian = np.array([fitted, slope * (t - candidate[2]), -slope])
        return ((y - fitted) ** 2).sum(), jacobian @ jacobian.T, jacobian @ (y - fitted)

    (error, hessian, neg_gradient), damping = evaluate(params), 1e-3
    while True:
        step = np.linalg.solve(
            hessian + np.diag(damping * hessian.diagonal() + 1e-30), neg_gradient
        )
        # Refit the plateau so the step follows the curved valley of the loss surface.
        candidate = _fit_plateau(
            t, y, *np.clip(params + step, _LOWER_BOUNDS, _UPPER_BOUNDS)[1:, None]
        )
        evaluation = evaluate(candidate)
        gain = error - evaluation[0]
        if gain > 0:
            params, (error, hessian, neg_gradient) = candidate, evaluation
        damping = max(damping / 5, 1e-9) if gain > 0 else damping * 5
        min_relative_gain = (
            _MIN_GAIN_WHEN_CLOSE if error <= len(t) * _TOLERANCE**2 else _MIN_GAIN
        )
        if 0 <= gain <= min_relative_gain * error or damping > 1e9:
            return error, params


def fit_logistic(
    t: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the plateau, growth rate, midpoint and RMSE of the least-squares logistic fit."""
    scale = np.abs(counts).max()
    y, fits = counts / scale, []
    for guess in _get_initial_guesses(t, y):
        fits.append(_refine_fit(t, y, guess))
        if fits[-1][0] <= len(t) * _TOLERANCE**2:
            break
    error, (log_plateau, log_rate, midpoint) = min(fits, key=lambda fit: fit[0])
    return (
        scale * np.exp(log_plateau),
        np.exp(log_rate),
        midpoint,
        scale * np.sqrt(error / len(t)),
    )


def fit_uptake_curves(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2021, 1, 1),
    min_points: int = 10,
) -> DataFrame:
    """Estimate each location's plateau, growth rate and midpoint (in days since ``origin``).

    First doses are modelled as plateau / (1 + exp(-growth_rate * (day - midpoint_day))).
    Locations with fewer than ``min_points`` dates or no positive dose count are excluded.
    """
    origin_epoch_day = (origin - date(1970, 1, 1)).days

    def fit_series(days: np.ndarray, doses: np.ndarray) -> tuple | None:
        if len(doses) < min_points or doses.max() <= 0:
            return None
        fit_result = fit_logistic(
            days.astype(float) - origin_epoch_day, doses.astype(float)
        )
        return len(doses), doses.max(), *fit_result

    return summarise_series(
        get_daily_readings(
            read_table(spark, data_dir, VACCINATION.table), "administered_dose1"
        ),
        ["location"],
        "date",
        ["administered_dose1"],
        fit_series,
        "n_points bigint, peak bigint, plateau double, growth_rate double, midpoint_day double, "
        "rmse double",
    )
