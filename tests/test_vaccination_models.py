"""Tests for isotonic regression of dose counters and logistic uptake curve fitting."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from feedlens.definitions import definition
from feedlens.plans.vaccination.counters import enforce_monotonic_counters
from feedlens.plans.vaccination.uptake import fit_logistic, fit_uptake_curves
from tests.building import make_rows, week_end_date
from tests.comparing import run_sql, to_tuples

DAYS = np.arange(0.0, 600.0, 5.0)


def first_doses(data_dir: str) -> dict[str, np.ndarray]:
    """Return a 2 x N array per location: days since 2021-01-01 and cumulative first doses."""
    series = defaultdict(list)
    sql = f"WITH {definition('first_doses')} FROM first_doses ORDER BY date"
    for location, day, doses in to_tuples(run_sql(sql, data_dir)):
        series[location].append(((day - date(2021, 1, 1)).days, doses))
    return {location: np.array(points, float).T for location, points in series.items()}


def logistic(t, plateau, rate, midpoint):
    return plateau * np.exp(-np.logaddexp(0, rate * (midpoint - t)))


def assert_fit_near_grid_optimum(t, doses, plateau, rate, midpoint, rmse):
    assert np.isfinite([plateau, rate, midpoint]).all() and plateau > 0 and rate > 0
    residuals = logistic(t, plateau, rate, midpoint) - doses
    assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), rel=1e-6, abs=1e-6)

    midpoints = np.linspace(2 * t[0] - t[-1], 2 * t[-1] - t[0], 600).reshape(-1, 1)
    for grid_rate in np.geomspace(1e-5, 10, 60):
        log_curves = -np.logaddexp(0, grid_rate * (midpoints - t))
        normalized_curves = np.exp(log_curves - log_curves[:, -1:])
        scales = np.maximum(
            normalized_curves @ doses / (normalized_curves**2).sum(axis=1), 0
        ).reshape(-1, 1)
        min_rmse = np.sqrt(
            ((scales * normalized_curves - doses) ** 2).mean(axis=1)
        ).min()
        assert rmse <= 1.02 * min_rmse + 1e-4 * doses.max()


def test_counter_decrease_is_averaged_with_previous_value(spark, tables):
    rows = [("A", week_end_date(n), doses) for n, doses in enumerate([10, 30, 20, 40])]
    input_dir = tables(
        raw_vaccination=make_rows("location date administered_dose1", rows)
    )
    assert [
        row[-1]
        for row in sorted(to_tuples(enforce_monotonic_counters(spark, input_dir)))
    ] == [10, 25, 25, 40]


def test_repaired_counters_satisfy_optimality_conditions(spark, data_dir):
    actual = defaultdict(list)
    for location, _, reported, repaired in sorted(
        to_tuples(enforce_monotonic_counters(spark, data_dir))
    ):
        actual[location].append((reported, repaired))
    expected = first_doses(data_dir)
    assert actual.keys() == expected.keys()
    for location, points in actual.items():
        reported, repaired = np.array(points).T
        assert reported.tolist() == expected[location][1].tolist()
        # The cumulative residual is never negative, and is 0 before each increase and at the end.
        cum_residuals = np.cumsum(reported - repaired)
        increments = np.diff(repaired, append=np.inf)
        assert (
            (increments >= 0).all()
            and (cum_residuals > -1e-4).all()
            and (cum_residuals[increments > 0] < 1e-4).all()
        )


def test_fit_is_near_optimal_for_every_location_with_enough_data(spark, data_dir):
    series = first_doses(data_dir)
    fits = {row[0]: row[1:] for row in to_tuples(fit_uptake_curves(spark, data_dir))}
    assert fits.keys() == {
        location for location, (t, y) in series.items() if len(t) >= 10 and y.max() > 0
    }
    for location, (n_points, peak, *fit_result) in fits.items():
        t, doses = series[location]
        assert (n_points, peak) == (len(t), doses.max())
        assert_fit_near_grid_optimum(t, doses, *fit_result)


def test_fit_logistic_recovers_known_parameters():
    fit_result = fit_logistic(DAYS, logistic(DAYS, 2e6, 0.03, 140))
    assert fit_result == pytest.approx((2e6, 0.03, 140, 0), rel=1e-5, abs=1e-3)


@pytest.mark.parametrize(
    "doses",
    [
        pytest.param(np.full(len(DAYS), 7.0), id="flat"),
        pytest.param(1000 - DAYS, id="falling"),
        pytest.param(DAYS - 500, id="mostly negative"),
        pytest.param(np.exp(DAYS / 40), id="still accelerating"),
        pytest.param(100.0 * (DAYS > 17), id="step"),
        pytest.param(100.0 * (DAYS == DAYS[-1]), id="last day only"),
        pytest.param(100.0 * (DAYS > 50) + 300 * (DAYS > 520), id="two steps"),
        pytest.param(100.0 * (abs(DAYS - 300) < 60), id="bump"),
    ],
)
def test_fit_logistic_handles_non_sigmoid_series(doses):
    assert_fit_near_grid_optimum(DAYS, doses, *fit_logistic(DAYS, doses))
