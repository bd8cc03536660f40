"""Tests for forecasts, nowcasts, waves and suppressed counts against held-out or synthetic ground truth."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random
from statistics import mean

import numpy as np
import pytest

from feedlens.definitions import definition
from feedlens.plans.mortality.forecast import forecast_next_week, forecast_weekly_deaths
from feedlens.plans.mortality.nowcast import nowcast_deaths
from feedlens.plans.mortality.suppression import estimate_suppressed_deaths
from feedlens.plans.mortality.waves import detect_death_waves
from feedlens.storage.tables import read_published
from tests.building import death, week_end_date
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql, to_tuples


def with_current_cells_cte(query: str) -> str:
    return f"WITH {definition('current_cells')} {query}"


def suppressed(age_group: str, week_no: int = 1) -> dict:
    return death(None, week_no, age_group=age_group, flag="suppressed")


def test_forecast_covers_all_target_weeks(spark, data_dir):
    forecasts_df = forecast_weekly_deaths(spark, data_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast"), definition("forecast_targets"), data_dir
    )
    assert all(
        0 <= value < math.inf for (value,) in to_tuples(forecasts_df.select("forecast"))
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir, output_dir):
    rows = forecast_weekly_deaths(spark, sample_dir, output_dir).collect()
    model_error, baseline_error = (
        mean(abs(math.log1p(row[column]) - math.log1p(row.actual)) for row in rows)
        for column in ("forecast", "prev_value")
    )
    assert model_error <= 0.9 * baseline_error
    errors_df = read_published(spark, output_dir, "forecast_errors")
    assert_rows_equal(errors_df, [(len(rows), model_error, baseline_error)])


def test_forecast_has_no_leakage_from_target_or_later_weeks(spark, tables):
    def forecast_through_week_25(adjust_future_count):
        rng = Random(1)
        counts = {
            (state, n): rng.randrange(500) for state in "ABC" for n in range(1, 30)
        }
        rows = [
            death(
                count if n < 25 else adjust_future_count(state, count), n, state=state
            )
            for (state, n), count in counts.items()
        ]
        result_df = forecast_weekly_deaths(
            spark, tables(raw_covid_deaths=rows), cutoff=week_end_date(20)
        )
        early_df = result_df.filter(
            (result_df.end_week <= week_end_date(25)) & (result_df.state != "C")
        )
        return early_df.select("state", "end_week", "forecast")

    perturbed_df = forecast_through_week_25(
        lambda state, count: None if state == "C" else 9 * count
    )
    assert_rows_equal(
        perturbed_df, to_tuples(forecast_through_week_25(lambda state, count: count))
    )


@pytest.mark.parametrize("counts", [[0] * 9, [7] * 9, [1, 2], [0, 2**31 - 1] * 4])
@pytest.mark.parametrize("cutoff", [week_end_date(1), week_end_date(3)])
def test_forecast_handles_degenerate_training_data(spark, tables, counts, cutoff):
    input_dir = tables(
        raw_covid_deaths=[death(count, n) for n, count in enumerate([*counts, 5], 1)]
    )
    rows = forecast_weekly_deaths(spark, input_dir, cutoff=cutoff).collect()
    assert rows and all(0 <= row.forecast < math.inf for row in rows)


def test_next_week_forecast_matches_backtest(spark, tables):
    rng = Random(4)
    rows = [
        death(rng.randrange(500), n, state=state)
        for state in "ABC"
        for n in range(1, 31)
        if (state, n) != ("C", 29)
    ]
    train_dir = tables(
        raw_covid_deaths=[row for row in rows if row["end_week"] < week_end_date(30)]
    )
    backtest_df = forecast_weekly_deaths(
        spark, tables(raw_covid_deaths=rows), cutoff=week_end_date(30)
    )
    assert_rows_equal(
        forecast_next_week(spark, train_dir).drop("prev_week"),
        to_tuples(backtest_df.drop("actual")),
    )


def test_next_week_forecast_covers_all_series(spark, data_dir):
    rows = forecast_next_week(spark, data_dir).collect()
    series_sql = with_current_cells_cte(
        "SELECT DISTINCT state, condition FROM all_ages WHERE deaths >= 0"
    )
    assert_rows_equal(run_sql(series_sql, data_dir), [row[:2] for row in rows])
    assert all(
        row.end_week > row.prev_week and 0 <= row.forecast < math.inf for row in rows
    )


def test_nowcast_corrects_for_reporting_lag(spark, tables):
    completeness_by_lag = {0: 0.5, 1: 0.8, 2: 0.9, 3: 1.0}
    rows = [
        death(
            round(1000 * completeness),
            n,
            data_as_of=week_end_date(n + lag) + timedelta(days=4),
        )
        for n in range(1, 21)
        for lag, completeness in completeness_by_lag.items()
        if n + lag <= 20 and (n > 15 or lag != n % 3)
    ]
    nowcasts = sorted(
        nowcast_deaths(spark, tables(raw_covid_deaths=rows), weeks=5).collect()
    )
    assert [row.reported_deaths for row in nowcasts] == [1000, 1000, 900, 800, 500]
    assert [row.nowcast_deaths for row in nowcasts] == pytest.approx(
        [1000] * 5, abs=0.1
    )


def test_nowcast_backtest_has_lower_error_than_provisional_counts(
    spark, sample_dir, tables
):
    snapshot_sql = "FROM raw_covid_deaths WHERE data_as_of < DATE '2023-03-01' AND age_group = 'All Ages'"
    # Held-out ground truth: weeks where every count in the snapshot was finalized in a later release.
    final_sql = f"""
        SELECT state, end_week, sum(covid_19_deaths)::BIGINT
        FROM current_cells SEMI JOIN ({snapshot_sql}) USING (end_week, state, condition, age_group)
        GROUP BY ALL
        HAVING bool_and(data_as_of >= greatest(DATE '2023-03-01', end_week + 42))"""
    final_counts = {
        row[:2]: row[2]
        for row in to_tuples(run_sql(with_current_cells_cte(final_sql), sample_dir))
    }

    input_dir = tables(raw_covid_deaths=run_sql(snapshot_sql, sample_dir).to_pylist())
    rows = [
        row
        for row in nowcast_deaths(spark, input_dir).collect()
        if final_counts.get(row[:2])
    ]
    nowcast_error, reported_error = (
        sum(abs(row[column] - final_counts[row.state, row.end_week]) for row in rows)
        for column in ("nowcast_deaths", "reported_deaths")
    )
    assert nowcast_error < reported_error / 2


def test_nowcast_is_never_below_reported_deaths(spark, data_dir):
    rows = nowcast_deaths(spark, data_dir).collect()
    states = to_tuples(
        run_sql(with_current_cells_cte("SELECT DISTINCT state FROM all_ages"), data_dir)
    )
    assert {(row.state,) for row in rows} == set(states)
    assert all(row.reported_deaths <= row.nowcast_deaths < math.inf for row in rows)


def test_detects_synthetic_waves_despite_noise_and_gaps(spark, tables):
    rng = Random(2)
    peaks = {15: 900, 45: 300, 80: 2000}

    def simulate_count(n):
        level = 40 + sum(
            height * math.exp(-(((n - peak_week) / 6) ** 2))
            for peak_week, height in peaks.items()
        )
        return 0 if n == 13 else round(level * rng.uniform(0.85, 1.15))

    rows = [death(simulate_count(n), n) for n in range(1, 100) if n not in (30, 31, 77)]
    rows += [death(rng.randrange(6), n, state="flat") for n in range(1, 100)]
    waves = sorted(detect_death_waves(spark, tables(raw_covid_deaths=rows)).collect())
    assert [wave[:2] for wave in waves] == [("A", 1), ("A", 2), ("A", 3), ("flat", 1)]
    assert all(
        abs((wave.peak_week - week_end_date(peak_week)).days) <= 14
        for wave, peak_week in zip(waves, peaks)
    )


def test_reporting_gap_in_one_condition_does_not_split_wave(spark, tables):
    rows = [death(100, n) for n in range(1, 60)]
    rows += [
        death(900, n, condition="paused") for n in range(1, 60) if not 20 <= n < 35
    ]
    assert detect_death_waves(spark, tables(raw_covid_deaths=rows)).count() == 1


def test_waves_are_disjoint_and_sum_to_state_totals(spark, data_dir):
    waves_by_state = defaultdict(list)
    for wave in sorted(detect_death_waves(spark, data_dir).collect()):
        assert wave.start_week <= wave.peak_week <= wave.end_week
        waves_by_state[wave.state].append(wave)
    expected_totals = run_sql(
        with_current_cells_cte("SELECT state, sum(deaths) FROM all_ages GROUP BY 1"),
        data_dir,
    )
    actual_totals = {
        state: sum(wave.total_deaths for wave in waves)
        for state, waves in waves_by_state.items()
    }
    assert actual_totals == dict(to_tuples(expected_totals))
    for waves in waves_by_state.values():
        assert all(
            a.end_week < b.start_week and not a.is_latest for a, b in pairwise(waves)
        )
        assert waves[-1].is_latest and waves[-1].wave_no == len(waves)


def test_estimates_cover_all_suppressed_cells(spark, data_dir):
    estimates_df = estimate_suppressed_deaths(spark, data_dir)
    cells_df = estimates_df.drop("estimate", "basis")
    assert_matches_sql(cells_df, definition("suppressed_cells"), data_dir)
    assert all(
        1 <= estimate <= 9 for (estimate,) in to_tuples(estimates_df.select("estimate"))
    )


def test_estimates_use_published_total_and_age_distribution(spark, tables):
    rows = [death(1000, 9, age_group="young"), death(3000, 9, age_group="old")]
    for n, total in [(1, 8), (2, 17), (3, 50)]:
        rows += [death(total, n), suppressed("young", n), suppressed("old", n)]
    rows += [suppressed("young", 4), death(15, 4, age_group="old")]
    rows += [suppressed(age_group, 5) for age_group in ("All Ages", "young", "old")]
    estimates_df = estimate_suppressed_deaths(spark, tables(raw_covid_deaths=rows))
    assert_rows_equal(
        estimates_df.drop("state", "condition"),
        [
            (week_end_date(1), "young", 2, "published_total"),
            (week_end_date(1), "old", 6, "published_total"),
            (week_end_date(2), "young", 8, "published_total"),
            (week_end_date(2), "old", 9, "published_total"),
            (week_end_date(3), "young", 9, "unreachable_total"),
            (week_end_date(3), "old", 9, "unreachable_total"),
            (week_end_date(4), "young", 4, "age_pattern"),
            (week_end_date(5), "young", 1, "age_pattern"),
            (week_end_date(5), "old", 3, "age_pattern"),
            (week_end_date(5), "All Ages", 4, "age_pattern"),
        ],
    )


def test_estimates_outperform_midpoint_imputation(spark, tables):
    rng = np.random.default_rng(3)
    rows = []
    true_counts = {}
    for n in range(1, 200):
        counts = dict(
            zip("abcd", rng.multinomial(n // 3, [0.05, 0.15, 0.3, 0.5]).tolist())
        )
        for age_group, count in {**counts, "All Ages": n // 3}.items():
            true_counts[week_end_date(n), age_group] = count
            published_row = death(count, n, age_group=age_group)
            rows.append(suppressed(age_group, n) if 1 <= count <= 9 else published_row)
    estimates = estimate_suppressed_deaths(
        spark, tables(raw_covid_deaths=rows)
    ).collect()
    pairs = [
        (row.estimate, true_counts[row.end_week, row.age_group]) for row in estimates
    ]
    assert mean(abs(estimate - n) for estimate, n in pairs) < 0.5 * mean(
        abs(5 - n) for _, n in pairs
    )


def test_forecast_at_max_date_has_no_duplicate_keys(spark, tables):
    rows = [death(5 + week_no % 3, week_no) for week_no in range(1, 9)] + [
        death(4, end_week=date.max)
    ]
    input_dir = tables(raw_covid_deaths=rows)
    assert to_tuples(forecast_weekly_deaths(spark, input_dir).select("end_week")) == [
        (date.max,)
    ]
    assert to_tuples(forecast_next_week(spark, input_dir).select("prev_week")) == [
        (date.max,)
    ]
