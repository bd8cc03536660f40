"""Edge-case tests for jobs, with hand-computed expected results. All data is synthetic."""

from datetime import date, datetime, time, timedelta

import pytest

from feedlens.catalog import jobs
from tests.building import death, make_rows, page, make_prevalence_row, week_end_date
from tests.comparing import assert_rows_equal

DOSE_COLUMNS = "location date administered_dose1"


@pytest.fixture
def run(spark, tables):
    return lambda job_name, **table_rows: jobs()[job_name](spark, tables(**table_rows))


def day(day_number: int) -> date:
    return date(2021, 1, 1) + timedelta(day_number - 1)


def make_death_series(counts: list, **columns) -> list[dict]:
    return [
        death(count, week_number, **columns)
        for week_number, count in enumerate(counts, 1)
    ]


def test_next_period_change_skips_missing_periods(run):
    rows = [
        death(4, 1),
        death(6, 1),
        death(None, 2),
        death(3, 9),
        death(50, end_week=None),
    ]
    result_df = run("next_period_change", raw_covid_deaths=rows)
    assert_rows_equal(
        result_df,
        [(week_end_date(1), 10, 3, -7), (week_end_date(9), 3, None, None)],
        ordered=True,
    )


def test_weekly_trend_uses_four_row_window_per_age_group(run):
    rows = make_death_series([1, 2, 3, 4, 9], age_group="old") + make_death_series(
        [-1, -2], age_group="young"
    )
    rows += [death(7), death(7, age_group="Not stated"), death(7, age_group=None)]
    assert_rows_equal(
        run("weekly_trend_by_age", raw_covid_deaths=rows).drop("end_week"),
        [
            ("old", 1, 1, None, None),
            ("old", 2, 2, 1, 1),
            ("old", 3, 2, 2, 1),
            ("old", 4, 3, 3, 1),
            ("old", 9, 5, 4, 5),
            ("young", -1, -1, None, None),
            ("young", -2, -2, -1, -1),
        ],
        ordered=True,
    )


def test_cube_uses_latest_records_and_bounds_suppressed_counts(run):
    rows = [
        death(99, age_group="old"),
        death(5, age_group="old", flag="suppressed"),
        death(None, 54, age_group="old", flag="suppressed"),
        death(None, 55, age_group="old", flag="Suppressed"),
        death(1000),
        death(1000, age_group="old", state="United States"),
    ]
    measures_by_year = {
        2021: (1, 5, 0, 5, 5),
        2022: (2, 0, 1, 1, 9),
        None: (3, 5, 1, 6, 14),
    }
    expected = [
        (year, state, age, condition, *measures)
        for year, measures in measures_by_year.items()
        for state in ("A", None)
        for age in ("old", None)
        for condition in ("c", None)
    ]
    assert_rows_equal(run("deaths_cube", raw_covid_deaths=rows), expected)


def test_rank_movement_compares_only_with_previous_calendar_month(run):
    rows = [death(n, 1, state=state) for state, n in zip("ABC", (4, 4, 2))]
    rows += [death(1, 6, state="A"), death(3, 6, state="C"), death(0, 15, state="A")]
    assert_rows_equal(
        run("state_rank_movement", raw_covid_deaths=rows),
        [
            ("A", date(2021, 1, 1), 4, 1, 40.0, None, None),
            ("B", date(2021, 1, 1), 4, 1, 40.0, None, None),
            ("C", date(2021, 1, 1), 2, 3, 20.0, None, None),
            ("A", date(2021, 2, 1), 1, 2, 25.0, 1, -1),
            ("C", date(2021, 2, 1), 3, 1, 75.0, 3, 2),
            ("A", date(2021, 4, 1), 0, 1, None, None, None),
        ],
    )


def test_weekly_series_includes_every_saturday(run):
    sunday = week_end_date(1) + timedelta(1)
    rows = [
        death(2, 1),
        death(3, end_week=sunday),
        death(2, 2, condition="d"),
        death(8, 7),
    ]
    assert_rows_equal(
        run("state_weekly_series", raw_covid_deaths=rows).drop("state"),
        [
            (week_end_date(1), 2, 2.0, 1, None),
            (week_end_date(2), 5, 3.5, 2, 3),
            (week_end_date(3), None, 3.5, 2, None),
            (week_end_date(4), None, 3.5, 2, None),
            (week_end_date(5), None, 5.0, 1, None),
            (week_end_date(6), None, None, 0, None),
            (week_end_date(7), 8, 8.0, 1, None),
        ],
    )


def test_spike_alert_requires_z_score_above_three(run):
    baseline = [8, 8, 10, 12, 12]
    counts_by_state = {
        "exactly three": [*baseline, 16],
        "above": [*baseline, 17],
        "short": [1, 2, 3, 999],
        "flat for eight": [1, *[5] * 8, 999],
    }
    rows = [
        row
        for state, counts in counts_by_state.items()
        for row in make_death_series(counts, state=state)
    ]
    result_df = run("death_spike_alerts", raw_covid_deaths=rows)
    assert_rows_equal(
        result_df, [("above", "c", week_end_date(6), 17, 5, 10.0, 2.0, 3.5)]
    )


def test_smoothing_skips_missing_and_negative_counts(run):
    result_df = run(
        "smoothed_death_trend",
        raw_covid_deaths=make_death_series([10, None, -3, 20, 0]),
    )
    expected = [
        (week_end_date(1), 10, 10.0),
        (week_end_date(4), 20, 14.0),
        (week_end_date(5), 0, 8.4),
    ]
    assert_rows_equal(result_df.drop("state", "condition"), expected)


def test_age_rollup_bounds_are_inclusive(run):
    rows = make_death_series([10, 11, 19, 20, 500])
    rows += make_death_series([10] * 4, age_group="Not stated") + make_death_series(
        [None] * 4, age_group="old"
    )
    result_df = run("age_rollup_check", raw_covid_deaths=rows).drop(
        "state", "condition"
    )
    assert_rows_equal(
        result_df, [(week_end_date(1), 10, 10, 1, -1), (week_end_date(4), 20, 10, 1, 1)]
    )


def test_state_row_is_kept_when_national_value_is_missing(run):
    def make_row(state, year, value, stratum="Overall"):
        return make_prevalence_row(
            state, "x", value, question="q", year_start=year, stratification1=stratum
        )

    rows = [
        make_row("A", year, value) for year, value in [(1, 2), (1, 4), (2, 5), (3, 6)]
    ]
    rows += [make_row("United States", 1, 2), make_row("United States", 2, 0)]
    rows += [make_row("United States", 3, 9, "Sex")]
    result_df = run("prevalence_vs_national", raw_chronic_disease=rows).drop(
        "state", "question"
    )
    assert_rows_equal(
        result_df, [(1, 3.0, 2.0, 1.5), (2, 5.0, 0.0, None), (3, 6.0, None, None)]
    )


def test_trend_fit_requires_three_years_and_weights_them_equally(run):
    series_by_state = {
        "A": [(2011, 0), (2011, 0), (2011, 3), (2012, 5), (2013, 3)],
        "flat": [(2011, "0.1"), (2015, "0.1"), (2020, "0.1")],
        "short": [(2011, 1), (2011, 2), (2012, 3)],
    }
    rows = [
        make_prevalence_row(s, "x", v, year_start=y)
        for s, series in series_by_state.items()
        for y, v in series
    ]
    result_df = run("prevalence_trend_fit", raw_chronic_disease=rows)
    assert_rows_equal(
        result_df, [("A", "x", 3, 2013, 1.0, 5.0), ("flat", "x", 3, 2020, 0.0, 0.1)]
    )


def test_location_codes_are_not_matched_to_location_names(run):
    pairs = [
        ("b", "Old"),
        ("b", "New"),
        ("Z", "New"),
        ("Old", "Other"),
        ("", "New"),
        ("b", None),
    ]
    rows = make_rows("location_abbr location_desc", pairs)
    assert_rows_equal(
        run("place_identity_groups", raw_chronic_disease=rows),
        [
            ("b", "Old", 1, "Z", "New", 3),
            ("b", "New", 1, "Z", "New", 3),
            ("Z", "New", 1, "Z", "New", 3),
            ("Old", "Other", 1, "Old", "Other", 1),
        ],
    )


def test_scorecard_keeps_states_missing_from_a_feed(run):
    counters = [("X", 200, 50), ("X", 900, None), ("Y", 10, 10)]
    result_df = run(
        "state_scorecard",
        raw_covid_deaths=[death(3)] * 2
        + [death(None, state="B"), death(9, state="Puerto Rico")],
        raw_chronic_disease=[
            make_prevalence_row("A", "x", 1, location_abbr="Y"),
            make_prevalence_row("A", "x", 2, location_abbr="X"),
            make_prevalence_row("C", "x", 7, data_value_type="Number"),
        ],
        raw_vaccination=make_rows(
            "location administered_dose1 series_complete", counters
        ),
    )
    assert_rows_equal(
        result_df,
        [("A", "X", 6, 1.5, 50, 25.0), ("B", *[None] * 5), ("C", *[None] * 5)],
    )


def test_vaccination_asof_join_looks_back_at_most_28_days(run):
    readings = [
        (week_end_date(5) - timedelta(28), 1),
        (week_end_date(5) - timedelta(28), 2),
    ]
    readings += [
        (week_end_date(15) - timedelta(29), 3),
        (week_end_date(15) + timedelta(1), 4),
    ]
    result_df = run(
        "deaths_with_vaccination",
        raw_covid_deaths=[death(7, 5), death(8, 15)],
        raw_chronic_disease=[make_prevalence_row("A", "x", 1, location_abbr="X")],
        raw_vaccination=make_rows(
            "location date series_complete", [("X", *row) for row in readings]
        ),
    )
    assert_rows_equal(
        result_df,
        [
            ("A", week_end_date(5), 7, "X", week_end_date(1), 2),
            ("A", week_end_date(15), 8, "X", None, None),
        ],
    )


def test_vaccination_series_forward_fills_missing_weeks(run):
    rows = make_rows(
        DOSE_COLUMNS,
        [("X", day(n), v) for n, v in [(1, 5), (2, 10), (3, 40), (23, 34)]],
    )
    assert_rows_equal(
        run("vaccination_weekly_series", raw_vaccination=rows).drop("location"),
        [
            (week_end_date(1), 10, False, None, None),
            (week_end_date(2), 40, False, 30, 30.0),
            (week_end_date(3), 40, True, 0, 15.0),
            (week_end_date(4), 34, False, -6, 8.0),
        ],
    )


def test_counter_recovers_on_reaching_pre_drop_value(run):
    rows = make_rows(
        DOSE_COLUMNS,
        [("X", day(n), v) for n, v in enumerate([10, 7, None, 9, 10, 10, 4], 1)],
    )
    result_df = run("counter_drops", raw_vaccination=rows).drop(
        "location", "counter_name"
    )
    assert_rows_equal(
        result_df,
        [(day(2), 7, day(1), 10, 3, day(5)), (day(7), 4, day(6), 10, 6, None)],
    )


def test_milestone_threshold_is_inclusive(run):
    counts = {"X": [24, 25, 89, 100, 0], "Y": [0, 3], "zero": [0], "US": [9]}
    rows = [
        (location, day(n), v)
        for location, series in counts.items()
        for n, v in enumerate(series, 1)
    ]
    assert_rows_equal(
        run(
            "vaccination_milestones",
            raw_vaccination=make_rows("location date series_complete", rows),
        ),
        [
            ("X", 25, 100, day(2), 1, 1),
            ("X", 50, 100, day(3), 2, 2),
            ("X", 75, 100, day(3), 2, 2),
            ("X", 90, 100, day(4), 3, 2),
            *(("Y", pct, 3, day(2), 1, 1) for pct in (25, 50, 75, 90)),
        ],
    )


def test_completion_lag_ignores_earlier_dates(run):
    counters = [(1, 0, 50), (2, 10, 3), (5, 9, 9), (9, 20, 10)]
    rows = make_rows(
        f"{DOSE_COLUMNS} series_complete",
        [("X", day(n), *values) for n, *values in counters],
    )
    result_df = run("completion_lag", raw_vaccination=rows).drop("location")
    assert_rows_equal(
        result_df,
        [(day(2), 10, day(9), 7), (day(5), 9, day(5), 0), (day(9), 20, None, None)],
    )


def test_column_constraints_at_boundary_values(run):
    valid = {
        "date": "2024-02-29 late",
        "location": "😀" * 10 + "  ",
        "mmwr_week": "2147483647.9",
    }
    invalid = {"date": "2023-02-29", "location": "x" * 11, "mmwr_week": "2,147,483,648"}
    reasons = {"date": "bad_date", "location": "too_long", "mmwr_week": "out_of_range"}
    records = [valid, invalid, {**invalid, "additional_doses": "-INF"}]
    assert_rows_equal(
        run("check_constraints", vaccination_records=records),
        [
            ("vaccination", 1, 1, key, reason, invalid[key])
            for key, reason in reasons.items()
        ],
    )


def test_constraint_violation_rejects_batch_but_malformed_record_does_not(run):
    records = [
        (0, None),
        (999, "inf"),
        (1000, "3e9"),
        (1999, "1"),
        (1999, "1"),
        (-1, "junk"),
    ]
    assert_rows_equal(
        run(
            "reject_batches",
            vaccination_records=make_rows("src_pos mmwr_week", records),
        ),
        [
            ("vaccination", 1, -1, 1, 0, 0, True, 1, 0),
            ("vaccination", 1, 0, 2, 1, 0, True, 1, 0),
            ("vaccination", 1, 1, 3, 0, 1, False, 0, 2),
        ],
    )


def test_quality_profile_categories_are_mutually_exclusive(run):
    raw_values = [None, "", " ", "nan", "inf", "3e9", "7"]
    result_df = run(
        "quality_profile",
        vaccination_records=make_rows("mmwr_week date", zip(raw_values, raw_values)),
    )
    assert result_df.count() == 28
    assert_rows_equal(
        result_df.filter("column_name IN ('mmwr_week', 'date', 'state')").drop(
            "feed_name"
        ),
        [("mmwr_week", 7, 2, 3, 1), ("date", 7, 2, 0, 5), ("state", 0, 0, 0, 0)],
    )


def test_key_drift_is_case_sensitive_and_ignores_nested_keys(run):
    bodies = {
        3: [{"date": None, "Date": {"location": 1}}],
        8: [{"date": "x"}, {"date": "x"}, 5],
    }
    pages = [
        page(body, "vaccination", run_id=run_id) for run_id, body in bodies.items()
    ]
    result_df = run("feed_key_drift", feed_pages=pages).drop("feed_name")
    assert_rows_equal(
        result_df.filter("n_records > 0 OR source_key = 'location'"),
        [
            ("date", True, 3, 2, 3, 8),
            ("Date", False, 1, 1, 3, 3),
            ("location", True, 0, 0, None, None),
        ],
    )


def test_prior_week_failure_rate_covers_preceding_seven_days(run):
    def make_audit_row(day_number, rows_fetched, rows_failed, duration_s=None):
        start = datetime(2021, 1, day_number, 23, 59, 59)
        return (
            "f",
            start,
            duration_s and start + timedelta(seconds=duration_s),
            rows_fetched,
            rows_failed,
        )

    runs = [
        make_audit_row(1, 10, 5, 1.5),
        make_audit_row(1, 10, None),
        make_audit_row(8, 0, 0, 2),
        make_audit_row(9, 4, 1),
    ]
    rows = make_rows("feed_name started_at completed_at rows_fetched rows_failed", runs)
    assert_rows_equal(
        run("daily_load_quality", load_audit=rows).drop("feed_name"),
        [
            (day(1), 2, 20, 5, 25.0, None, 1.5),
            (day(8), 1, 0, 0, None, 25.0, 2.0),
            (day(9), 1, 4, 1, 25.0, None, None),
        ],
    )


def test_place_freshness_is_relative_to_latest_date_per_table(run):
    ingested_at = datetime(2021, 5, 1)
    readings = [("X", day(1), ingested_at), (None, day(9), None)]
    result_df = run(
        "place_freshness",
        raw_covid_deaths=[
            death(1, 1),
            death(None, 4),
            death(1, 4),
            death(1, 5, state="B"),
        ],
        raw_vaccination=make_rows("location date ingested_at", readings),
    )
    assert_rows_equal(
        result_df,
        [
            ("covid_deaths", "A", 2, week_end_date(4), 7, 21, None),
            ("covid_deaths", "B", 1, week_end_date(5), 0, None, None),
            ("vaccination", "X", 1, day(1), 0, None, ingested_at),
        ],
    )


def test_reporting_delay_uses_first_load_and_counts_over_28_days_as_late(run):
    def make_delayed_row(week_number, delay_days):
        week_end_ts = datetime.combine(week_end_date(week_number), time(23))
        return death(1, week_number, ingested_at=week_end_ts + timedelta(delay_days))

    rows = [
        make_delayed_row(1, -1),
        make_delayed_row(1, 300),
        make_delayed_row(2, 5),
        make_delayed_row(3, 28),
        make_delayed_row(4, 29),
        death(1, 5),
    ]
    assert_rows_equal(
        run("reporting_delay", raw_covid_deaths=rows), [("A", 4, 5, 29, 29, 1)]
    )


def test_duplicate_detection_orders_by_id_not_ingestion_time(run):
    may = datetime(2021, 5, 31, 23)
    june = datetime(2021, 6, 1)
    rows = [(None, june), (None, may), ("x", may), ("X", may), ("X", may), ("X", None)]
    assert_rows_equal(
        run(
            "repeated_load_report",
            raw_vaccination=make_rows("location ingested_at", rows),
        ),
        [
            ("vaccination", date(2021, 5, 1), 4, 2, 50.0),
            ("vaccination", date(2021, 6, 1), 1, 0, 0.0),
            ("vaccination", None, 1, 1, 100.0),
        ],
    )
