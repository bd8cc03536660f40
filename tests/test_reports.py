"""Tests for the standard reports against hand-calculated results, and for report publishing."""

from datetime import datetime
from pathlib import Path

import pytest

from feedlens.definitions import definition
from feedlens.plans.reports.chronic import prevalence_yoy, state_burden
from feedlens.plans.reports.deaths import deaths_by_state
from feedlens.plans.reports.publishing import (
    register_reports,
    run_all_reports,
    standard_reports,
)
from feedlens.storage.tables import read_published
from tests.building import (
    AS_OF,
    death,
    make_rows,
    make_prevalence_row,
    week_end_date,
    write_tables,
)
from tests.comparing import assert_rows_equal, run_sql, to_tuples

MICROS_PER_DAY = 86_400_000_000
TIMES = [datetime(2021, 1, day) for day in (2, 9, 16, 23)]

TABLES = {
    "raw_covid_deaths": make_rows(
        "state age_group condition end_week covid_19_deaths ingested_at",
        [
            ("A", "young", "c1", week_end_date(1), 10, TIMES[0]),
            ("A", "old", "c1", week_end_date(2), 20, None),
            ("B", "old", "c2", week_end_date(2), 30, None),
            ("C", "All Ages", "c1", week_end_date(4), 15, None),
            ("United States", "old", "c3", week_end_date(1), 20, None),
            (None, "old", "c4", week_end_date(5), 20, None),
            ("C", "young", "c2", week_end_date(5), None, None),
            ("C", "old", "c5", None, 5, None),
        ],
    ),
    "raw_chronic_disease": [
        make_prevalence_row("A", "x", 0, year_start=2018, ingested_at=TIMES[1]),
        make_prevalence_row("A", "x", 10, year_start=2019),
        make_prevalence_row("B", "x", 20, year_start=2019),
        make_prevalence_row("C", "x", 30, year_start=2021),
        make_prevalence_row("C", "x", 60, year_start=2021, data_value_type="Number"),
        make_prevalence_row("A", "y", "1.005", year_start=2021),
        make_prevalence_row("B", "y", None, year_start=2021),
    ],
    "raw_vaccination": make_rows(
        "date location administered_dose1 series_complete additional_doses",
        [
            (week_end_date(1), "AA", 100, 50, None),
            (week_end_date(2), "AA", 160, 80, 5),
            (week_end_date(3), "AA", 150, 90, 4),
            (week_end_date(4), "AA", 200, None, 9),
            (week_end_date(1), "BB", 0, 0, None),
            (week_end_date(2), "BB", 0, 0, None),
            (week_end_date(1), "US", 1000, 500, 0),
            (week_end_date(2), "US", None, 550, 0),
            (week_end_date(4), "US", 1301, 600, 0),
        ],
    ),
    "load_audit": make_rows(
        "feed_name rows_fetched rows_inserted rows_failed status completed_at",
        [
            ("p", 100, 100, 0, "SUCCESS", TIMES[0]),
            ("p", 200, 150, 50, "PARTIAL", TIMES[1]),
            ("p", 0, 0, 0, "FAILED", TIMES[2]),
            ("q", 0, 0, 0, "NO_DATA", TIMES[3]),
        ],
    ),
}

EXPECTED_RESULTS = {
    "deaths_by_state": [("A", 30, 1, 37.5), ("B", 30, 1, 37.5), ("C", 20, 3, 25.0)],
    "deaths_by_age": [("old", 95, 95, 90.48), ("young", 10, 105, 9.52)],
    "weekly_death_trend": [
        (week_end_date(1), 30, 30, None, None),
        (week_end_date(2), 50, 40, 30, 20),
        (week_end_date(4), 15, 32, 50, -35),
        (week_end_date(5), 20, 29, 15, 5),
    ],
    "top_conditions_by_age": [
        ("old", "c2", 30, 1),
        ("old", "c1", 20, 2),
        ("old", "c3", 20, 2),
        ("old", "c4", 20, 2),
        ("young", "c1", 10, 1),
    ],
    "prevalence_percentiles": [
        ("C", "x", 30.0, 3, 100.0),
        ("B", "x", 20.0, 2, 50.0),
        ("A", "x", 5.0, 1, 0.0),
        ("A", "y", 1.01, 1, 0.0),
    ],
    "prevalence_yoy": [
        (2018, "x", 0.0, None, None, None),
        (2019, "x", 15.0, 0.0, 15.0, None),
        (2021, "x", 45.0, 15.0, 30.0, 200.0),
        (2021, "y", 1.01, None, None, None),
    ],
    "state_burden": [
        ("A", 2, 3.0, "y (#1), x (#3)"),
        ("C", 1, 45.0, "x (#1)"),
        ("B", 1, 20.0, "x (#2)"),
    ],
    "vaccination_progress": [("AA", 90, 160, 5, 56.3, 1), ("BB", 0, 0, None, None, 2)],
    "vaccination_velocity": [
        (week_end_date(2), 60, 60.0),
        (week_end_date(4), 351, 205.5),
    ],
    "audit_summary": [
        ("q", 1, 0, 0, None, 0, 0, TIMES[3]),
        ("p", 3, 250, 50, 83.33, 1, 1, TIMES[2]),
    ],
    "data_freshness": [
        ("vaccination", None, None, 9),
        ("chronic_disease", TIMES[1], 7 * MICROS_PER_DAY, 7),
        ("covid_deaths", TIMES[0], 14 * MICROS_PER_DAY, 8),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", standard_reports())
def test_report_matches_expected_results(spark, example_dir, name):
    assert (
        to_tuples(standard_reports(as_of=TIMES[2])[name](spark, example_dir))
        == EXPECTED_RESULTS[name]
    )


def test_shares_are_null_when_total_is_zero(spark, tables):
    input_dir = tables(raw_covid_deaths=[death(5), death(-5, state="B")])
    assert to_tuples(deaths_by_state(spark, input_dir)) == [
        ("A", 5, 1, None),
        ("B", -5, 2, None),
    ]


def test_results_from_repeating_decimal_means_round_half_up(spark, tables):
    def make_three_rows(category, total, **columns):
        return [
            make_prevalence_row("A", category, value, **columns)
            for value in (total, 0, 0)
        ]

    input_dir = tables(
        raw_chronic_disease=make_three_rows("x", 1)
        + make_three_rows("y", 1)
        + make_three_rows("z", "1.015")
    )
    assert state_burden(spark, input_dir).first().overall_avg == 0.34

    yearly_rows = make_three_rows("x", 10, year_start=1) + make_three_rows(
        "x", "10.015", year_start=2
    )
    second_year = to_tuples(
        prevalence_yoy(spark, tables(raw_chronic_disease=yearly_rows))
    )[1]
    assert second_year == (2, "x", 3.34, 3.33, 0.01, 0.2)


def test_all_reports_are_published(spark, data_dir, output_dir):
    expected = {
        name: to_tuples(run_sql(definition(name), data_dir))
        for name in EXPECTED_RESULTS
    }
    assert to_tuples(run_all_reports(spark, data_dir, output_dir, AS_OF)) == [
        (name, number, True, len(rows))
        for number, (name, rows) in enumerate(expected.items(), 1)
    ]
    for name, rows in expected.items():
        assert_rows_equal(read_published(spark, output_dir, name), rows)


def test_failed_report_keeps_last_published_result(
    spark, example_dir, tables, output_dir
):
    run_all_reports(spark, example_dir, output_dir)
    input_dir = tables()
    Path(input_dir, "load_audit.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    outcomes_df = run_all_reports(spark, input_dir, output_dir)
    assert to_tuples(outcomes_df.filter("NOT succeeded")) == [
        ("audit_summary", 10, False, None)
    ]
    assert_rows_equal(
        read_published(spark, output_dir, "audit_summary"),
        EXPECTED_RESULTS["audit_summary"],
    )
    assert_rows_equal(read_published(spark, output_dir, "deaths_by_state"), [])


def test_reports_can_be_queried_in_sql(spark, example_dir):
    session = spark.newSession()
    register_reports(session, example_dir)
    assert to_tuples(
        session.sql("SELECT state FROM deaths_by_state WHERE death_rank = 3")
    ) == [("C",)]
