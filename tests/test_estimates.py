"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from feedlens.plans.chronic.quantiles import QUANTILES, approx_prevalence_quantiles
from feedlens.plans.monitoring.growth import (
    approx_cell_growth,
    approx_column_cardinality,
)
from tests.building import make_prevalence_row
from tests.comparing import run_sql, to_tuples


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantiles_hold(spark, data_dir):
    groups = defaultdict(list)
    sql = "SELECT category, data_value_type, data_value FROM raw_chronic_disease ORDER BY 3"
    for category, value_type, value in to_tuples(run_sql(sql, data_dir)):
        if value is not None:
            groups[category, value_type].append(value)

    rows = approx_prevalence_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.category, row.data_value_type]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p95
        for name, probability in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.005
                <= probability
                <= upper_rank / len(values) + 0.005
            )


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    assert_quantiles_hold(spark, data_dir)


def test_quantiles_preserve_decimal_precision(spark, tables):
    values = [
        "-123456789012.12345678",
        "1e-8",
        "9999999.99999999",
        "9999999999999999.99999999",
    ]
    rows = [make_prevalence_row("A", None, value) for value in values]
    assert_quantiles_hold(spark, tables(raw_chronic_disease=rows))


def test_column_cardinality(spark, data_dir):
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 34
    tables = {
        name: run_sql(f"FROM raw_{name}", data_dir) for name in {row[0] for row in rows}
    }
    for row in rows:
        column = tables[row.table_name][row.column_name]
        assert row[2:] == (
            len(column),
            column.null_count,
            about(len(column.drop_null().unique())),
        )


def test_cell_growth(spark, data_dir):
    cells_by_month = defaultdict(list)
    sql = "SELECT ingested_at::DATE, end_week, state, condition, age_group FROM raw_covid_deaths"
    for row in to_tuples(run_sql(sql, data_dir)):
        if None not in row:
            cells_by_month[row[0].replace(day=1)].append(row[1:])

    expected, cumulative_cells = [], []
    for month, cells in sorted(cells_by_month.items()):
        cumulative_cells += cells
        distinct_counts = about(len(set(cells))), about(len(set(cumulative_cells)))
        expected.append((month, len(cells), len(cumulative_cells), *distinct_counts))
    assert sorted(to_tuples(approx_cell_growth(spark, data_dir))) == expected
