"""Tests for grouping tables whose keys exceed the per-task row limit."""

import re
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id

from feedlens.catalog import jobs
from feedlens.definitions import definition
from feedlens.labels import SUPPRESSED_FLAG
from feedlens.operators import grouping
from tests.building import death, make_rows, make_prevalence_row, week_end_date
from tests.comparing import assert_matches_sql, assert_rows_equal

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", TASK_ROWS)


def max_group_size(df, group_col) -> int:
    return max(
        size
        for _, size in df.select(group_col.alias("by")).groupBy("by").count().collect()
    )


def make_revised_cells() -> list[dict]:
    """Build three releases of 800 cells, plus 300 duplicates of one extra cell as a hot key."""
    rows = [
        death(
            n * release % 3,
            n,
            state=state,
            age_group=age,
            data_as_of=week_end_date(n + release),
        )
        for release in (2, 3, 1)
        for n in range(1, 41)
        for state in "ACDE"
        for age in "abcde"
    ]
    return rows + [death(7, state="B", age_group="a")] * 300


def assert_matches_definition(spark, job_name, input_dir):
    result_df = jobs()[job_name](spark, input_dir)
    assert_matches_sql(result_df, definition(job_name), input_dir)
    return result_df


def test_reduce_by_key_spreads_hot_key_across_partitions(spark):
    def count_by_key(partitioned_df):
        assert max_group_size(partitioned_df, spark_partition_id()) <= 2 * TASK_ROWS
        return partitioned_df.groupBy("key").count()

    df = spark.range(2000, numPartitions=20).selectExpr(
        "if(id % 2 = 0, id, null) AS key"
    )
    expected = [(None, 1000), *((key, 1) for key in range(0, 2000, 2))]
    assert_rows_equal(grouping.reduce_by_key(df, ["key"], count_by_key), expected)


def test_compaction_scales_partitions_with_row_count(spark, tables, awkward_dir):
    rows = [make_prevalence_row("A", "x", n % 1500) for n in range(2000)] + [
        make_prevalence_row(None, "x", 1)
    ] * 300
    compacted_df = assert_matches_definition(
        spark, "compact_chronic", tables(raw_chronic_disease=rows)
    )
    assert max_group_size(compacted_df, input_file_name()) <= 2 * TASK_ROWS
    assert_matches_definition(spark, "compact_chronic", awkward_dir)


def test_micro_batch_is_merged_into_cells_without_join(spark, tables, monkeypatch):
    def spy_parquet(writer, path, original_parquet=DataFrameWriter.parquet):
        if {"age_group", "part"} <= set(writer._df.columns):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert_matches_definition(
        spark, "stream_weekly_deaths", tables(raw_covid_deaths=make_revised_cells())
    )
    # Expect one shuffle for the skewed week and one for all other weeks.
    assert [(plan.count("Exchange"), "Join" in plan) for plan in plans] == [
        (2, False)
    ] * 3


def test_suppression_estimates_scale_partitions_with_cell_count(spark, tables):
    rows = [death(10, n) for n in range(600)]
    rows += [
        death(None, n, age_group=age, flag=SUPPRESSED_FLAG)
        for n in range(600)
        for age in "ab"
    ]
    estimates_df = jobs()["estimate_suppressed_deaths"](
        spark, tables(raw_covid_deaths=rows)
    )
    assert_rows_equal(
        estimates_df.select("estimate", "basis"), [(5, "published_total")] * 1200
    )
    assert max_group_size(estimates_df, spark_partition_id()) <= 2 * TASK_ROWS


@pytest.mark.parametrize("name", ["age_rollup_check", "current_deaths", "deaths_cube"])
def test_current_cell_jobs_match_sql_with_small_partitions(spark, awkward_dir, name):
    assert_matches_definition(spark, name, awkward_dir)


def test_revision_history_scales_partitions_with_release_count(
    spark, tables, awkward_dir
):
    rows = [row for row in make_revised_cells() if row["state"] != "B"]
    history_df = assert_matches_definition(
        spark, "death_revision_history", tables(raw_covid_deaths=rows)
    )
    assert max_group_size(history_df, input_file_name()) <= 2 * TASK_ROWS
    for input_dir in (tables(raw_covid_deaths=make_revised_cells()), awkward_dir):
        assert_matches_definition(spark, "death_revision_history", input_dir)


def test_duplicate_counts_are_exact_without_shuffling_common_labels(spark, tables):
    labels = [
        None,
        "",
        " ",
        ",",
        "0",
        "0,",
        ",0",
        "1:0",
        "a",
        "A",
        "\u00e9",
        "e\u0301",
        "common",
    ]
    pairs = [
        *product(labels, labels),
        *[("common", "common")] * 4000,
        (None, ""),
        ("0", "0"),
    ]
    input_dir = tables(raw_chronic_disease=make_rows("topic question", pairs))
    report_df = assert_matches_definition(spark, "repeated_load_report", input_dir)
    assert_rows_equal(report_df.select("n_rows", "n_repeats"), [(len(pairs), 4002)])
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("(Exchange|Aggregate).*question", plan)
