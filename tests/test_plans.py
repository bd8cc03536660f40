"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import greatest, least, lit

from feedlens.catalog import jobs
from feedlens.feeds import DEATHS
from feedlens.operators import components, joins
from feedlens.operators.validation import LoadValidation
from feedlens.plans.mortality.cells import get_all_ages_counts
from feedlens.plans.reports.publishing import standard_reports
from feedlens.session import overriding
from feedlens.sources.tables import read_records, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        *standard_reports(),
        "audit_reconciliation",
        "check_constraints",
        "deaths_with_vaccination",
        "estimate_suppressed_deaths",
        "place_freshness",
        "stamp_rows",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, sample_dir, name):
    plan_text = plan(jobs()[name](spark, sample_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "vaccination_velocity",
        "state_weekly_series",
        "reporting_delay",
        "age_rollup_check",
    ],
)
def test_fact_rows_are_aggregated_before_first_shuffle(spark, sample_dir, name):
    first_stage = plan(jobs()[name](spark, sample_dir)).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Window" not in first_stage


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    get_all_ages_counts(read_table(spark, sample_dir, DEATHS.table)).explain(
        "formatted"
    )
    plan_text = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*EqualTo\(age_group,All Ages\)", plan_text)
    assert "icd10_codes" not in plan_text and "SortAggregate" not in plan_text


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(jobs()["state_burden"](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["feed_key_drift", "run_status"])
def test_python_udf_is_used_only_for_fallback_pages(spark, sample_dir, name):
    plan_text = plan(jobs()[name](spark, sample_dir))
    udf_calls = re.findall(r"(?:Python|InArrow|InPandas) \W*(\w+\(\w+)", plan_text)
    assert set(udf_calls) == {"_split_bodies(_unusual"} and not re.search(
        "Cartesian|NestedLoop", plan_text
    )


def test_filtering_on_validation_results_parses_json_once(spark, sample_dir):
    plan_text = plan(
        LoadValidation(read_table(spark, sample_dir, "feed_pages"), DEATHS)
        .settle()
        .rejected()
    )
    assert plan_text.count("parseJson") == plan_text.count("try_cast(element") == 1
    assert plan_text.index("parseJson") < plan_text.index("LeftSemi")


def test_load_does_not_shuffle_sort_or_cache_records(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "feed_pages")
    for source_df in (pages_df, read_records(spark, sample_dir, DEATHS)):
        validation = LoadValidation(source_df, DEATHS).settle()
        plan_text = plan(validation.accepted())
        assert plan_text.count("FileScan") == 1
        assert not re.search(r"\bExchange|Sort|InMemoryTableScan|Python", plan_text)
        assert "FileScan" not in plan(validation.outcomes())


def test_ranking_does_not_use_join(spark, sample_dir):
    assert "Join" not in plan(jobs()["deaths_by_state"](spark, sample_dir))


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10**9)
    for row_count, expect_broadcast in [
        (10, True),
        (joins.BROADCAST_ROW_LIMIT + 1, False),
    ]:
        joined_df = df.join(joins.broadcast_if_small(df, row_count), "id")
        assert ("BroadcastHashJoin" in plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize("step", [components._large_star, components._small_star])
def test_skew_join_splits_hub_edges_across_tasks(spark, step):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    edge_cols = greatest("id", lit(20_000)).alias("high"), least(
        "id", lit(20_000)
    ).alias("low")
    with overriding(spark, skew_conf):
        edges_df = step(spark.range(40_000, numPartitions=16).select(*edge_cols))
        edges_df.collect()
    assert "skew=true" in plan(edges_df)
