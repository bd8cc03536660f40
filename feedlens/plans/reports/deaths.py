"""Standard reports on the mortality table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import rounded_window_mean
from feedlens.functions.predicates import not_in, all_not_null
from feedlens.labels import NON_AGE_BANDS, NON_STATE_AREAS
from feedlens.operators.ordering import log_bucket, with_rank, with_running_aggregate
from feedlens.operators.ranking import top_k_per_group, with_percent_of_total
from feedlens.operators.trends import time_ordered_window, trailing_window
from feedlens.sources.tables import read_table


def _totals(deaths: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    non_null_rows = deaths.filter(all_not_null("covid_19_deaths", *keys))
    return non_null_rows.groupBy(*keys).agg(F.sum("covid_19_deaths").alias(output_col))


def _weekly_trend(deaths: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    prev_week_deaths = lag("weekly_deaths").over(time_ordered_window("end_week", keys))
    return (
        _totals(deaths, [*keys, "end_week"], "weekly_deaths")
        .select(
            "*",
            rounded_window_mean(
                "weekly_deaths", trailing_window(4, "end_week", keys)
            ).alias("moving_avg_4wk"),
            prev_week_deaths.alias("prev_week"),
            (col("weekly_deaths") - prev_week_deaths).alias("week_over_week_change"),
        )
        .orderBy(*keys, "end_week")
    )


def deaths_by_state(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = NON_STATE_AREAS
) -> DataFrame:
    """Rank states by total deaths, with each state's percentage of the overall total."""
    deaths = read_table(spark, data_dir, DEATHS.table).filter(not_in("state", excluded))
    totals = with_percent_of_total(
        _totals(deaths, ["state"], "total_deaths"), "pct_of_total", "total_deaths"
    )
    return (
        with_rank(totals, "death_rank", col("total_deaths"))
        .select("state", "total_deaths", "death_rank", "pct_of_total")
        .orderBy(desc("total_deaths"), "state")
    )


def deaths_by_age(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = NON_AGE_BANDS
) -> DataFrame:
    """Return deaths per age group in descending order, with running total and percentage share."""
    deaths = read_table(spark, data_dir, DEATHS.table).filter(
        not_in("age_group", excluded)
    )
    totals = with_percent_of_total(
        _totals(deaths, ["age_group"], "deaths"), "pct_share", "deaths"
    )
    order = [desc("deaths"), "age_group"]
    bucket = -log_bucket(col("deaths"))
    return (
        with_running_aggregate(
            totals, "running_total", col("deaths"), order=order, band=bucket
        )
        .select("age_group", "deaths", "running_total", "pct_share")
        .orderBy(*order)
    )


def weekly_death_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per reported week, with a 4-period moving average and week-over-week change."""
    return _weekly_trend(read_table(spark, data_dir, DEATHS.table))


def weekly_trend_by_age(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = NON_AGE_BANDS
) -> DataFrame:
    """Return the weekly death trend for each age group."""
    deaths = read_table(spark, data_dir, DEATHS.table).filter(
        not_in("age_group", excluded)
    )
    return _weekly_trend(deaths, ["age_group"])


def next_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per reported week, with the next reported week's total and the change to it."""
    weekly = _totals(
        read_table(spark, data_dir, DEATHS.table), ["end_week"], "weekly_deaths"
    )
    return (
        weekly.withColumn(
            "next_week", lead("weekly_deaths").over(time_ordered_window("end_week"))
        )
        .withColumn("next_week_change", col("next_week") - col("weekly_deaths"))
        .orderBy("end_week")
    )


def top_conditions_by_age(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    excluded: Sequence[str] = NON_AGE_BANDS,
) -> DataFrame:
    """Return the top ``k`` conditions by deaths per age group. Ties can yield more than ``k``."""
    deaths = read_table(spark, data_dir, DEATHS.table).filter(
        not_in("age_group", excluded)
    )
    totals = _totals(deaths, ["age_group", "condition"], "deaths")
    top_conditions = top_k_per_group(totals, "rnk", "deaths", ["age_group"], k)
    return top_conditions.orderBy("age_group", "rnk", "condition")
