"""State-level reports that join mortality, prevalence and vaccination data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from feedlens.feeds import CHRONIC, DEATHS, VACCINATION
from feedlens.functions.arithmetic import double_mean, percent
from feedlens.functions.predicates import not_in
from feedlens.labels import AGE_ADJUSTED, NON_STATE_AREAS
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.mortality.cells import get_all_ages_counts
from feedlens.plans.places.identity import get_most_frequent_codes
from feedlens.plans.reports.vaccination import get_peak_counters
from feedlens.plans.vaccination.counters import get_daily_readings
from feedlens.sources.tables import read_table
from feedlens.storage.tables import publish_table


def state_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per state with total deaths, mean prevalence and vaccination completion.

    Rows are aggregated as in the standard reports. States missing from a feed are retained.
    """
    indicators = read_table(spark, data_dir, CHRONIC.table)
    is_state = not_in("state", NON_STATE_AREAS)
    deaths = (
        read_table(spark, data_dir, DEATHS.table)
        .filter(is_state)
        .groupBy("state")
        .agg(F.sum("covid_19_deaths").alias("total_deaths"))
    )
    age_adjusted_value = when(col("data_value_type") == AGE_ADJUSTED, col("data_value"))
    prevalence = (
        indicators.withColumnRenamed("location_desc", "state")
        .filter(is_state)
        .groupBy("state")
        .agg(double_mean(age_adjusted_value).alias("avg_prevalence"))
    )
    peaks = get_peak_counters(
        read_table(spark, data_dir, VACCINATION.table), excluded=()
    )
    completion_rate = percent(col("fully_vaccinated"), col("at_least_one_dose"))
    scorecard = (
        deaths.join(prevalence, "state", "full")
        .join(get_most_frequent_codes(indicators), "state", "left")
        .join(
            peaks.withColumn("completion_rate_pct", completion_rate), "location", "left"
        )
        .select(
            "state",
            "location",
            "total_deaths",
            "avg_prevalence",
            "fully_vaccinated",
            "completion_rate_pct",
        )
    )
    return publish_table(scorecard, "state_scorecard", output_dir)


def deaths_with_vaccination(
    spark: SparkSession, data_dir: str, max_age_days: int = 28
) -> DataFrame:
    """Join each state's weekly deaths to its latest fully vaccinated count within ``max_age_days``.

    Each reading is forward-filled daily until the next one, which turns the as-of join into an
    equi-join with at most one row per location and day.
    """
    weekly_deaths = (
        get_all_ages_counts(read_table(spark, data_dir, DEATHS.table))
        .groupBy("state", "end_week")
        .agg(F.sum("deaths").alias("deaths"))
    )
    next_date = lead("date").over(time_ordered_window("date", ["location"]))
    filled_readings = (
        get_daily_readings(
            read_table(spark, data_dir, VACCINATION.table), "series_complete"
        )
        .withColumn("days", least(datediff(next_date, "date") - 1, lit(max_age_days)))
        .withColumn("age", explode(sequence(lit(0), "days")))
        .select(
            "location",
            date_add("date", col("age")).alias("end_week"),
            col("date").alias("vaccination_date"),
            "series_complete",
        )
    )
    return (
        weekly_deaths.join(
            get_most_frequent_codes(read_table(spark, data_dir, CHRONIC.table)),
            "state",
            "left",
        )
        .join(filled_readings, ["location", "end_week"], "left")
        .select(
            "state",
            "end_week",
            "deaths",
            "location",
            "vaccination_date",
            "series_complete",
        )
    )
