"""Weekly death trends by state: moving averages, spike alerts and exponential smoothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, stddev_samp, try_divide, when

from feedlens.feeds import DEATHS
from feedlens.functions.calendar import week_end
from feedlens.operators.series import with_exponential_smoothing
from feedlens.operators.trends import (
    forward_fill_weeks,
    time_ordered_window,
    trailing_window,
)
from feedlens.plans.mortality.cells import get_all_ages_counts
from feedlens.sources.tables import read_table

SERIES_KEY = ("state", "condition")


def state_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each state's weekly death series from its first to last week, with nulls for gaps.

    The moving average and week-over-week change use calendar weeks, so missing weeks are never
    silently skipped.
    """
    weekly = (
        get_all_ages_counts(read_table(spark, data_dir, DEATHS.table))
        .groupBy("state", week_end("end_week").alias("week_end"))
        .agg(F.sum("deaths").alias("deaths"))
    )
    deaths = col("deaths")
    four_week_window = trailing_window(4, "week_end", ["state"])
    previous_deaths = lag(deaths).over(time_ordered_window("week_end", ["state"]))
    return (
        forward_fill_weeks(weekly, "week_end", ["state"])
        .select("state", "week_end", when(~col("is_filled"), deaths).alias("deaths"))
        .select(
            "*",
            avg(deaths).over(four_week_window).alias("avg_4wk"),
            count(deaths).over(four_week_window).cast("int").alias("weeks_in_avg"),
            (deaths - previous_deaths).alias("week_change"),
        )
    )


def death_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 8,
    min_baseline_weeks: int = 4,
    threshold: float = 3.000001,
) -> DataFrame:
    """Detect death spikes per state and condition by z-score against the preceding reported weeks.

    ``threshold`` is in sample standard deviations. The default is slightly above 3 so that
    floating-point error cannot trigger an alert for a z-score of exactly 3.
    """
    baseline_window = time_ordered_window("end_week", SERIES_KEY).rowsBetween(
        -baseline_weeks, -1
    )
    z_score = try_divide(col("deaths") - col("baseline_mean"), "baseline_sd")
    return (
        get_all_ages_counts(read_table(spark, data_dir, DEATHS.table))
        .select(
            *SERIES_KEY,
            "end_week",
            "deaths",
            count("deaths").over(baseline_window).alias("n_baseline"),
            avg("deaths").over(baseline_window).alias("baseline_mean"),
            stddev_samp("deaths").over(baseline_window).alias("baseline_sd"),
        )
        .withColumn("z_score", z_score)
        .filter(
            (col("n_baseline") >= min_baseline_weeks) & (col("z_score") > threshold)
        )
    )


def smoothed_death_trend(
    spark: SparkSession, data_dir: str, weight: float = 0.4
) -> DataFrame:
    """Apply exponential smoothing to the full history of weekly deaths per state and condition.

    Missing weeks and negative corrections are skipped.
    """
    counts = get_all_ages_counts(read_table(spark, data_dir, DEATHS.table)).filter(
        col("deaths") >= 0
    )
    series = counts.select(*SERIES_KEY, "end_week", "deaths")
    return with_exponential_smoothing(
        series, "smoothed", "deaths", SERIES_KEY, "end_week", weight
    )
