"""Standard reports on the vaccination table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import VACCINATION
from feedlens.functions.arithmetic import rounded_percent
from feedlens.functions.predicates import not_in, all_not_null
from feedlens.labels import NON_STATE_CODES
from feedlens.operators.ordering import with_rank
from feedlens.operators.trends import sum_counter_increases, trailing_window
from feedlens.sources.tables import read_table


def get_peak_counters(
    counters: DataFrame, excluded: Sequence[str] = NON_STATE_CODES
) -> DataFrame:
    """Return each counter's maximum per location, over rows with a non-null ``series_complete``."""
    return (
        counters.filter(all_not_null("series_complete") & not_in("location", excluded))
        .groupBy("location")
        .agg(
            F.max("series_complete").alias("fully_vaccinated"),
            F.max("administered_dose1").alias("at_least_one_dose"),
            F.max("additional_doses").alias("booster_doses"),
        )
    )


def leaderboard(peaks: DataFrame) -> DataFrame:
    """Add completion rate and rank by completed series to :func:`get_peak_counters` output."""
    completion_rate = rounded_percent(
        col("fully_vaccinated"), col("at_least_one_dose"), 1
    )
    peaks_with_rate = peaks.withColumn("completion_rate_pct", completion_rate)
    return with_rank(peaks_with_rate, "vaccination_rank", col("fully_vaccinated"))


def vaccination_progress(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = NON_STATE_CODES
) -> DataFrame:
    """Rank locations by fully vaccinated count, with completion as a percentage of first doses."""
    peaks = get_peak_counters(read_table(spark, data_dir, VACCINATION.table), excluded)
    return leaderboard(truncate_lineage(peaks)).orderBy(
        desc("fully_vaccinated"), "location"
    )


def vaccination_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new first doses per date across all locations, with a 4-period moving average.

    Only positive deltas are summed, so a rebound after a downward revision counts in full.
    """
    counters = read_table(spark, data_dir, VACCINATION.table)
    return (
        sum_counter_increases(
            counters, "new_doses", "administered_dose1", "location", "date"
        )
        .filter(col("new_doses") > 0)
        .groupBy("date")
        .agg(F.sum("new_doses").alias("national_weekly_doses"))
        .withColumn(
            "rolling_4wk_avg",
            avg("national_weekly_doses").over(trailing_window(4, "date")),
        )
        .orderBy(asc_nulls_last("date"))
    )
