"""Handle missing dates, decreases and revisions in cumulative counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lag

from feedlens.feeds import VACCINATION
from feedlens.functions.calendar import week_end
from feedlens.functions.predicates import all_not_null
from feedlens.operators.latest import latest
from feedlens.operators.series import with_isotonic_regression, with_target_reached_date
from feedlens.operators.trends import (
    forward_fill_weeks,
    time_ordered_window,
    trailing_window,
)
from feedlens.sources.tables import read_table

READING_KEY = ("location", "date")
COUNTER_COLUMNS = ("administered_dose1", "series_complete", "additional_doses")


def get_daily_readings(df: DataFrame, *counters: str) -> DataFrame:
    """Return ``counters`` per location and date from the latest loaded row where none is null."""
    return latest(
        df.filter(all_not_null(*READING_KEY, *counters)), READING_KEY, ["id"], counters
    )


def vaccination_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's daily or weekly first-dose readings to calendar weeks.

    Weeks without a reading are forward-filled from the previous week and flagged ``is_filled``.
    """
    readings = (
        read_table(spark, data_dir, VACCINATION.table)
        .filter(all_not_null(*READING_KEY, "administered_dose1"))
        .withColumnRenamed("administered_dose1", "cumulative_doses")
        .withColumn("week_end", week_end("date"))
    )
    weekly = latest(
        readings, ["location", "week_end"], ["date", "id"], ["cumulative_doses"]
    )
    prev_week_total = lag("cumulative_doses").over(
        time_ordered_window("week_end", ["location"])
    )
    return (
        forward_fill_weeks(weekly, "week_end", ["location"])
        .withColumn("new_doses", col("cumulative_doses") - prev_week_total)
        .withColumn(
            "avg_4wk",
            avg("new_doses").over(trailing_window(4, "week_end", ["location"])),
        )
    )


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decrease in a cumulative counter, with its recovery date, if any."""
    series_keys = ["location", "counter_name"]
    unpivoted = (
        read_table(spark, data_dir, VACCINATION.table)
        .filter(all_not_null(*READING_KEY))
        .unpivot(
            ["id", *READING_KEY], list(COUNTER_COLUMNS), "counter_name", "counter_value"
        )
        .filter(all_not_null("counter_value"))
    )
    window = time_ordered_window("date", series_keys)
    lagged = (
        latest(unpivoted, [*series_keys, "date"], ["id"], ["counter_value"])
        .withColumn("prev_date", lag("date").over(window))
        .withColumn("prev_value", lag("counter_value").over(window))
        .filter(all_not_null("prev_value"))
    )
    return (
        with_target_reached_date(
            lagged, "recovered_on", "counter_value", "prev_value", series_keys, "date"
        )
        .filter(col("counter_value") < col("prev_value"))
        .withColumn("drop_size", col("prev_value") - col("counter_value"))
        .select(*lagged.columns, "drop_size", "recovered_on")
    )


def enforce_monotonic_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's first doses with an isotonic (non-decreasing) fit in ``repaired``."""
    readings = get_daily_readings(
        read_table(spark, data_dir, VACCINATION.table), "administered_dose1"
    )
    reported = readings.withColumnRenamed("administered_dose1", "reported")
    return with_isotonic_regression(
        reported, "repaired", "reported", ["location"], "date"
    )
