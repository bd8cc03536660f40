"""Vaccination rollout speed per location: milestones and series completion lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import VACCINATION
from feedlens.functions.predicates import not_in
from feedlens.labels import NON_STATE_CODES
from feedlens.operators.ordering import with_rank
from feedlens.operators.series import with_target_reached_date
from feedlens.plans.vaccination.counters import READING_KEY, get_daily_readings
from feedlens.sources.tables import read_table


def vaccination_milestones(
    spark: SparkSession, data_dir: str, milestones: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Rank locations by the date they first reached each milestone percentage of their peak."""
    df = read_table(spark, data_dir, VACCINATION.table)
    state_rows = df.filter(not_in("location", NON_STATE_CODES))
    readings = get_daily_readings(state_rows, "series_complete")

    def build_milestone(percentage: int) -> Column:
        completed, peak = (
            col(name).cast("decimal(19,0)") for name in ("series_complete", "peak")
        )
        reached_on = F.min(when(completed * 100 >= peak * percentage, col("date")))
        return struct(
            lit(percentage).alias("milestone_pct"), reached_on.alias("reached_on")
        )

    milestone_dates = (
        readings.withColumn(
            "peak", F.max("series_complete").over(Window.partitionBy("location"))
        )
        .filter(col("peak") > 0)
        .groupBy("location", "peak")
        .agg(
            F.min("date").alias("began"),
            array(*map(build_milestone, milestones)).alias("all"),
        )
        .select("location", "peak", "began", inline("all"))
        .withColumn("days_taken", datediff("reached_on", "began"))
        .select("location", "milestone_pct", "peak", "reached_on", "days_taken")
    )
    epoch_day = unix_date("reached_on")
    return with_rank(
        truncate_lineage(milestone_dates),
        "speed_rank",
        epoch_day,
        ["milestone_pct"],
        descending=False,
    )


def completion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days until the completed-series count reached each reading's first-dose count."""
    dose1_col = "administered_dose1"
    completed_col = "series_complete"
    readings = get_daily_readings(
        read_table(spark, data_dir, VACCINATION.table), dose1_col, completed_col
    )
    return (
        with_target_reached_date(
            readings, "caught_up_on", completed_col, dose1_col, ["location"], "date"
        )
        .filter(col(dose1_col) > 0)
        .select(*READING_KEY, dose1_col, "caught_up_on")
        .withColumn("lag_days", datediff("caught_up_on", "date"))
    )
