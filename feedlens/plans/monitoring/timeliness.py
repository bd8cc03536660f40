"""Data freshness and reporting delay metrics by place."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, when

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import DEATHS, VACCINATION, Feed
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.functions.predicates import all_not_null
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.mortality.cells import CELL_KEY
from feedlens.sources.tables import read_table


def place_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's lag behind its feed's latest period, and its longest reporting gap."""

    def compute_freshness(feed: Feed, place_col: str, period_col: str) -> DataFrame:
        gap_days = datediff(
            period_col,
            lag(period_col).over(time_ordered_window(period_col, [place_col])),
        )
        return (
            read_table(spark, data_dir, feed.table)
            .filter(all_not_null(place_col, period_col))
            .groupBy(place_col, period_col)
            .agg(F.max("ingested_at").alias("ingested_at"))
            .withColumn("gap", gap_days)
            .groupBy(lit(feed.name).alias("table_name"), col(place_col).alias("place"))
            .agg(
                count("*").alias("n_periods"),
                F.max(period_col).alias("last_period"),
                F.max("gap").alias("longest_gap_days"),
                F.max("ingested_at").alias("last_ingested"),
            )
        )

    deaths_freshness = compute_freshness(DEATHS, "state", "end_week")
    freshness = truncate_lineage(
        deaths_freshness.unionByName(compute_freshness(VACCINATION, "location", "date"))
    )
    latest_periods = freshness.groupBy("table_name").agg(
        F.max("last_period").alias("newest")
    )
    return freshness.join(latest_periods, "table_name").select(
        "table_name",
        "place",
        "n_periods",
        "last_period",
        datediff("newest", "last_period").alias("days_behind"),
        "longest_gap_days",
        "last_ingested",
    )


def reporting_delay(
    spark: SparkSession, data_dir: str, late_after_days: int = 28
) -> DataFrame:
    """Summarize, per state, the delay in days from a week's end to each cell's first ingestion.

    Percentiles are exact. They are computed from a histogram of the delays, which avoids sorting
    all of a state's cells in a single task.
    """
    delay, n_cells = col("delay"), col("n_cells")
    cumulative_window = Window.partitionBy("state").orderBy(delay)
    state_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(pct: int) -> Column:
        return F.min(when(100 * col("n_within") >= pct * col("n_all"), delay))

    return (
        read_table(spark, data_dir, DEATHS.table)
        .filter(all_not_null(*CELL_KEY, "ingested_at"))
        .groupBy(*CELL_KEY)
        .agg(datediff(F.min("ingested_at").cast("date"), "end_week").alias("delay"))
        .groupBy("state", "delay")
        .agg(count("*").alias("n_cells"))
        .withColumn("n_within", F.sum(n_cells).over(cumulative_window))
        .withColumn("n_all", F.sum(n_cells).over(state_window))
        .groupBy("state")
        .agg(
            F.sum(n_cells).alias("n_cells"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(delay).alias("max_days"),
            sum_or_zero(when(delay > late_after_days, n_cells)).alias("n_late"),
        )
    )
