"""Mortality extracts for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lag, when, year

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import percent, sum_or_zero
from feedlens.functions.calendar import month_start
from feedlens.functions.predicates import not_in
from feedlens.labels import (
    NON_AGE_BANDS,
    NON_STATE_AREAS,
    SUPPRESSED_MAX,
    SUPPRESSED_MIN,
)
from feedlens.operators.ordering import with_rank
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.mortality.cells import (
    get_all_ages_counts,
    current_cells,
    is_suppressed,
)
from feedlens.sources.tables import read_table
from feedlens.storage.tables import publish_table


def deaths_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube of deaths by year, state, age group and condition, with all subtotals.

    A null dimension marks a subtotal over that dimension. Source roll-up rows are excluded.
    ``deaths_low`` and ``deaths_high`` are bounds that account for suppressed counts.
    """
    detail_df = read_table(spark, data_dir, DEATHS.table).filter(
        not_in("state", NON_STATE_AREAS) & not_in("age_group", NON_AGE_BANDS)
    )
    flagged_df = detail_df.withColumn("hidden", is_suppressed())
    cells = current_cells(flagged_df, ["covid_19_deaths", "hidden"])
    # Pre-aggregate by year, because the cube expands each input row into 16 grouping sets.
    yearly = cells.groupBy(
        year("end_week").alias("yr"), "state", "age_group", "condition"
    ).agg(
        count("*").alias("n_cells"),
        sum_or_zero("covid_19_deaths").alias("deaths"),
        count_if("hidden").alias("n_suppressed"),
    )
    cube = (
        yearly.cube("yr", "state", "age_group", "condition")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cells", "deaths", "n_suppressed"))
        )
        .withColumn("deaths_low", col("deaths") + SUPPRESSED_MIN * col("n_suppressed"))
        .withColumn("deaths_high", col("deaths") + SUPPRESSED_MAX * col("n_suppressed"))
    )
    return publish_table(cube, "deaths_cube", output_dir)


def state_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by monthly deaths, with their share of total and month-over-month rank change."""
    deaths_df = read_table(spark, data_dir, DEATHS.table).filter(
        not_in("state", NON_STATE_AREAS)
    )
    monthly = truncate_lineage(
        get_all_ages_counts(deaths_df)
        .groupBy("state", month_start("end_week").alias("month_start"))
        .agg(F.sum("deaths").alias("deaths"))
    )
    totals = monthly.groupBy("month_start").agg(F.sum("deaths").alias("month_total"))
    state_window = time_ordered_window("month_start", ["state"])
    is_consecutive = lag("month_start").over(state_window) == add_months(
        "month_start", -1
    )
    previous_rank = when(is_consecutive, lag("death_rank").over(state_window))
    return (
        with_rank(monthly, "death_rank", col("deaths"), by=["month_start"])
        .join(totals, "month_start")
        .select(
            "state",
            "month_start",
            "deaths",
            "death_rank",
            percent(col("deaths"), col("month_total")).alias("pct_of_month"),
            previous_rank.alias("prev_rank"),
            (previous_rank - col("death_rank")).alias("places_up"),
        )
    )
