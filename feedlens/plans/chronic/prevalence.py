"""Compare age-adjusted prevalence between states, years and categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    regr_slope,
    sha2,
    try_divide,
    unhex,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import CHRONIC
from feedlens.functions.arithmetic import double_mean, exact_mean, zero_if_negligible
from feedlens.functions.predicates import all_not_null
from feedlens.labels import AGE_ADJUSTED, NATION
from feedlens.operators.correlation import pairwise_correlation
from feedlens.operators.joins import broadcast_if_small
from feedlens.sources.tables import read_table


def prevalence_values(indicators: DataFrame, *required_cols: str) -> DataFrame:
    """Return age-adjusted rows where the value and all ``required_cols`` are non-null.

    The ``location_desc`` column is renamed to ``state``.
    """
    return indicators.withColumnRenamed("location_desc", "state").filter(
        (col("data_value_type") == AGE_ADJUSTED)
        & all_not_null("data_value", *required_cols)
    )


def state_category_means(indicators: DataFrame) -> DataFrame:
    """Return ``mean`` prevalence per state and category. Equal means yield identical doubles."""
    values = prevalence_values(indicators, "category").filter(col("state") != NATION)
    mean = exact_mean("data_value").cast("double")
    return values.groupBy("state", "category").agg(mean.alias("mean"))


def prevalence_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's overall prevalence with the national value by question and year."""
    means = (
        prevalence_values(
            read_table(spark, data_dir, CHRONIC.table), "question", "year_start"
        )
        .filter(col("stratification1") == "Overall")
        .groupBy("state", "question", col("year_start").alias("yr"))
        .agg(double_mean("data_value").alias("state_value"))
    )
    is_national = col("state") == NATION
    national = means.filter(is_national).withColumnRenamed(
        "state_value", "national_value"
    )
    return (
        means.filter(~is_national)
        .join(national.drop("state"), ["question", "yr"], "left")
        .select("state", "question", "yr", "state_value", "national_value")
        .withColumn("ratio", try_divide("state_value", "national_value"))
    )


def category_correlation(
    spark: SparkSession, data_dir: str, min_states: int = 3
) -> DataFrame:
    """Correlate prevalence for each pair of categories across the states that report both."""
    means = state_category_means(read_table(spark, data_dir, CHRONIC.table))
    return (
        pairwise_correlation(means, "state", "category", "mean")
        .toDF("category_a", "category_b", "n_states", "correlation")
        .filter(col("n_states") >= min_states)
    )


def prevalence_trend_fit(
    spark: SparkSession, data_dir: str, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend to yearly means per state and category; forecast the next year."""
    indicators = read_table(spark, data_dir, CHRONIC.table)
    year, mean = col("year_start"), col("mean")
    slope = regr_slope(mean, year)
    forecast = avg(mean) + slope * (F.max(year) - avg(year) + 1)
    return (
        prevalence_values(indicators, "state", "category", "year_start")
        .groupBy("state", "category", "year_start")
        .agg(exact_mean("data_value").cast("double").alias("mean"))
        .groupBy("state", "category")
        .agg(
            count("*").alias("n_years"),
            F.max(year).alias("last_year"),
            zero_if_negligible(slope).alias("slope"),
            zero_if_negligible(forecast).alias("next_year_value"),
        )
        .filter(col("n_years") >= min_years)
    )


def adjusted_state_burden(
    spark: SparkSession, data_dir: str, passes: int = 10
) -> DataFrame:
    """Estimate each state's excess prevalence, adjusted for the items it reports.

    An item is a (question, year) pair. Each state-item mean is modelled as an item level plus a
    state effect (``burden``), fitted by alternating least squares. Unlike ``plain_mean``, the
    burden does not favour a state for reporting only rare conditions.
    """
    indicators = read_table(spark, data_dir, CHRONIC.table)
    # Questions can be thousands of characters long, so the iterations use a hash key instead.
    item = unhex(sha2(concat_ws(":", "year_start", "question"), 224)).alias("item")
    state_item_means = (
        prevalence_values(indicators, "question", "year_start")
        .filter(col("state") != NATION)
        .groupBy("state", item)
        .agg(double_mean("data_value").alias("value"))
        .repartition("state")
        .sortWithinPartitions("state")
        .persist()
    )
    try:
        value = col("value")
        state_window = Window.partitionBy("state")
        state_effect = avg(value - col("level"))
        item_levels = state_item_means.groupBy("item").agg(avg(value).alias("level"))
        n_items = item_levels.count()
        # If the item levels are small enough to broadcast, the cached means are never reshuffled.
        for _ in range(passes - 1):
            item_levels = (
                state_item_means.join(broadcast_if_small(item_levels, n_items), "item")
                .withColumn("effect", state_effect.over(state_window))
                .groupBy("item")
                .agg(avg(value - col("effect")).alias("level"))
            )
        return truncate_lineage(
            state_item_means.join(broadcast_if_small(item_levels, n_items), "item")
            .groupBy("state")
            .agg(
                count("*").alias("n_items"),
                avg(value).alias("plain_mean"),
                zero_if_negligible(state_effect).alias("burden"),
            )
        )
    finally:
        state_item_means.unpersist()
