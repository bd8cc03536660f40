"""Standard reports on the chronic-disease table. Null grouping keys form their own groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    expr,
    lag,
    lit,
    when,
)

from feedlens.feeds import CHRONIC
from feedlens.functions.arithmetic import exact_mean, percent, stable_round
from feedlens.functions.predicates import all_not_null
from feedlens.labels import AGE_ADJUSTED
from feedlens.operators.joins import join_lookup
from feedlens.operators.ranking import with_ntile_and_percent_rank, top_k_per_group
from feedlens.operators.trends import time_ordered_window
from feedlens.sources.tables import read_table


def _category_means(indicators: DataFrame, group_key: Column) -> DataFrame:
    non_null_rows = indicators.filter(all_not_null("data_value"))
    return non_null_rows.groupBy(group_key, "category").agg(
        exact_mean("data_value").alias("mean")
    )


def prevalence_percentiles(
    spark: SparkSession, data_dir: str, value_type: str = AGE_ADJUSTED
) -> DataFrame:
    """Return each state's quartile (1 is lowest) and percentile of mean prevalence per category."""
    indicators = read_table(spark, data_dir, CHRONIC.table)
    filtered_indicators = indicators.filter(col("data_value_type") == value_type)
    means = _category_means(filtered_indicators, col("location_desc").alias("state"))
    return (
        with_ntile_and_percent_rank(means, "mean", "state", ["category"])
        .select(
            "state",
            "category",
            stable_round(col("mean"), 2).alias("avg_prevalence"),
            col("tile").alias("quartile"),
            "percentile_rank",
        )
        .orderBy(
            asc_nulls_last("category"), desc("avg_prevalence"), asc_nulls_last("state")
        )
    )


def prevalence_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's yearly mean indicator value to its previous year with data."""
    indicators = read_table(spark, data_dir, CHRONIC.table)
    means = _category_means(indicators, col("year_start").alias("yr"))
    mean, prev_mean = col("mean"), col("previous")
    relative_change = percent(
        (mean - prev_mean).cast("double"), prev_mean.cast("double")
    )
    return (
        means.withColumn(
            "previous", lag(mean).over(time_ordered_window("yr", ["category"]))
        )
        .select(
            "yr",
            "category",
            stable_round(mean, 2).alias("avg_value"),
            stable_round(prev_mean, 2).alias("prev_year_value"),
            stable_round(mean - prev_mean, 2).alias("yoy_change"),
            stable_round(relative_change, 1, trusted_places=10).alias("yoy_pct_change"),
        )
        .orderBy(asc_nulls_last("category"), asc_nulls_last("yr"))
    )


def state_burden(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the states that rank in the top ten by mean value in the most disease categories.

    Each row includes the unweighted mean of the state's category means and a list of the
    categories in which it ranks in the top five.
    """
    indicators = read_table(spark, data_dir, CHRONIC.table)
    means = _category_means(indicators, col("location_desc").alias("state"))
    overall_means = means.groupBy("state").agg(
        stable_round(F.sum("mean") / count("*"), 2).alias("overall_avg")
    )
    label = concat("category", lit(" (#"), col("rank").cast("string"), lit(")"))
    rank_summary = (
        top_k_per_group(means, "rank", "mean", ["category"], 10)
        .withColumn("label", when(col("rank") <= 5, label))
        .groupBy("state")
        .agg(
            count("*").alias("times_in_top10"),
            expr(
                "listagg(label, ', ') WITHIN GROUP (ORDER BY rank, label) AS top5_categories"
            ),
        )
    )
    return (
        join_lookup(overall_means, rank_summary, ["state"])
        .fillna({"times_in_top10": 0})
        .select("state", "times_in_top10", "overall_avg", "top5_categories")
        .orderBy(desc("times_in_top10"), desc("overall_avg"), asc_nulls_last("state"))
        .limit(limit)
    )
