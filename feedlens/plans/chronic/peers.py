"""Cluster states by their chronic-disease profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import CHRONIC
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.operators.clustering import with_cluster
from feedlens.operators.ordering import with_running_aggregate
from feedlens.plans.chronic.prevalence import state_category_means
from feedlens.sources.tables import read_table
from feedlens.storage.tables import publish_table


def _round_statistic(statistic: Column) -> Column:
    """Round to 12 significant digits, since the last digits of a sum depend on row order."""
    return format_string("%.11e", statistic).cast("double")


def _compute_z_scores(means: DataFrame) -> DataFrame:
    """Return per-category z-scores as ``value``, with the category index as ``dimension``."""
    minimums = means.groupBy("category").agg(F.min("mean").alias("least"))
    numbered = with_running_aggregate(minimums, "number", lit(1), order=["category"])
    # Subtract the minimum so a constant category's values and standard deviation are exactly 0.
    shifted_mean = col("mean") - col("least")
    shifted = truncate_lineage(
        means.join(numbered, "category").withColumn("mean", shifted_mean)
    )
    category_stats = shifted.groupBy("number").agg(
        _round_statistic(avg("mean")).alias("centre"),
        _round_statistic(stddev_pop("mean")).alias("spread"),
    )
    return shifted.join(category_stats, "number").selectExpr(
        "state",
        "category",
        "number - 1 AS dimension",
        "coalesce(try_divide(mean - centre, spread), 0) AS value",
    )


def _summarise_clusters(members: DataFrame, k: int) -> DataFrame:
    """Return each cluster's size and centroid (mean z-score per category)."""
    sizes = members.groupBy("cluster_no").agg(count("*").alias("n_states"))
    totals = (sum_or_zero(when(col("cluster_no") == n, col("value"))) for n in range(k))
    mean = struct("category", col("total") / col("n_states"))
    return (
        members.select("cluster_no", inline("profile"))
        .groupBy("category")
        .agg(array(*totals).alias("totals"))
        .select("category", posexplode("totals").alias("cluster_no", "total"))
        .join(sizes, "cluster_no")
        .groupBy("cluster_no", "n_states")
        .agg(map_from_entries(sort_array(collect_list(mean))).alias("mean_profile"))
    )


def cluster_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    min_categories: int = 5,
) -> DataFrame:
    """Assign each state to one of ``k`` clusters and compute its distance from the centroid.

    Categories missing from a state's profile are treated as average (z-score 0). Cluster sizes
    and centroids are published as ``state_clusters``.
    """
    means = state_category_means(read_table(spark, data_dir, CHRONIC.table))
    counted = means.withColumn(
        "n_categories", count("*").over(Window.partitionBy("state"))
    )
    eligible = truncate_lineage(counted.filter(col("n_categories") >= min_categories))
    z_scores = truncate_lineage(_compute_z_scores(eligible))
    profiles = z_scores.groupBy("state").agg(
        sort_array(collect_list(struct("dimension", "value"))).alias("point"),
        sort_array(collect_list(struct("category", "value"))).alias("profile"),
    )
    members = truncate_lineage(
        with_cluster(truncate_lineage(profiles), "cluster_no", "point", k)
    )
    clusters = publish_table(
        _summarise_clusters(members, k), "state_clusters", output_dir
    )

    def squared_diff(category: Column, z_score: Column, mean: Column) -> Column:
        return F.pow(coalesce(z_score, lit(0.0)) - mean, 2)

    squared_diffs = map_zip_with(
        map_from_entries("profile"), "mean_profile", squared_diff
    )
    distance = sqrt(
        aggregate(map_values(squared_diffs), lit(0.0), lambda acc, x: acc + x)
    )
    n_categories = size("profile").cast("bigint").alias("n_categories")
    return members.join(clusters, "cluster_no").select(
        "state", n_categories, "cluster_no", distance.alias("distance")
    )
