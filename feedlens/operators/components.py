"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and a node's neighbours are only ever aggregated, never collected
into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from feedlens.checkpoints import truncate_lineage


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    directions = (("high", "low"), ("low", "high"))
    edges = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in directions
    )
    return links.select(inline(array(*edges)))


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    """Return each node, as ``join_key``, with the minimum of its smaller neighbours, as ``least``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Deriving
    the join key from an aggregate instead of the grouping column forces a shuffle on this side too.
    """
    min_df = links.groupBy("high").agg(
        F.min("high").alias("node"), F.min("low").alias("least")
    )
    return min_df.select(col("node").alias(join_key), "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_df = _min_neighbours(links, "low")
    return links.join(min_df, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_df = _min_neighbours(links, "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return links.join(min_df, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    nodes = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its minimum node, which gets no row of its own.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    links = truncate_lineage(links.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(links):
        links = truncate_lineage(_small_star(_large_star(links)).distinct())
    return links.toDF("node", "component")
