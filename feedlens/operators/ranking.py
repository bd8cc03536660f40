"""Percent of total, top-k and percentile ranks over pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    lit,
    try_divide,
    when,
)

from feedlens.functions.arithmetic import rounded_percent
from feedlens.operators.joins import join_lookup
from feedlens.operators.ordering import with_running_aggregate


def with_percent_of_total(
    df: DataFrame, name: str, measure: str, decimals: int = 2
) -> DataFrame:
    """Add each row's percentage of the grand total of an integer ``measure``."""
    grand_total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(name, rounded_percent(col(measure), grand_total, decimals))


def top_k_per_group(
    df: DataFrame, name: str, measure: str, by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, including ties, with their rank.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
    top_k_df = df.withColumn(name, rank).filter(col(name) <= k)
    return top_k_df.withColumn(name, col(name).cast("bigint"))


def with_ntile_and_percent_rank(
    df: DataFrame, measure: str, tiebreaker: str, by: Sequence[str], n_tiles: int = 4
) -> DataFrame:
    """Add ``tile`` and ``percentile_rank`` (0 to 100, one decimal place) by ascending ``measure``.

    Equivalent to SQL's NTILE and PERCENT_RANK, but no task has to hold a whole group. Tied rows
    share a percentile and are assigned to tiles in ``tiebreaker`` order.
    """
    order = [measure, asc_nulls_last(tiebreaker)]
    ranked_df = with_running_aggregate(
        df, "_place", lit(1), order=order, by=by, total="_size"
    )
    lower_counts = ranked_df.groupBy(*by, measure).agg(
        (F.min("_place") - 1).alias("_lower")
    )
    ranked_df = join_lookup(ranked_df, lower_counts, [*by, measure])

    # The first `remainder` tiles each get one extra row.
    row_index = col("_place") - 1
    group_size = col("_size")
    tile_size = floor(group_size / n_tiles)
    remainder = group_size % n_tiles
    tile = when(
        row_index < remainder * (tile_size + 1), floor(row_index / (tile_size + 1))
    ).otherwise(floor(try_divide(row_index - remainder, tile_size)))
    percentile = coalesce(rounded_percent(col("_lower"), group_size - 1, 1), lit(0.0))
    return ranked_df.select(
        *df.columns, (tile + 1).alias("tile"), percentile.alias("percentile_rank")
    )
