"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from feedlens.checkpoints import truncate_lineage

# About 100 MB in memory for rows of a few fixed-width columns.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a table of fixed-width rows if its upper bound ``max_rows`` is within the limit."""
    return broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, which has one row per key, using null-safe equality."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise a table of fixed-width rows, and broadcast it if it is small enough."""
    materialised_df = truncate_lineage(df)
    return broadcast_if_small(materialised_df, materialised_df.count())
