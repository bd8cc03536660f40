"""Deduplicate an append-only table to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the latest row per key by ``order``, preserving null values.

    Nulls sort first, but the last ``order`` column must be non-null, and tied rows must be
    duplicates. This uses an aggregation instead of a window, so each task shuffles one row per key
    regardless of how often the key was reloaded.
    """
    if len(order) == 1:
        # Avoiding a struct lets Spark use hash aggregation instead of sort aggregation.
        latest_cols = (max_by(name, order[0]).alias(name) for name in columns)
    else:
        latest_row = F.max(
            struct(*order, *(name for name in columns if name not in order))
        )
        latest_cols = (latest_row[name].alias(name) for name in columns)
    return df.groupBy(*keys).agg(*latest_cols, *aggregates)
