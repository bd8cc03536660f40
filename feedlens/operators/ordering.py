"""Running totals, ranks and row numbers over groups too large for one task.

A plain window sorts its whole partition in one task. Here the sort order is split into range
buckets (*bands*). Each band is aggregated, a window over those aggregates gives each band its
starting offset, and the bands are then processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    rank,
    signum,
    spark_partition_id,
)

from feedlens.checkpoints import truncate_lineage

_BUCKETS_PER_LOG_UNIT = 1024
_TEMP_COLUMNS = ("_band", "_value", "_total", "_is_row")


def log_bucket(value: Column) -> Column:
    """Map values to order-preserving buckets 0.1% wide. Fewer than 90,000 cover all bigints."""
    value = value.cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _with_openings(
    rows: DataFrame, by: Sequence[str], aggregate: Callable[[str], Column]
) -> DataFrame:
    """Add a synthetic opening row to each ``_band``, with ``_is_row`` set to false.

    Its ``_value`` aggregates all preceding bands, and its ``_total`` aggregates the whole group.
    """
    window = Window.partitionBy(*by).orderBy("_band")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening_rows = (
        rows.groupBy(*by, "_band")
        .agg(aggregate("_value").alias("_value"), lit(False).alias("_is_row"))
        .withColumns(
            {
                "_value": aggregate("_value").over(preceding),
                "_total": aggregate("_value").over(unbounded),
            }
        )
    )
    return rows.withColumn("_is_row", lit(True)).unionByName(
        opening_rows, allowMissingColumns=True
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[Column | str],
    band: Column | None = None,
    by: Sequence[str] = (),
    aggregate: Callable[[str], Column] = F.sum,
    inclusive: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Add the running sum (or ``F.max``, ``F.min``) of ``value`` within each group.

    ``inclusive`` includes the current row. ``total`` names a column for the whole-group aggregate.

    ``band`` must be non-decreasing in ``order``. The rows per band and the bands per group should
    each fit in one task. By default the bands are Spark's range partitions, which are balanced
    regardless of the values. Their boundaries are sampled, so a checkpoint keeps them stable.
    """
    if band is None:
        banded_df = df.repartitionByRange(*by, *order).withColumn(
            "_band", spark_partition_id()
        )
        df = truncate_lineage(banded_df)
        band = col("_band")
    rows = _with_openings(
        df.withColumns({"_band": band, "_value": value}), by, aggregate
    )
    running_window = (
        Window.partitionBy(*by, "_band")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    new_cols = {name: aggregate("_value").over(running_window)}
    if total:
        new_cols[total] = first("_total").over(running_window)
    return rows.withColumns(new_cols).filter("_is_row").drop(*_TEMP_COLUMNS)


def with_rank(
    df: DataFrame,
    name: str,
    score: Column,
    by: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Add each row's SQL RANK within its group by ``score``, which must be a non-null number.

    ``df`` is read twice, so the score must be exact: a sum of doubles can differ between scans.
    """
    band = -log_bucket(score) if descending else log_bucket(score)
    rows = _with_openings(df.withColumns({"_band": band, "_value": lit(1)}), by, F.sum)
    sort_order = score.desc() if descending else score.asc()
    band_window = Window.partitionBy(*by, "_band").orderBy("_is_row", sort_order)
    rank_offset = coalesce(first("_value").over(band_window), lit(0))
    ranked_df = rows.withColumn(name, rank_offset + rank().over(band_window) - 1)
    return ranked_df.filter("_is_row").drop(*_TEMP_COLUMNS)


def with_increasing_ids(
    df: DataFrame, order: Sequence[str], last_id: Column
) -> DataFrame:
    """Add a unique positive ``id`` above ``last_id`` that increases in ``order``, with gaps.

    Each range partition numbers its own rows. Ties are broken by source partition ID, so that
    heavily duplicated rows are also spread across tasks.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    first_id = greatest(last_id.cast("bigint"), lit(0)) + 1
    return sorted_df.withColumn("id", first_id + monotonically_increasing_id()).drop(
        "_origin"
    )
