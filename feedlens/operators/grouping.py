"""Aggregate tables with high-cardinality keys in bounded memory.

Spark runs a map-side partial aggregation before the shuffle. This helps with heavily duplicated
keys, but saves little when most keys are rare, and each task holds all the keys of its input files.
Highly compressed files can contain tens of millions.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

ROWS_PER_TASK = 500_000

# With more partitions Spark sorts shuffle rows in memory, so only session config may exceed this.
_MAX_TASKS = 200

# A key is hot if a sample shows that it has at least about a quarter of one task's rows.
_SAMPLE_ROWS_PER_TASK = 200
_HOT_KEY_SAMPLE_THRESHOLD = 50

# A value is frequent if it exceeds this fraction of its column in a sample of about this many rows.
_FREQUENT_VALUE_FRACTION = 1 / 256
_TEXT_SAMPLE_ROWS = 20_000


def _task_count(df: DataFrame, n_rows: int) -> int:
    spark = df.sparkSession
    max_tasks = max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        spark.sparkContext.defaultParallelism,
        min(ceil(n_rows / ROWS_PER_TASK), max_tasks),
    )


def _hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys. There are at most about four per task."""
    sample = df.select(*keys).sample(
        min(1.0, _SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK), seed=0
    )
    counts = sample.groupBy(xxhash64(*keys)).count()
    return [
        key
        for key, _ in counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).collect()
    ]


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce_fn(df)``, an aggregation that groups by at least ``keys``.

    Rows with rare keys are first shuffled into partitions of about ``ROWS_PER_TASK`` rows. Only
    hot keys are aggregated map-side. The sample used to detect them affects where a key is
    reduced, but never the result. ``df`` is read several times.
    """
    n_rows = df.count()
    if n_rows <= ROWS_PER_TASK:
        return reduce_fn(df)
    n_partitions = _task_count(df, n_rows)
    hot_hashes = _hot_key_hashes(df, keys)
    if not hot_hashes:
        return reduce_fn(df.repartition(n_partitions, *keys))
    is_hot_key = xxhash64(*keys).isin(hot_hashes)
    rare_df = df.filter(~is_hot_key).repartition(n_partitions, *keys)
    return reduce_fn(rare_df).unionByName(reduce_fn(df.filter(is_hot_key)))


def compact_composite_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Encode string ``columns`` as one key that matches exactly when all of them do (null-safe).

    Frequent values are dictionary-encoded per column, and all others are length-prefixed. The
    sample used to find frequent values therefore affects only how compact the key is.
    """
    if not columns:
        return lit("")
    n_rows = df.count()
    fraction = _TEXT_SAMPLE_ROWS / max(n_rows, _TEXT_SAMPLE_ROWS)
    values = (
        df.select(*columns).sample(fraction, seed=0).select(posexplode(array(*columns)))
    )
    counts = values.dropna().groupBy("pos", "col").count()
    frequent = counts.filter(
        col("count") > _FREQUENT_VALUE_FRACTION * fraction * n_rows
    ).collect()
    frequent.sort(key=lambda row: -row["count"])

    def encode(position: int, name: str) -> Column:
        encoded = concat(octet_length(name).cast("string"), lit(":"), name)
        if dictionary := [row.col for row in frequent if row.pos == position]:
            codes = lit([str(code) for code in range(len(dictionary))])
            encoded = coalesce(
                get(codes, array_position(lit(dictionary), col(name)) - 1), encoded
            )
        return coalesce(encoded, lit(""))

    return concat_ws(
        ",", *(encode(position, name) for position, name in enumerate(columns))
    )
