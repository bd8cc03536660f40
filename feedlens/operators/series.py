"""Recurrences and searches over daily or weekly time series that window frames cannot express.

Spark shuffles each series to one task, where NumPy processes it. The input must have one row per
series and date, without nulls, so series length is bounded by the date range. There are many short
series, so they are sent to Python in shared batches instead of one group at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rebatch sorted rows so that no series is split. Yield each table with its series offsets."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        key_changed = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in by
        ]
        bounds = [0, *(1 + np.flatnonzero(np.any(key_changed, axis=0))).tolist()]
        pending = [table[bounds[-1] :]]
        if len(bounds) > 1:
            yield table[: bounds[-1]], bounds
    for table in pending:
        yield table, [0, len(table)]


def _run_kernel(
    kernel: Callable,
    table: pa.Table,
    bounds: list[int],
    date: str,
    inputs: Sequence[str],
) -> list:
    arrays = [
        table[date].cast(pa.int32()).to_numpy(),
        *(table[name].to_numpy() for name in inputs),
    ]
    return [
        kernel(*(array[start:end] for array in arrays))
        for start, end in pairwise(bounds)
    ]


def transform_series(
    df: DataFrame,
    by: Sequence[str],
    date: str,
    inputs: Sequence[str],
    kernel: Callable[..., np.ndarray],
    output_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each series and add the result as the column defined by ``output_ddl``.

    The kernel receives the days since the Unix epoch and the ``inputs`` as arrays, in date order.
    """
    (output_field,) = StructType.fromDDL(output_ddl).fields

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_series(batches, by):
            values = np.concatenate(_run_kernel(kernel, table, bounds, date, inputs))
            yield from table.append_column(
                output_field.name, pa.array(values)
            ).to_batches()

    schema = StructType([*df.schema.fields, output_field]).toNullable()
    return (
        df.repartition(*by)
        .sortWithinPartitions(*by, date)
        .mapInArrow(transform, schema)
    )


def summarise_series(
    df: DataFrame,
    by: Sequence[str],
    date: str,
    inputs: Sequence[str],
    kernel: Callable[..., tuple | None],
    output_ddl: str,
) -> DataFrame:
    """Reduce each series to a row of ``output_ddl`` columns, unless ``kernel`` returns None."""
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*df.select(*by).schema.fields, *output_schema.fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_series(batches, by):
            keys = table.select(by).take(bounds[:-1]).to_pylist()
            summaries = zip(keys, _run_kernel(kernel, table, bounds, date, inputs))
            rows = [
                key | dict(zip(output_schema.names, values))
                for key, values in summaries
                if values
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # The kernel dominates the cost, so Spark must not coalesce partitions that are small in bytes.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *by)
        .sortWithinPartitions(*by, date)
        .mapInArrow(summarise, schema)
    )


def with_exponential_smoothing(
    df: DataFrame, name: str, value: str, by: Sequence[str], date: str, alpha: float
) -> DataFrame:
    """Add the exponentially smoothed ``value``, where ``alpha`` is the weight of each new row."""

    def smooth(days: np.ndarray, values: np.ndarray) -> np.ndarray:
        levels = accumulate(
            values.tolist(), lambda level, x: level + alpha * (x - level)
        )
        return np.fromiter(levels, float, len(values))

    return transform_series(df, by, date, [value], smooth, f"{name} double")


def isotonic_regression(values: np.ndarray) -> np.ndarray:
    """Return the least-squares non-decreasing fit, using the pool adjacent violators algorithm."""
    totals, sizes = [], []
    for total in values.tolist():
        size = 1
        while totals and totals[-1] * size > total * sizes[-1]:
            total, size = total + totals.pop(), size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return np.repeat([total / size for total, size in zip(totals, sizes)], sizes)


def with_isotonic_regression(
    df: DataFrame, name: str, value: str, by: Sequence[str], date: str
) -> DataFrame:
    """Add the isotonic regression of ``value`` on the date."""
    return transform_series(
        df,
        by,
        date,
        [value],
        lambda days, values: isotonic_regression(values),
        f"{name} double",
    )


def first_index_at_least(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each i, return the first j >= i with ``values[j] >= targets[i]``, else ``len(values)``.

    The searches are vectorised over a sparse table. Each skips ranges of 2^k values whose maximum
    is below the target, longest first. This takes O(n log n), versus O(n^2) to compare all pairs.
    """
    count = len(values)
    sparse_table = [values]
    while (width := 1 << (len(sparse_table) - 1)) * 2 <= count:
        sparse_table.append(
            np.maximum(sparse_table[-1][:-width], sparse_table[-1][width:])
        )
    indices = np.arange(count)
    for level, maxima in reversed(list(enumerate(sparse_table))):
        below_target = (indices < len(maxima)) & (
            maxima.take(indices, mode="clip") < targets
        )
        indices += below_target * (1 << level)
    return indices


def with_target_reached_date(
    df: DataFrame, name: str, value: str, target: str, by: Sequence[str], date: str
) -> DataFrame:
    """Add the first date, on or after each row's date, when ``value`` reaches its ``target``."""

    def find_days_to_target(
        days: np.ndarray, values: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        indices = first_index_at_least(values, targets)
        return np.where(
            indices < len(days), days.take(indices, mode="clip") - days, np.int32(-1)
        )

    days_df = transform_series(
        df, by, date, [value, target], find_days_to_target, f"{name} int"
    )
    return days_df.withColumn(name, when(col(name) >= 0, date_add(date, col(name))))
