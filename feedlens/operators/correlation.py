"""Pairwise Pearson correlation of sparse variables, from co-moment matrices of row blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sqrt, struct, try_divide, when

from feedlens.functions.arithmetic import clamp

_BLOCK_SUBJECTS = 1024
_MOMENTS_SCHEMA = """
    a string, b string, n bigint, products double,
    mean_a double, squares_a double, low_a double, high_a double,
    mean_b double, squares_b double, low_b double, high_b double
"""


def _block_moments(readings: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the central moments of each variable pair, over the block's subjects that have both."""
    names, values = (
        field.to_numpy(zero_copy_only=False) for field in readings.flatten().flatten()
    )
    variables, col_indices = np.unique(names, return_inverse=True)
    matrix = np.full((len(readings), len(variables)), np.nan)
    matrix[np.arange(len(readings)).repeat(readings.value_lengths()), col_indices] = (
        values
    )

    for index, variable in enumerate(variables):
        rows = matrix[~np.isnan(matrix[:, index])]
        b_indices = (
            index + 1 + np.flatnonzero(~np.isnan(rows[:, index + 1 :]).all(axis=0))
        )
        if not b_indices.size:
            continue
        has_both = ~np.isnan(rows[:, b_indices])
        sides = {
            "a": np.where(has_both, rows[:, [index]], np.nan),
            "b": rows[:, b_indices],
        }
        centred = {
            side: data - np.nanmean(data, axis=0) for side, data in sides.items()
        }
        moments = {
            "a": [variable] * len(b_indices),
            "b": variables[b_indices],
            "n": has_both.sum(axis=0),
            "products": np.nansum(centred["a"] * centred["b"], axis=0),
        }
        for side, data in sides.items():
            moments[f"mean_{side}"] = np.nanmean(data, axis=0)
            moments[f"squares_{side}"] = np.nansum(centred[side] ** 2, axis=0)
            moments[f"low_{side}"] = np.nanmin(data, axis=0)
            moments[f"high_{side}"] = np.nanmax(data, axis=0)
        yield pa.record_batch(moments)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_SUBJECTS):
            yield from _block_moments(batch["readings"].slice(start, _BLOCK_SUBJECTS))


def pairwise_correlation(
    df: DataFrame, subject: str, variable: str, value: str
) -> DataFrame:
    """Return the ``correlation`` and shared subject count ``n`` for all variables ``a`` < ``b``.

    ``df`` has one double per subject and variable. The correlation is null where either
    variable is constant. To avoid a row per subject and pair, each block of subjects is reduced
    to one row per pair, and these partial aggregates are merged.
    """
    subjects = df.groupBy(subject).agg(
        collect_list(struct(variable, value)).alias("readings")
    )
    moments = subjects.select("readings").mapInArrow(
        _partition_moments, _MOMENTS_SCHEMA
    )

    n = col("n")
    pair_window = Window.partitionBy("a", "b")
    sum_squares, has_variance = {}, {}
    for side in "ab":
        block_mean = col(f"mean_{side}")
        overall_mean = F.sum(n * block_mean).over(pair_window) / F.sum(n).over(
            pair_window
        )
        moments = moments.withColumn(f"shift_{side}", block_mean - overall_mean)
        sum_squares[side] = F.sum(
            col(f"squares_{side}") + n * col(f"shift_{side}") ** 2
        )
        has_variance[side] = F.min(f"low_{side}") < F.max(f"high_{side}")
    sum_products = F.sum(col("products") + n * col("shift_a") * col("shift_b"))
    correlation = try_divide(sum_products, sqrt(sum_squares["a"] * sum_squares["b"]))
    clamped = clamp(correlation, -1.0, 1.0)
    return moments.groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        when(has_variance["a"] & has_variance["b"], clamped).alias("correlation"),
    )
