"""K-means on sparse points, with results that are independent of input partitioning.

MLlib's initialisation depends on the partitioning and runs once per fit. Here multiple runs are
initialised by k-means++ over all points, with random draws derived from each point's hash, and
each pass over the data updates all runs together. Sums use fixed-point arithmetic so that they
do not depend on row order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    col,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

NUM_INITS = 32

# A run has converged when an iteration reduces its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3

# Coordinates are summed in multiples of 2^-30, so their magnitudes must sum to less than 2^33.
_FIXED_POINT_SCALE = 2.0**30


class _SparsePoints:
    """A batch of sparse points, each a list of (dimension, value) pairs."""

    def __init__(self, points: pa.ListArray):
        self.size = len(points)
        self.rows = np.repeat(np.arange(self.size), points.value_lengths().to_numpy())
        self.dimensions, self.values = (
            field.to_numpy() for field in points.flatten().flatten()
        )

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared distances, with one row per centroid and one column per point."""
        centroid_terms = (
            self.values * (self.values - 2 * c[self.dimensions]) for c in centroids
        )
        sums = np.stack(
            [np.bincount(self.rows, terms, self.size) for terms in centroid_terms]
        )
        return np.maximum(sums + (centroids**2).sum(axis=1, keepdims=True), 0)


def _sample_next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Append one centroid per run, sampled by squared distance to the run's nearest centroid.

    Each point's weight is divided by an exponential random draw, and the highest score is selected.
    """
    step = centroids.shape[1]

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, scores = _SparsePoints(batch["point"]), np.ones(
                (NUM_INITS, len(batch))
            )
            if step:
                scores = np.stack(
                    [block.squared_distances(run).min(axis=0) for run in centroids]
                )
            scores /= batch["waits"].flatten().to_numpy().reshape(-1, NUM_INITS).T
            best_points = batch["point"].take(scores.argmax(axis=1))
            arrays = [np.arange(NUM_INITS), scores.max(axis=1), best_points]
            yield pa.record_batch(arrays, ["start", "speed", "point"])

    def draw_exponential(run_id: Column) -> Column:
        return -log(
            (pmod(xxhash64("hash", run_id, lit(step)), lit(2**50)) + 0.5) / 2**50
        )

    draws = transform(sequence(lit(1), lit(NUM_INITS)), draw_exponential)
    schema = f"start bigint, speed double, point {points.schema['point'].dataType.simpleString()}"
    candidates = (
        points.withColumn("waits", draws)
        .mapInArrow(sample_candidates, schema)
        .groupBy("start")
    )
    new_centroids = np.zeros((NUM_INITS, 1, centroids.shape[2]))
    for run_id, point in candidates.agg(
        F.max(struct("speed", "point"))["point"]
    ).collect():
        for dimension, value in point:
            new_centroids[run_id, 0, dimension] = value
    return np.concatenate([centroids, new_centroids], axis=1)


def _cluster_counts_and_sums(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum the points assigned to each centroid of each run, in a single pass."""
    shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            block = _SparsePoints(batch["point"])
            scaled_values = np.rint(block.values * _FIXED_POINT_SCALE).astype(np.int64)
            for run_centroids, run_totals in zip(centroids, totals):
                labels = block.squared_distances(run_centroids).argmin(axis=0)
                run_totals[:, -1] += np.bincount(labels, minlength=len(run_centroids))
                flat_indices = labels[block.rows] * shape[2] + block.dimensions
                np.add.at(run_totals.ravel(), flat_indices, scaled_values)
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    totals_df = (
        points.mapInArrow(aggregate_partition, "slot bigint, total bigint")
        .groupBy("slot")
        .sum("total")
    )
    totals = np.zeros(shape, np.int64)
    totals.put(*(column.to_numpy() for column in totals_df.toArrow().columns))
    return totals[..., -1:], totals[..., :-1] / _FIXED_POINT_SCALE


def _fit_kmeans(
    points: DataFrame, k: int, n_dimensions: int, sum_of_squares: float
) -> np.ndarray:
    """Iterate until all runs converge and return the best centroids seen.

    Solutions are ranked by fewest empty clusters, then by lowest cost.
    """
    centroids = np.zeros((NUM_INITS, 0, n_dimensions))
    for _ in range(k):
        centroids = _sample_next_centroids(points, centroids)
    previous_costs = np.full(NUM_INITS, np.inf)
    solutions = []
    while len(centroids):
        sizes, sums = _cluster_counts_and_sums(points, centroids)
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        costs = sum_of_squares - (sums * means).sum(axis=(1, 2))
        solutions += zip((sizes == 0).sum(axis=(1, 2)), costs, centroids)
        solutions = [min(solutions, key=lambda solution: solution[:2])]
        improving = np.abs(costs) < previous_costs * (1 - _CONVERGENCE_TOLERANCE)
        centroids = means[improving]
        previous_costs = costs[improving]
    return solutions[0][2]


def with_cluster(df: DataFrame, name: str, point_col: str, k: int) -> DataFrame:
    """Add a cluster label from 0 to k - 1. ``df`` is read once per pass, so truncate its lineage.

    ``point_col`` is a sorted array of structs: a zero-based ``dimension`` and a non-zero ``value``.
    """
    squared_norm = aggregate(f"{point_col}.value", lit(0.0), lambda acc, x: acc + x * x)
    max_dimension, sum_of_squares = df.agg(
        F.max(array_max(f"{point_col}.dimension")),
        F.sum(squared_norm.cast("decimal(28,9)")),
    ).first()
    if max_dimension is None:
        return df.withColumn(name, lit(0))
    points = df.select(col(point_col).alias("point"), xxhash64("*").alias("hash"))
    centroids = _fit_kmeans(points, k, max_dimension + 1, float(sum_of_squares))

    @arrow_udf("int")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(
            _SparsePoints(batch).squared_distances(centroids).argmin(axis=0), pa.int32()
        )

    return df.withColumn(name, assign_cluster(point_col))
