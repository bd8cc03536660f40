"""Helpers for similarity joins: thresholds, frequent tokens and packed postings.

A *posting* records that a set contains a token. There is roughly one per word in the corpus, so
postings are packed before a shuffle: one row holds all of a batch's postings for one *bucket*. The
number of buckets scales with the corpus, so that a bucket always fits in a single task.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from feedlens.llm.arrays import to_binary


class Jaccard:
    """A Jaccard similarity threshold in integer arithmetic, for NumPy arrays and Spark columns."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold must be above 0 and at most 1")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes meet the threshold with ``overlap`` shared tokens."""
        return overlap * (self.part + self.whole) >= (size + other_size) * self.part

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-sizes * self.part // self.whole)

    def overlap_with_equal(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between two similar sets of equal size."""
        return -(-2 * sizes * self.part // (self.part + self.whole))

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares only ``overlaps`` tokens."""
        return overlaps * (self.part + self.whole) // self.part - sizes


def most_frequent_tokens(token_counts: DataFrame, max_tokens: int) -> pd.Series:
    """Return ``count`` by ``token`` for up to ``max_tokens`` most frequent tokens, rarest first.

    The cutoff is computed from a histogram of counts, which has under sqrt(2n) rows for n postings.
    """
    histogram = token_counts.groupBy("count").agg(count("*").alias("tokens"))
    running_total = F.sum("tokens").over(Window.orderBy(desc("count")))
    within_limit = histogram.withColumn("so_far", running_total).where(
        col("so_far") <= max_tokens
    )
    min_count = within_limit.agg(F.min("count")).first()[0]
    table = token_counts.where(col("count") >= lit(min_count)).toArrow()
    table = table.sort_by([("count", "ascending"), ("token", "ascending")])
    return pd.Series(table["count"].to_numpy(), table["token"].to_numpy())


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_out(rows: DataFrame, buckets: int) -> DataFrame:
    """Assign ``bucket`` values to partitions round-robin. Hashing so few keys would cause skew."""
    return rows.repartitionById(min(buckets, shuffle_partitions(rows)), "bucket")


class HashPartitioner:
    """Partitions postings into ``buckets`` by the high bits of their ``hashes``."""

    def __init__(self, hashes: np.ndarray, buckets: int):
        bucket_ids = ((hashes.view(np.uint64) >> 32) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        self.order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[self.order].astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        self.buckets = bucket_ids[starts]
        self.bounds = np.append(starts, len(bucket_ids))

    def rows(self, **fields: np.ndarray) -> pa.RecordBatch:
        """Return one row per ``bucket``, with each field's values packed into a binary column."""
        packed = {
            name: to_binary(field[self.order], self.bounds)
            for name, field in fields.items()
        }
        return pa.record_batch({"bucket": self.buckets, **packed})
