"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

from feedlens.functions.predicates import all_not_null

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def hash_columns(*columns: str) -> Column:
    """Hash columns of any type for use as sketch input. Return null if any of them is null."""
    return when(all_not_null(*columns), xxhash64(*columns))


def distinct_sketch(hashes: Column | str) -> Column:
    """Aggregate the non-null hashes into a HyperLogLog sketch."""
    return hll_sketch_agg(hashes, _REGISTER_BITS)
