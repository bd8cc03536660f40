"""Row filters that support predicate pushdown to the Parquet scan."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def not_in(column: str, labels: Sequence[str]) -> Column:
    """Return true where the column is non-null and not in ``labels``."""
    return all_not_null(column) & ~col(column).isin(list(labels))
