"""Column expressions for character offsets within a text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_repeat,
    flatten,
    lit,
    transform,
    when,
)


def piece_end_offsets(lengths: Column) -> Column:
    """Return the end offset of each piece of a text, given an array of positive piece lengths.

    Spark has no cumulative sum over an array, and appending to one in a fold takes quadratic time.
    Instead, this flags the last character of each piece and collects the flagged positions.
    """
    false_flag = lit(False)
    end_flags = transform(
        lengths, lambda n: array_append(array_repeat(false_flag, n - 1), True)
    )
    return array_compact(
        transform(flatten(end_flags), lambda is_end, i: when(is_end, i + 1))
    )
