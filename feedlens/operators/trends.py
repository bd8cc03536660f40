"""Window helpers for time series.

Each series is aggregated to one row per period before a window is applied. Its length is therefore
bounded by the date range, not by the size of the source table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from feedlens.functions.predicates import all_not_null


def time_ordered_window(time: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over each series in ascending time order, with nulls last."""
    return Window.partitionBy(*by).orderBy(asc_nulls_last(time))


def trailing_window(n_rows: int, time: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window frame of up to ``n_rows`` rows, ending at the current row."""
    return time_ordered_window(time, by).rowsBetween(1 - n_rows, Window.currentRow)


def forward_fill_weeks(df: DataFrame, week: str, by: Sequence[str]) -> DataFrame:
    """Forward-fill missing weeks within each series, marking the added rows ``is_filled``."""
    next_week = lead(week).over(time_ordered_window(week, by))
    gap_days = coalesce(datediff(next_week, week) - 7, lit(0))
    return (
        df.withColumn("_days", gap_days)
        .withColumn("_days", explode(sequence(lit(0), "_days", lit(7))))
        .withColumns(
            {week: date_add(week, col("_days")), "is_filled": col("_days") > 0}
        )
        .drop("_days")
    )


def sum_counter_increases(
    df: DataFrame, name: str, counter: str, entity: str, time: str
) -> DataFrame:
    """Sum the increases of a cumulative counter per entity and time. Decreases count as 0.

    Readings with the same time are taken in ascending order. Their increases sum to their
    range, so only the minimum and maximum are shuffled.
    """
    ranges = (
        df.filter(all_not_null(counter))
        .groupBy(entity, time)
        .agg(F.min(counter).alias("_low"), F.max(counter).alias("_high"))
    )
    baseline = least(
        col("_low"), lag("_high").over(time_ordered_window(time, [entity]))
    )
    return ranges.select(entity, time, (col("_high") - baseline).alias(name))
