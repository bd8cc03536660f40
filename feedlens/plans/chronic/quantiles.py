"""Compute approximate quantiles of indicator values using one sketch per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    percentile_approx,
    posexplode,
    when,
)

from feedlens.feeds import CHRONIC, DECIMAL
from feedlens.functions.predicates import all_not_null
from feedlens.operators.joins import join_lookup
from feedlens.sources.tables import read_table

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_GROUP_KEYS = ("category", "data_value_type")
# Below this magnitude, a scale-8 decimal has at most 15 digits and round-trips through a double.
_EXACT_DOUBLE_LIMIT = 10**7


def approx_prevalence_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Return approximate quartiles and the 95th percentile per category and value type.

    Each quantile is one of the group's values, within ``rank_error`` of its true rank. The count,
    minimum and maximum are exact.
    """
    value = col("data_value")
    values = read_table(spark, data_dir, CHRONIC.table).filter(
        all_not_null("data_value")
    )
    sketch = percentile_approx(
        value.cast("double"), [*QUANTILES.values()], round(1 / rank_error)
    )
    group_stats = values.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        posexplode(sketch).alias("position", "as_double"),
    )
    # The sketch stores doubles, so look up the exact decimals for the rare values that may lose
    # precision. Parquet statistics prune this scan to the row groups containing such values.
    large_values = (
        values.filter((value >= _EXACT_DOUBLE_LIMIT) | (value <= -_EXACT_DOUBLE_LIMIT))
        .groupBy(*_GROUP_KEYS, value.cast("double").alias("as_double"))
        .agg(F.min(value).alias("exact"))
    )
    quantile = coalesce("exact", col("as_double").try_cast(DECIMAL))
    return (
        join_lookup(group_stats, large_values, [*_GROUP_KEYS, "as_double"])
        .groupBy(*_GROUP_KEYS, "n_values", "min_value", "max_value")
        .agg(
            *(
                F.max(when(col("position") == position, quantile)).alias(name)
                for position, name in enumerate(QUANTILES)
            )
        )
        .select(*_GROUP_KEYS, "n_values", "min_value", *QUANTILES, "max_value")
    )
