"""Nowcast final death counts for recent weeks by adjusting for late-arriving certificates."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    greatest,
    lead,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import clamp
from feedlens.functions.predicates import all_not_null
from feedlens.labels import ALL_AGES
from feedlens.operators.series import isotonic_regression
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.mortality.cells import CELL_KEY, current_cells, deduplicate_releases
from feedlens.sources.tables import read_table

# Smoothness penalty between adjacent reporting lags; negligible where revisions were observed.
_SMOOTHING = 1e-3


def _age_in_weeks(settled_after: int) -> Column:
    """Return the lag from week end to release in whole weeks. Undated releases count as final."""
    lag_weeks = floor(datediff("data_as_of", "end_week") / 7)
    return clamp(coalesce(lag_weeks, lit(settled_after)), 0, settled_after).cast("int")


def estimate_completeness_by_age(
    deaths_df: DataFrame, settled_after: int
) -> np.ndarray:
    """Estimate the fraction of the final count reported at lags of 0 to ``settled_after`` weeks.

    Each pair of consecutive releases of a cell gives a growth factor between two reporting lags.
    Releases can skip lags, so the factors are reconciled by least squares on the log scale. With
    uninterrupted weekly releases, this is equivalent to the chain-ladder method.
    """
    release_window = time_ordered_window("data_as_of", CELL_KEY)
    deaths = col("covid_19_deaths")
    # Give large counts more weight without letting national totals dominate the states.
    scale = sqrt(deaths + 1.0)
    growth_factor = try_divide(F.sum(col("next") / scale), F.sum(deaths / scale))
    lag_pairs = (
        deduplicate_releases(deaths_df)
        .filter(deaths >= 0)
        .withColumn("age", _age_in_weeks(settled_after))
        .withColumns(
            {
                "next_age": lead("age").over(release_window),
                "next": lead(deaths).over(release_window),
            }
        )
        .filter(col("next_age") > col("age"))
        .groupBy("age", "next_age")
        .agg(growth_factor.alias("growth"), count("*").alias("n"))
        .filter(col("growth") > 0)
        .collect()
    )
    lag_basis = np.eye(settled_after + 1)
    equations = [
        pair.n**0.5 * (lag_basis[pair.next_age] - lag_basis[pair.age])
        for pair in lag_pairs
    ]
    weighted_log_growth = [pair.n**0.5 * np.log(pair.growth) for pair in lag_pairs]
    design_matrix = np.vstack([*equations, _SMOOTHING * np.diff(lag_basis, axis=0)])
    log_completeness = np.linalg.lstsq(
        design_matrix[:, :-1], np.append(weighted_log_growth, np.zeros(settled_after))
    )[0]
    return np.append(
        np.minimum(isotonic_regression(np.exp(log_completeness)), 1.0), 1.0
    )


def nowcast_deaths(
    spark: SparkSession, data_dir: str, weeks: int = 8, settled_after: int = 12
) -> DataFrame:
    """Return reported and estimated final deaths for each state's latest ``weeks`` reported weeks.

    Each condition's count is scaled up using the completeness at its reporting lag, estimated from
    the revisions of all states. Counts are treated as final after ``settled_after`` weeks.
    Conditions with no count yet are not imputed.
    """
    deaths_df = read_table(spark, data_dir, DEATHS.table).filter(
        col("age_group") == ALL_AGES
    )
    completeness = lit(estimate_completeness_by_age(deaths_df, settled_after))[
        _age_in_weeks(settled_after)
    ]
    deaths = col("covid_19_deaths")
    recency_rank = row_number().over(
        Window.partitionBy("state").orderBy(desc("end_week"))
    )
    return (
        current_cells(deaths_df, ["data_as_of", "covid_19_deaths"])
        .filter(all_not_null("covid_19_deaths"))
        .groupBy("state", "end_week")
        .agg(
            F.max("data_as_of").alias("latest_release"),
            F.sum(deaths).alias("reported_deaths"),
            F.sum(greatest(deaths / completeness, deaths)).alias("nowcast_deaths"),
        )
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= weeks)
        .withColumn("still_expected", col("nowcast_deaths") - col("reported_deaths"))
        .drop("recency")
    )
