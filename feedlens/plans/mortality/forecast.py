"""Forecast the next weekly death count for each state and condition.

A single linear model is fitted across all series on log counts. It predicts the next change from
the gaps between the current count and its moving averages over several spans, at the series, state
and overall levels. The state and overall features capture shared waves with little noise, and stay
up to date when a series has missing weeks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, expm1, greatest, lead, lit, log1p

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import clamp
from feedlens.functions.predicates import all_not_null
from feedlens.operators.joins import join_lookup
from feedlens.operators.trends import time_ordered_window, trailing_window
from feedlens.plans.evaluation import report_errors
from feedlens.plans.mortality.cells import get_all_ages_counts
from feedlens.plans.mortality.trends import SERIES_KEY
from feedlens.sources.tables import read_table

_SPANS = (2, 4, 8, 26)
_OWN_FEATURES = [*(f"gap_{span}" for span in _SPANS), "gap_all"]
_FEATURES = [
    f"{scope}{name}" for scope in ("", "state_", "overall_") for name in _OWN_FEATURES
]
_RIDGE_PENALTY = 1e-3
_MAX_LOG_CHANGE = 5.0


def _next_week(partition_cols: Sequence[str]) -> Column:
    return lead("end_week").over(time_ordered_window("end_week", partition_cols))


def _build_forecast_origins(deaths_df: DataFrame) -> DataFrame:
    """Pair each count with the next one as its target, plus features from before the target week.

    ``next_deaths`` and ``next_week`` are null for the last count of a series.
    """
    series_window = time_ordered_window("end_week", SERIES_KEY)
    log_deaths = log1p("deaths")
    windows = [trailing_window(span, "end_week", SERIES_KEY) for span in _SPANS]
    windows.append(
        series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    series_features = truncate_lineage(
        get_all_ages_counts(deaths_df)
        .filter(col("deaths") >= 0)
        .select(
            "*",
            _next_week(SERIES_KEY).alias("next_week"),
            lead("deaths").over(series_window).alias("next_deaths"),
            *(
                (avg(log_deaths).over(w) - log_deaths).alias(name)
                for name, w in zip(_OWN_FEATURES, windows)
            ),
        )
    )

    def average_features(scope: str, *group_cols: str) -> DataFrame:
        """Average a scope's features per week, keyed by the following week to avoid leakage."""
        averages = (avg(name).alias(f"{scope}_{name}") for name in _OWN_FEATURES)
        weekly = series_features.groupBy(*group_cols, "end_week").agg(*averages)
        return weekly.withColumn("next_week", _next_week(group_cols)).drop("end_week")

    with_state_features = join_lookup(
        series_features, average_features("state", "state"), ["state", "next_week"]
    )
    return truncate_lineage(
        join_lookup(with_state_features, average_features("overall"), ["next_week"])
    )


def _fit_forecast_model(train_df: DataFrame) -> Column:
    """Fit the model and return a forecast column, using the last count if ``train_df`` is empty."""
    log_change = lit(0.0)
    if not train_df.isEmpty():
        labelled_df = train_df.withColumn(
            "label", log1p("next_deaths") - log1p("deaths")
        )
        assembled_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(labelled_df)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            assembled_df
        )
        terms = (
            col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
        )
        log_change = clamp(
            sum(terms, lit(model.intercept)), -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE
        )
    return greatest(expm1(log1p("deaths") + log_change), lit(0.0))


def forecast_weekly_deaths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2023, 7, 1),
) -> DataFrame:
    """Train on the weeks before ``cutoff`` and backtest one-step-ahead forecasts on the rest.

    The mean absolute log errors of the model and of a naive baseline (the previous count) are
    published as ``forecast_errors``.
    """
    origins = _build_forecast_origins(read_table(spark, data_dir, DEATHS.table)).filter(
        all_not_null("next_deaths")
    )
    forecast = _fit_forecast_model(origins.filter(col("next_week") < cutoff))
    predictions = origins.filter(col("next_week") >= cutoff).select(
        *SERIES_KEY,
        col("next_week").alias("end_week"),
        col("next_deaths").alias("actual"),
        col("deaths").alias("prev_value"),
        forecast.alias("forecast"),
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("actual")))

    report_errors(
        predictions,
        mean_abs_log_error("forecast"),
        mean_abs_log_error("prev_value"),
        "forecast_errors",
        output_dir,
    )
    return predictions


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all weeks and forecast every series for the week after the latest in the table."""
    origins = _build_forecast_origins(read_table(spark, data_dir, DEATHS.table))
    forecast = _fit_forecast_model(origins.filter(all_not_null("next_deaths")))
    latest_week = origins.agg(F.max("end_week")).scalar()
    return origins.filter(~all_not_null("next_deaths")).select(
        *SERIES_KEY,
        date_add(latest_week, 7).alias("end_week"),
        col("end_week").alias("prev_week"),
        col("deaths").alias("prev_value"),
        forecast.alias("forecast"),
    )
