"""Segment each state's weekly deaths into waves."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    nvl,
    struct,
    try_divide,
    when,
)

from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.functions.calendar import week_end
from feedlens.functions.predicates import all_not_null
from feedlens.labels import ALL_AGES, SUPPRESSED_MAX, SUPPRESSED_MIN
from feedlens.operators.series import transform_series
from feedlens.plans.mortality.cells import current_cells, is_suppressed
from feedlens.sources.tables import read_table

# A peak-to-trough difference must also exceed this many standard deviations of Poisson noise.
_NOISE_DEVIATIONS = 2.0


def _smooth_signal(signal: np.ndarray) -> np.ndarray:
    """Apply a 5-week rolling median to remove outliers and partial weeks, then a 3-week mean."""
    padded = np.pad(signal, 3, mode="reflect")
    medians = np.sort(sliding_window_view(padded, 5))[:, 2]
    return (medians[:-2] + medians[1:-1] + medians[2:]) / 3


def _assign_wave_numbers(
    days: np.ndarray, signal: np.ndarray, min_fall: float
) -> np.ndarray:
    """Assign each week a wave number. A wave ends at a trough well below both adjacent peaks."""

    def is_significant_swing(high: float, low: float) -> bool:
        return high - low > max(min_fall * high, _NOISE_DEVIATIONS * high**0.5)

    smoothed = _smooth_signal(signal).tolist()
    wave_starts = np.zeros(len(smoothed), np.int32)
    peak_index = trough_index = 0
    for week_index, value in enumerate(smoothed):
        if is_significant_swing(
            smoothed[peak_index], smoothed[trough_index]
        ) and is_significant_swing(value, smoothed[trough_index]):
            wave_starts[trough_index + 1] = 1
            peak_index = trough_index = week_index
        elif value > smoothed[peak_index]:
            peak_index = trough_index = week_index
        elif value <= smoothed[trough_index]:
            trough_index = week_index
    return 1 + wave_starts.cumsum(dtype=np.int32)


def _build_weekly_signal(deaths_df: DataFrame) -> DataFrame:
    """Return published ``deaths`` per state and week, and a ``signal`` adjusted for missing data.

    A missing week for one condition would look like a trough, so the signal normalizes each week's
    counts by the mean counts of the conditions reported that week. Suppressed counts are imputed
    as the midpoint of the suppression range.
    """
    totals = deaths_df.filter(col("age_group") == ALL_AGES).withColumn(
        "suppressed", is_suppressed()
    )
    imputed_count = when(col("suppressed"), (SUPPRESSED_MIN + SUPPRESSED_MAX) / 2)
    state_baseline = avg("usual").over(Window.partitionBy("state"))
    signal = try_divide("counted", "usual") * state_baseline
    return (
        current_cells(totals, ["covid_19_deaths", "suppressed"])
        .filter(all_not_null("covid_19_deaths") | col("suppressed"))
        .withColumn(
            "counted", greatest(coalesce("covid_19_deaths", imputed_count), lit(0))
        )
        .withColumn(
            "usual", avg("counted").over(Window.partitionBy("state", "condition"))
        )
        .groupBy("state", week_end("end_week").alias("week_end"))
        .agg(
            sum_or_zero("covid_19_deaths").alias("deaths"),
            F.sum("counted").alias("counted"),
            F.sum("usual").alias("usual"),
        )
        .select(
            "state",
            "week_end",
            "deaths",
            F.round(nvl(signal, lit(0)), 3).alias("signal"),
        )
    )


def detect_death_waves(
    spark: SparkSession, data_dir: str, min_fall: float = 0.3
) -> DataFrame:
    """Detect each state's waves and return their start, peak and end weeks and total deaths.

    Waves are split where smoothed deaths fall below both adjacent peaks by more than the fraction
    ``min_fall``. Every reported week belongs to exactly one wave, so a state's wave totals sum to
    its total deaths. The latest wave may still be ongoing.
    """
    weekly = _build_weekly_signal(read_table(spark, data_dir, DEATHS.table))
    assign_waves = partial(_assign_wave_numbers, min_fall=min_fall)
    latest_wave = F.max("wave_no").over(Window.partitionBy("state"))
    return (
        transform_series(
            weekly, ["state"], "week_end", ["signal"], assign_waves, "wave_no int"
        )
        .groupBy("state", "wave_no")
        .agg(
            F.min("week_end").alias("start_week"),
            min_by("week_end", struct(-col("deaths"), "week_end")).alias("peak_week"),
            F.max("week_end").alias("end_week"),
            count("*").alias("n_weeks"),
            F.max("deaths").alias("peak_deaths"),
            F.sum("deaths").alias("total_deaths"),
        )
        .withColumn("is_latest", col("wave_no") == latest_wave)
    )
