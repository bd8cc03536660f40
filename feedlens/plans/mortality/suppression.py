"""Validate published 'All Ages' totals and use them to impute suppressed counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import clamp, sum_or_zero
from feedlens.labels import ALL_AGES, SUPPRESSED_MAX, SUPPRESSED_MIN
from feedlens.operators.joins import materialise_lookup
from feedlens.plans.mortality.cells import (
    AGE_BREAKDOWN_KEY,
    CELL_KEY,
    current_cells,
    is_suppressed,
)
from feedlens.sources.tables import read_table

# Initial estimate for a suppressed count, set low because small counts are the most common.
_TYPICAL_COUNT = 2


def _is_age_detail() -> Column:
    return col("age_group") != ALL_AGES


def _is_suppressed_age_detail() -> Column:
    return _is_age_detail() & col("covid_19_deaths").isNull()


def age_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 'All Ages' totals that do not reconcile with the sum of their age groups.

    Each age group with a null count may represent 1 to 9 deaths. ``gap`` is how far the total
    falls outside the resulting feasible range.
    """
    deaths = col("covid_19_deaths")
    total = col("all_ages")
    known_deaths = col("detail_sum")
    n_suppressed = col("n_hidden")
    feasible_total = clamp(
        total,
        known_deaths + SUPPRESSED_MIN * n_suppressed,
        known_deaths + SUPPRESSED_MAX * n_suppressed,
    )
    return (
        current_cells(read_table(spark, data_dir, DEATHS.table))
        .groupBy(*AGE_BREAKDOWN_KEY)
        .agg(
            F.sum(when(~_is_age_detail(), deaths)).alias("all_ages"),
            sum_or_zero(when(_is_age_detail(), deaths)).alias("detail_sum"),
            count_if(_is_suppressed_age_detail()).alias("n_hidden"),
            bool_or(_is_age_detail()).alias("has_details"),
        )
        .withColumn("gap", total - feasible_total)
        .filter(col("has_details") & (col("gap") != 0))
        .drop("has_details")
    )


def _with_age_weights(cells: DataFrame) -> DataFrame:
    """Add ``weight``, the mean count per cell for each condition and age group."""
    deaths = greatest(coalesce("covid_19_deaths", lit(_TYPICAL_COUNT)), lit(0))
    keyed_cells = cells.withColumn("pattern_key", xxhash64("condition", "age_group"))
    weights = (
        keyed_cells.filter(_is_age_detail())
        .groupBy("pattern_key")
        .agg(avg(deaths).alias("weight"))
    )
    return keyed_cells.join(materialise_lookup(weights), "pattern_key", "left")


def _with_suppressed_deaths(cells: DataFrame) -> DataFrame:
    """Keep null-count cells and add ``hidden_deaths``, the total to allocate per age breakdown."""
    breakdown_window = Window.partitionBy(*AGE_BREAKDOWN_KEY)
    deaths = col("covid_19_deaths")
    known_deaths = col("known")
    n_suppressed = col("n_hidden")
    cells = cells.withColumns(
        {
            "total": F.sum(when(~_is_age_detail(), deaths)).over(breakdown_window),
            "total_is_small": bool_or(~_is_age_detail() & col("suppressed")).over(
                breakdown_window
            ),
            "known": coalesce(
                F.sum(when(_is_age_detail(), deaths)).over(breakdown_window), lit(0)
            ),
            "n_hidden": count_if(_is_suppressed_age_detail()).over(breakdown_window),
            "share": try_divide("weight", F.sum("weight").over(breakdown_window)),
        }
    ).filter(deaths.isNull())

    expected_total = known_deaths + _TYPICAL_COUNT * n_suppressed
    expected_count = clamp(
        col("share") * expected_total, SUPPRESSED_MIN, SUPPRESSED_MAX
    )
    expected_remainder = F.round(
        F.sum(when(_is_age_detail(), expected_count)).over(breakdown_window)
    ).cast("bigint")
    max_remainder = when(col("total_is_small"), SUPPRESSED_MAX - known_deaths)
    remainder = col("total") - known_deaths
    suppressed_deaths = clamp(
        coalesce(remainder, least(expected_remainder, max_remainder)),
        SUPPRESSED_MIN * n_suppressed,
        SUPPRESSED_MAX * n_suppressed,
    )
    basis = (
        when(remainder.isNull(), "age_pattern")
        .when(remainder == col("hidden_deaths"), "published_total")
        .otherwise("unreachable_total")
    )
    return cells.withColumn("hidden_deaths", suppressed_deaths).withColumn(
        "basis", basis
    )


def estimate_suppressed_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute an integer ``estimate`` from 1 to 9 for each cell whose current count is suppressed.

    The published total minus the known counts is allocated to the suppressed age groups in
    proportion to the condition's age distribution, using the highest-averages (Sainte-Lague)
    method. ``basis`` records whether the estimates reconcile with that total, come as close as the
    1 to 9 range allows, or rely on the age distribution alone. A suppressed total is estimated as
    the sum of its age groups.
    """
    deaths_df = read_table(spark, data_dir, DEATHS.table).withColumn(
        "suppressed", is_suppressed()
    )
    cells = current_cells(deaths_df, ["covid_19_deaths", "suppressed"])

    # Each age group starts with one death; the rest are allocated to the highest quotients.
    candidate_counts = explode(sequence(lit(SUPPRESSED_MIN + 1), lit(SUPPRESSED_MAX)))
    quotient = col("weight") / (col("nth") - 0.5)
    quotient_rank = row_number().over(
        Window.partitionBy(*AGE_BREAKDOWN_KEY).orderBy(quotient.desc(), "age_group")
    )
    is_allocated = quotient_rank <= col("hidden_deaths") - SUPPRESSED_MIN * col(
        "n_hidden"
    )
    total_estimate = clamp(
        F.max(col("known") + col("hidden_deaths")), SUPPRESSED_MIN, SUPPRESSED_MAX
    )
    estimate = when(_is_age_detail(), SUPPRESSED_MIN + count_if("won")).otherwise(
        total_estimate
    )
    return (
        _with_suppressed_deaths(_with_age_weights(cells))
        .withColumn("nth", candidate_counts)
        .withColumn("won", is_allocated)
        .filter("suppressed")
        .groupBy(*CELL_KEY, "basis")
        .agg(estimate.cast("int").alias("estimate"))
        .select(*CELL_KEY, "estimate", "basis")
    )
