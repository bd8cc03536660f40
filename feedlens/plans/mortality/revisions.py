"""Track revisions to death counts across releases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lead, lit, row_number

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.functions.calendar import year_quarter_key
from feedlens.functions.predicates import not_in, all_not_null
from feedlens.labels import ALL_AGES, NON_STATE_AREAS
from feedlens.operators.latest import latest
from feedlens.operators.ordering import with_rank
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.ingestion.changes import (
    filter_valid_records,
    merge_changes,
    get_or_create_merge_target,
)
from feedlens.plans.mortality.cells import (
    AGE_BREAKDOWN_KEY,
    CELL_KEY,
    RELEASE_ORDER,
    current_cells,
    deduplicate_releases,
)
from feedlens.sources.tables import read_table
from feedlens.storage.folders import resolve_output_folder
from feedlens.storage.tables import PublishedTable, publish_table

VALUE_COLUMNS = ("data_as_of", "covid_19_deaths", "number_of_mentions", "flag")

QUARTER_ENDS = tuple(
    date(year, month, day)
    for year in (2021, 2022, 2023)
    for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
)


def current_deaths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest values for each cell, with its source row count.

    Rows with a null in any cell key column are written to ``deaths_without_cell``.
    """
    output = resolve_output_folder(spark, output_dir)
    deaths_df = read_table(spark, data_dir, DEATHS.table)
    publish_table(
        deaths_df.filter(~all_not_null(*CELL_KEY)).hint("rebalance"),
        "deaths_without_cell",
        output.path,
    )
    cells = current_cells(deaths_df, ["id", *VALUE_COLUMNS], count("*").alias("n_rows"))
    return publish_table(cells, "current_deaths", output.path)


def merge_death_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed records into a table of current cells, updating only from newer releases.

    The target table ``merged_deaths`` is initialized from the fact table's current cells.
    ``action`` records whether this merge inserted or updated a cell, skipped its change as stale,
    or left it untouched.
    """

    def is_newer(source: Column, target: Column) -> Column:
        return target["data_as_of"].isNull() | (
            source["data_as_of"] > target["data_as_of"]
        )

    output = resolve_output_folder(spark, output_dir)
    cells = current_cells(read_table(spark, data_dir, DEATHS.table), VALUE_COLUMNS)
    target_table = get_or_create_merge_target(
        output, "merged_deaths", cells, CELL_KEY, year_quarter_key("end_week")
    )

    records = read_table(spark, data_dir, DEATHS.records_table)
    quarantine = PublishedTable(output, "merged_deaths_quarantine")
    valid_records = filter_valid_records(
        records, DEATHS, [*CELL_KEY, "data_as_of"], quarantine
    )
    changes = latest(
        valid_records, CELL_KEY, ["data_as_of", "run_id", "src_pos"], VALUE_COLUMNS
    )
    return merge_changes(
        target_table, changes, is_newer, if_lost="stale", if_absent="untouched"
    )


def death_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each cell's count, with release dates as validity bounds."""
    deaths = col("covid_19_deaths")
    release_window = time_ordered_window("data_as_of", CELL_KEY)
    previous_deaths = lag(deaths).over(release_window)
    is_new_version = (row_number().over(release_window) == 1) | ~deaths.eqNullSafe(
        previous_deaths
    )
    versions = (
        deduplicate_releases(read_table(spark, data_dir, DEATHS.table))
        .withColumn("is_new_version", is_new_version)
        .filter("is_new_version")
        .select(
            *CELL_KEY,
            row_number().over(release_window).alias("version_no"),
            col("data_as_of").alias("valid_from"),
            lead("data_as_of").over(release_window).alias("valid_to"),
            deaths,
            (deaths.cast("bigint") - previous_deaths).alias("revised_by"),
        )
    )
    return publish_table(versions, "death_revision_history", output_dir)


def rank_states_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Rank states by total deaths as of each cutoff date, ignoring later releases."""
    cutoffs = sorted(set(cutoffs))
    deaths_df = read_table(spark, data_dir, DEATHS.table).filter(
        (col("age_group") == ALL_AGES)
        & (col("data_as_of") <= max(cutoffs))
        & not_in("state", NON_STATE_AREAS)
        & all_not_null(*AGE_BREAKDOWN_KEY)
    )
    # Deduplicate to the latest release per cutoff interval before exploding rows across cutoffs.
    start_index = sum((col("data_as_of") > cutoff).cast("int") for cutoff in cutoffs)
    interval_keys = [*AGE_BREAKDOWN_KEY, "since"]
    end_index = lead("since", default=len(cutoffs)).over(
        time_ordered_window("since", AGE_BREAKDOWN_KEY)
    )
    totals = (
        latest(
            deaths_df.withColumn("since", start_index),
            interval_keys,
            RELEASE_ORDER,
            ["covid_19_deaths"],
        )
        .withColumn(
            "held_at", F.slice(lit(cutoffs), col("since") + 1, end_index - col("since"))
        )
        .withColumn("cutoff", explode("held_at"))
        .groupBy("cutoff", "state")
        .agg(
            count("*").alias("n_cells"),
            sum_or_zero("covid_19_deaths").alias("total_deaths"),
        )
    )
    return with_rank(
        truncate_lineage(totals), "death_rank", col("total_deaths"), by=["cutoff"]
    )
