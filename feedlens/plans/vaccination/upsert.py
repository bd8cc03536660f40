"""Upsert vaccination records into a table keyed by location and date."""

import operator

from pyspark.sql import DataFrame, SparkSession

from feedlens.feeds import VACCINATION
from feedlens.functions.calendar import year_quarter_key
from feedlens.functions.predicates import all_not_null
from feedlens.operators.latest import latest
from feedlens.plans.ingestion.changes import (
    filter_valid_records,
    merge_changes,
    get_or_create_merge_target,
)
from feedlens.plans.vaccination.counters import COUNTER_COLUMNS, READING_KEY
from feedlens.sources.tables import read_table
from feedlens.storage.folders import Folder, resolve_output_folder
from feedlens.storage.tables import KeyedTable, PublishedTable

VALUE_COLUMNS = ("mmwr_week", *COUNTER_COLUMNS)
COLUMNS = ("date", "location", *VALUE_COLUMNS)


def current_vaccination(output: Folder, data_dir: str) -> KeyedTable:
    """Return the table keyed by location and date, seeding it from the fact table if missing."""
    df = read_table(output.spark, data_dir, VACCINATION.table).filter(
        all_not_null(*READING_KEY)
    )
    readings = latest(df, READING_KEY, ["id"], VALUE_COLUMNS)
    return get_or_create_merge_target(
        output, "current_vaccination", readings, READING_KEY, year_quarter_key("date")
    )


def upsert_vaccination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest landed record for each location and date.

    The ``current_vaccination`` table is seeded from the fact table. ``action`` indicates whether
    this upsert inserted a row, updated it or left it unchanged.
    """
    output = resolve_output_folder(spark, output_dir)
    target = current_vaccination(output, data_dir)
    records = read_table(spark, data_dir, VACCINATION.records_table)
    quarantine = PublishedTable(output, "current_vaccination_quarantine")
    valid_records = filter_valid_records(records, VACCINATION, READING_KEY, quarantine)
    changes = latest(valid_records, READING_KEY, ["run_id", "src_pos"], VALUE_COLUMNS)
    merged = merge_changes(target, changes, operator.ne, "unchanged", "unchanged")
    return merged.select(*COLUMNS, "action")
