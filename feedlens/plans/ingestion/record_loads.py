"""Load text records from the landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.feeds import BATCH_SIZE, CHRONIC, DEATHS, VACCINATION, Feed
from feedlens.functions.calendar import time_literal, utc_now
from feedlens.operators.ordering import with_increasing_ids
from feedlens.plans.ingestion.loader import load_feeds, load_runs
from feedlens.sources.tables import read_records, read_table
from feedlens.storage.warehouse import Warehouse, open_warehouse


def load_records(
    warehouse: Warehouse, data_dir: str, feed: Feed, batch_size: int | None = BATCH_SIZE
) -> DataFrame:
    """Load one feed's text records and return the resulting fact table.

    Each run's fetched, inserted and failed counts are written to the audit log.
    """
    load_runs(
        warehouse, feed, read_records(warehouse.spark, data_dir, feed), batch_size
    )
    return warehouse.facts(feed).read().drop("page_id")


def load_all_records(
    warehouse: Warehouse, data_dir: str, batch_size: int | None
) -> DataFrame:
    """Load the text records of every feed and return the resulting audit log."""
    load_feeds(
        warehouse,
        lambda feed: read_records(warehouse.spark, data_dir, feed),
        batch_size,
    )
    return warehouse.audit.read()


def load_deaths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the mortality records in all-or-nothing batches."""
    return load_records(open_warehouse(spark, output_dir), data_dir, DEATHS)


def load_chronic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the chronic-disease records in all-or-nothing batches."""
    return load_records(open_warehouse(spark, output_dir), data_dir, CHRONIC)


def load_vaccination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vaccination records in all-or-nothing batches."""
    return load_records(open_warehouse(spark, output_dir), data_dir, VACCINATION)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all feeds with row-level instead of batch-level rejection, and return per-run counts.

    Invalid records are written to the quarantine table with their raw text and rejection reasons.
    """
    audit_df = load_all_records(
        open_warehouse(spark, output_dir), data_dir, batch_size=None
    )
    return audit_df.select(
        "feed_name", "run_id", "rows_fetched", "rows_inserted", "rows_failed", "status"
    )


def append_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = VACCINATION,
) -> DataFrame:
    """Append a feed's records to its existing fact table and return the old and new rows."""
    return load_records(
        open_warehouse(spark, output_dir, history_dir=data_dir), data_dir, feed
    )


def append_with_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all feeds' records to the existing tables and return the updated audit log."""
    warehouse = open_warehouse(spark, output_dir, history_dir=data_dir)
    return load_all_records(warehouse, data_dir, BATCH_SIZE).drop("page_id", "n_landed")


def stamp_rows(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Assign each landed record a load timestamp and an id above the mortality table's max id."""
    max_id = read_table(spark, data_dir, DEATHS.table).agg(F.max("id")).scalar()
    positions_df = read_table(spark, data_dir, DEATHS.records_table).select(
        "run_id", "src_pos"
    )
    numbered_df = with_increasing_ids(positions_df, positions_df.columns, max_id)
    load_time = time_literal(as_of or utc_now()).alias("ingested_at")
    return numbered_df.select("id", *positions_df.columns, load_time)
