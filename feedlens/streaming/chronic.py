"""Deduplicate the chronic-disease stream, emitting only the first occurrence of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from feedlens.feeds import CHRONIC
from feedlens.schemas import POSITION
from feedlens.sources.tables import read_landing_stream, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.loads import AppendTable
from feedlens.streaming.deliveries import (
    DEFAULT_DELIVERIES,
    backfill,
    process_available,
)


def update_distinct_chronic(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append landed records with previously unseen raw values, and return all distinct records.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task. An aggregation
    combines duplicates before the shuffle. A record is new if its min and max batch times match.
    """
    output = Folder(spark, output_dir)
    fields = CHRONIC.source_keys
    table = AppendTable(
        output, "distinct_chronic_records", dict.fromkeys(fields, "string")
    )
    table.create()
    new_records = (
        read_landing_stream(spark, landing_dir, CHRONIC.records_table)
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        .withColumn("batch_time", current_timestamp())
        .groupBy(*fields)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    process_available(new_records, output, table.name, table.append, mode="update")
    return table.read()


def stream_distinct_chronic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill the distinct records from the raw records using :func:`update_distinct_chronic`."""
    records = read_table(spark, data_dir, CHRONIC.records_table)
    return backfill(
        records, list(POSITION), update_distinct_chronic, output_dir, deliveries
    )
