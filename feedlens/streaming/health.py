"""Compute feed health metrics incrementally from the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from feedlens.functions.arithmetic import percent, sum_or_zero
from feedlens.functions.predicates import all_not_null
from feedlens.labels import FAILED, NO_DATA, PARTIAL, SUCCESS
from feedlens.schemas import AUDIT_TABLE
from feedlens.sources.tables import read_landing_stream, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.tables import KeyedTable
from feedlens.streaming.deliveries import (
    DEFAULT_DELIVERIES,
    backfill,
    process_available,
)


def update_feed_health(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update each feed's run metrics over seven-day sliding windows that start every midnight.

    There is no watermark, so late runs are never dropped. State holds one row per feed and day.
    """
    output = Folder(spark, output_dir)
    metrics = {
        "n_runs": count("*"),
        **{
            f"n_{status.lower()}": count_if(col("status") == status)
            for status in (SUCCESS, PARTIAL, NO_DATA, FAILED)
        },
        "rows_fetched": sum_or_zero("rows_fetched"),
        "rows_inserted": sum_or_zero("rows_inserted"),
    }
    health_df = (
        read_landing_stream(spark, landing_dir, AUDIT_TABLE)
        .filter(all_not_null("feed_name", "completed_at"))
        .groupBy("feed_name", window("completed_at", "7 days", "1 day"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "feed_name",
            col("window.start").cast("date").alias("period_start"),
            *metrics,
        )
        .withColumn(
            "success_rate_pct", percent(col("rows_inserted"), col("rows_fetched"))
        )
    )
    keys = ["feed_name", "period_start"]
    year = F.year("period_start")
    table = KeyedTable(output, "feed_health", dict(health_df.dtypes), keys, year)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df)

    process_available(
        health_df,
        output,
        "feed_health",
        upsert_batch,
        mode="update",
        state_partitions=4,
    )
    return table.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill the seven-day windows from the audit log using :func:`update_feed_health`."""
    runs = read_table(spark, data_dir, AUDIT_TABLE)
    return backfill(runs, ["id"], update_feed_health, output_dir, deliveries)
