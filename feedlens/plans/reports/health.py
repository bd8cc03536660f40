"""Standard reports on warehouse health: load audits and data freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc_nulls_first

from feedlens.feeds import Feed
from feedlens.functions.arithmetic import rounded_percent
from feedlens.functions.calendar import micros_between, time_literal, utc_clock
from feedlens.labels import FAILED, SUCCESS
from feedlens.schemas import AUDIT_TABLE
from feedlens.sources.tables import union_feeds, read_table


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, row counts and the percentage of fetched rows inserted for each feed.

    Partial and empty runs count as neither successful nor failed.
    """
    rows_inserted = F.sum("rows_inserted")
    return (
        read_table(spark, data_dir, AUDIT_TABLE)
        .groupBy("feed_name")
        .agg(
            count("*").alias("total_runs"),
            rows_inserted.alias("total_rows_inserted"),
            F.sum("rows_failed").alias("total_rows_failed"),
            rounded_percent(rows_inserted, F.sum("rows_fetched"), 2).alias(
                "success_rate_pct"
            ),
            count_if(col("status") == SUCCESS).alias("successful_runs"),
            count_if(col("status") == FAILED).alias("failed_runs"),
            F.max("completed_at").alias("last_run"),
        )
        .orderBy(desc_nulls_first("last_run"), asc_nulls_last("feed_name"))
    )


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each fact table's latest ingestion time, data age in microseconds and row count.

    Age is relative to ``as_of`` if given, otherwise to the current time at each evaluation.
    """
    now = time_literal(as_of) if as_of else utc_clock()

    def compute_freshness(feed: Feed) -> DataFrame:
        last_ingested = F.max("ingested_at")
        return read_table(spark, data_dir, feed.table).agg(
            last_ingested.alias("last_ingested"),
            micros_between(last_ingested, now).alias("data_age"),
            count("*").alias("total_records"),
        )

    freshness = union_feeds(compute_freshness, "table_name")
    return freshness.orderBy(desc_nulls_first("last_ingested"), "table_name")
