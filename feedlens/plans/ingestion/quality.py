"""Data quality checks for landed data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from feedlens.feeds import BATCH_SIZE, FEEDS, INTEGERS, Feed
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.operators.validation import (
    MALFORMED,
    count_verdicts_by_batch,
    profile_column_quality,
    has_verdict,
    find_rejected_values,
    validate,
)
from feedlens.schemas import PAGES_TABLE
from feedlens.sources.pages import object_keys, explode_page_elements
from feedlens.sources.tables import union_feeds, literal_table, read_table
from feedlens.storage.tables import publish_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value in the text records that violates a column constraint, with the reason."""
    return union_feeds(
        lambda feed: find_rejected_values(
            read_table(spark, data_dir, feed.records_table), feed
        )
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and rejected values for each feed and source key."""
    return union_feeds(
        lambda feed: profile_column_quality(
            read_table(spark, data_dir, feed.records_table), feed
        )
    )


def reject_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report which batches would commit and how many valid records each rollback would discard."""

    def get_batch_counts(feed: Feed) -> DataFrame:
        records_df = read_table(spark, data_dir, feed.records_table)
        return count_verdicts_by_batch(validate(records_df, feed), batch_size)

    is_committed = col("n_violating") == 0
    n_valid = col("n_sound")
    outcome_columns = {
        "committed": is_committed,
        "rows_inserted": when(is_committed, n_valid).otherwise(0),
        "good_rows_lost": when(is_committed, 0).otherwise(n_valid),
    }
    return union_feeds(get_batch_counts).withColumns(outcome_columns).drop("n_sound")


def reject_malformed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the malformed elements of landed pages, with the reason each failed conversion.

    They are quarantined with their JSON text in the ``malformed_records`` table.
    """
    pages_df = read_table(spark, data_dir, PAGES_TABLE)

    def find_malformed(feed: Feed) -> DataFrame:
        # Convert only the integer fields, since no other field can make a record malformed.
        integer_fields = tuple(
            field for field in feed.fields if field.dtype in INTEGERS
        )
        malformed_df = validate(pages_df, replace(feed, fields=integer_fields)).filter(
            has_verdict(MALFORMED)
        )
        return malformed_df.select("page_id", "run_id", "src_pos", "record", "reasons")

    rejected_df = (
        union_feeds(find_malformed)
        .withColumn("reason", col("reasons")[0])
        .drop("reasons")
    )
    published_df = publish_table(
        rejected_df.hint("rebalance"), "malformed_records", output_dir
    )
    return published_df.select("page_id", "src_pos", "run_id", "feed_name", "reason")


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each feed's top-level keys across runs with its mapping.

    Loads ignore unknown keys. A known key with no records means its column is not being populated.
    """
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    observed_keys_df = (
        explode_page_elements(
            pages_df.filter(col("feed_name").isin([feed.name for feed in FEEDS]))
        )
        .withColumn("source_key", explode(object_keys(col("element"))))
        .groupBy("feed_name", "source_key", "run_id")
        .agg(count("*").alias("n_records"), lit(False).alias("is_known"))
    )
    known_keys_df = literal_table(
        spark,
        [(feed.name, key, True) for feed in FEEDS for key in feed.source_keys],
        "feed_name string, source_key string, is_known boolean",
    )
    return (
        observed_keys_df.unionByName(known_keys_df, allowMissingColumns=True)
        .groupBy("feed_name", "source_key")
        .agg(
            bool_or("is_known").alias("is_known"),
            sum_or_zero("n_records").alias("n_records"),
            count("run_id").alias("n_runs"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )
