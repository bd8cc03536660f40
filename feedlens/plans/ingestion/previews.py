"""Dry runs that preview load results for the landed data without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedlens.feeds import BATCH_SIZE, CHRONIC, DEATHS, INTEGERS, VACCINATION, Feed
from feedlens.functions.coercion import convert_fields, to_decimal, to_integer
from feedlens.operators.validation import LoadValidation, validate
from feedlens.schemas import PAGES_TABLE, POSITION
from feedlens.sources.tables import union_feeds, read_records, read_table

_RUN_COUNT_COLUMNS = ("run_id", "rows_fetched", "rows_inserted", "rows_failed")


def coerce_ints(
    spark: SparkSession, data_dir: str, feed: Feed = VACCINATION
) -> DataFrame:
    """Cast integer fields to bigint, truncating toward zero. Invalid values become null."""
    keys = [field.source_key for field in feed.fields if field.dtype in INTEGERS]
    records_df = read_table(spark, data_dir, feed.records_table)
    return records_df.select(
        *POSITION, *(to_integer(col(key)).alias(key) for key in keys)
    )


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chronic-disease value as text and as an exact decimal (null if invalid)."""
    records_df = read_table(spark, data_dir, CHRONIC.records_table)
    value = to_decimal(col("datavalue"))
    return records_df.select(*POSITION, "datavalue", value.alias("data_value"))


def coerce_dates(spark: SparkSession, data_dir: str, feed: Feed = DEATHS) -> DataFrame:
    """Parse each record's date fields and count those that are non-empty but invalid."""
    fields = [field for field in feed.fields if field.dtype == "date"]
    records_df, dates = convert_fields(
        read_table(spark, data_dir, feed.records_table), fields
    )
    n_invalid = sum((date.refused.cast("int") for date in dates.values()), lit(0))
    date_columns = (date.value.alias(field.source_key) for field, date in dates.items())
    return records_df.select(*POSITION, *date_columns, n_invalid.alias("n_invalid"))


def _conform(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated_df = validate(read_table(spark, data_dir, feed.records_table), feed)
    return validated_df.select(*POSITION, *feed.columns, "verdict")


def conform_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform mortality records to the warehouse schema and add their validation status."""
    return _conform(spark, data_dir, DEATHS)


def conform_chronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform chronic-disease records to the warehouse schema and add their validation status."""
    return _conform(spark, data_dir, CHRONIC)


def conform_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform vaccination records to the warehouse schema and add their validation status."""
    return _conform(spark, data_dir, VACCINATION)


def load_counts(
    spark: SparkSession, data_dir: str, batch_size: int | None = BATCH_SIZE
) -> DataFrame:
    """Count the text records in each run that a load would insert or reject."""

    def get_run_counts(feed: Feed) -> DataFrame:
        records_df = read_records(spark, data_dir, feed)
        return (
            LoadValidation(records_df, feed, batch_size)
            .outcomes()
            .select(*_RUN_COUNT_COLUMNS)
        )

    return union_feeds(get_run_counts)


def run_status(
    spark: SparkSession, data_dir: str, batch_size: int | None = BATCH_SIZE
) -> DataFrame:
    """Return the counts and status that an ingest would log for each run of landed pages."""
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    return union_feeds(
        lambda feed: LoadValidation(pages_df, feed, batch_size)
        .outcomes()
        .select(*_RUN_COUNT_COLUMNS, "status")
    )
