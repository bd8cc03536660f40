"""Streaming jobs that incrementally update the vaccination leaderboard and dose increments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lag, lit, pmod, trunc, xxhash64

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import VACCINATION
from feedlens.functions.calendar import year_quarter_key
from feedlens.functions.predicates import all_not_null
from feedlens.operators.latest import latest
from feedlens.operators.trends import time_ordered_window
from feedlens.plans.reports.vaccination import leaderboard, get_peak_counters
from feedlens.plans.vaccination.counters import READING_KEY
from feedlens.sources.tables import read_landing_stream, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.tables import KeyedTable, PublishedTable
from feedlens.streaming.deliveries import (
    DEFAULT_DELIVERIES,
    backfill,
    empty_like,
    process_available,
)

_VALUE_COLUMNS = ("id", "administered_dose1")

# One row per location and quarter with readings; `date` is the first day of the quarter.
_QUARTERS_SCHEMA = {"location": "string", "date": "date"}


def update_vaccination_progress(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update the vaccination leaderboard with newly landed rows.

    The streaming state holds three peak counters per location. A single new peak can change every
    rank, so the leaderboard is overwritten in full.
    """
    output = Folder(spark, output_dir)
    table = PublishedTable(output, "vaccination_leaderboard")
    peaks = get_peak_counters(
        read_landing_stream(spark, landing_dir, VACCINATION.table)
    )

    def publish_leaderboard(all_peaks: DataFrame, batch_label: str) -> None:
        table.replace(leaderboard(all_peaks))

    parallelism = spark.sparkContext.defaultParallelism
    process_available(
        peaks,
        output,
        "leaderboard",
        publish_leaderboard,
        mode="complete",
        state_partitions=parallelism,
    )
    return table.read() if table.exists() else leaderboard(empty_like(peaks))


def _with_increments(readings: DataFrame) -> DataFrame:
    window = time_ordered_window("date", ["location"])
    new_doses = col("administered_dose1") - lag("administered_dose1").over(window)
    return readings.withColumns(
        {"prev_date": lag("date").over(window), "new_doses": new_doses}
    )


def _find_affected_quarters(
    batch_quarters: DataFrame, known_quarters: DataFrame
) -> DataFrame:
    """Return each location's quarters with new readings, plus the nearest non-empty one on each side."""
    window = time_ordered_window("date", ["location"])
    is_affected = bool_or("arrived").over(window.rowsBetween(-1, 1))
    flagged = known_quarters.join(
        batch_quarters.withColumn("arrived", lit(True)), [*READING_KEY], "left"
    )
    return (
        flagged.withColumn("touched", is_affected)
        .filter("touched")
        .select(*READING_KEY)
    )


def update_dose_increments(
    spark: SparkSession, landing_dir: str, output_dir: str, location_buckets: int = 4
) -> DataFrame:
    """Update the first-dose increments per location and date with newly landed rows.

    A late or corrected reading changes its own increment and that of the next date. The table is
    partitioned by quarter and location hash bucket, and a small index table lists the quarters in
    which each location has readings, so a batch reads only its own partitions and their neighbours.
    ``location_buckets`` must not change for a given ``output_dir``.
    """
    output = Folder(spark, output_dir)
    readings_stream = (
        read_landing_stream(spark, landing_dir, VACCINATION.table)
        .filter(all_not_null(*READING_KEY, "administered_dose1"))
        .select(*READING_KEY, *_VALUE_COLUMNS)
    )
    bucket = pmod(xxhash64("location"), lit(location_buckets))
    partition_key = year_quarter_key("date") * location_buckets + bucket
    template_df = _with_increments(readings_stream)
    table = KeyedTable(
        output, "dose_increments", dict(template_df.dtypes), READING_KEY, partition_key
    )
    quarter_index = KeyedTable(
        output, "dose_quarters", _QUARTERS_SCHEMA, READING_KEY, bucket
    )
    quarter_start = trunc("date", "quarter")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_quarters = batch_df.select(
            "location", quarter_start.alias("date")
        ).distinct()
        quarter_index.upsert(batch_quarters)
        affected = truncate_lineage(
            _find_affected_quarters(
                batch_quarters, quarter_index.read(near=batch_quarters)
            )
        )
        existing = (
            table.read(near=affected)
            .select(
                *batch_df.columns,
                lit(False).alias("is_new"),
                quarter_start.alias("quarter")
            )
            .join(
                affected.withColumnRenamed("date", "quarter"),
                ["location", "quarter"],
                "semi",
            )
        )
        candidates = batch_df.withColumn("is_new", lit(True)).unionByName(
            existing.drop("quarter")
        )
        readings = latest(
            candidates, READING_KEY, ["id", "is_new"], [*_VALUE_COLUMNS, "is_new"]
        )
        prev_is_new = lag("is_new").over(time_ordered_window("date", ["location"]))
        flagged = _with_increments(readings).withColumn(
            "changed", col("is_new") | prev_is_new
        )
        table.upsert(flagged.filter("changed"))

    process_available(readings_stream, output, "dose_increments", upsert_batch)
    return table.read().drop("id")


def stream_vaccination_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill the leaderboard from the fact table using :func:`update_vaccination_progress`."""
    readings = read_table(spark, data_dir, VACCINATION.table)
    return backfill(
        readings, ["id"], update_vaccination_progress, output_dir, deliveries
    )


def stream_dose_increments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill the dose increments from the fact table using :func:`update_dose_increments`."""
    readings = read_table(spark, data_dir, VACCINATION.table)
    return backfill(readings, ["id"], update_dose_increments, output_dir, deliveries)
