"""Fetch pages from the feeds and extract their records."""

from collections.abc import Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from feedlens.checkpoints import truncate_lineage
from feedlens.concurrency import map_concurrently
from feedlens.feeds import DEATHS, FEEDS, PAGE_SIZE, Feed
from feedlens.functions.calendar import utc_now
from feedlens.operators.joins import materialise_lookup
from feedlens.operators.ordering import with_running_aggregate
from feedlens.schemas import PAGES, PAGES_TABLE, POSITION
from feedlens.sources import paged_feed
from feedlens.sources.fetchers import ArchiveFetcher, Fetcher, fetch_over_http
from feedlens.sources.pages import (
    json_text,
    land_pages,
    explode_page_elements,
    parse_pages,
    read_landed_pages,
    with_text_values,
)
from feedlens.sources.tables import read_table
from feedlens.storage.folders import Folder, resolve_output_folder
from feedlens.storage.loads import AppendTable

# Source keys for the location and primary metric in each of the three feeds.
PLACE_KEYS = ("state", "locationdesc", "location")
VALUE_KEYS = ("covid_19_deaths", "datavalue", "administered_dose1_recip")

# Spark decodes thousands of rows per batch and sizes tasks by compressed bytes and file count.
# Pages are large and compress well, so files must stay small to limit reader memory usage.
_RECORDS_PER_FILE = 40_000


def request_outcomes(pages_df: DataFrame) -> DataFrame:
    """Return the outcome, record count and last record position of each request."""
    n_records = size("elements").cast("bigint")
    return parse_pages(pages_df).select(
        "run_id",
        "feed_name",
        "page_offset",
        "http_status",
        "outcome",
        n_records.alias("n_records"),
        when(n_records > 0, col("page_offset") + n_records - 1).alias("last_pos"),
    )


def new_run_id() -> int:
    """Return the current UTC time as yyyymmddhhmmss, so that run ids increase over time."""
    return int(f"{utc_now():%Y%m%d%H%M%S}")


def land_feed(
    landing: Folder, feed: Feed, run_id: int, source: str, **options
) -> DataFrame:
    """Fetch one feed run idempotently using the ``source`` format, and return its landed pages."""
    table = AppendTable(landing, PAGES_TABLE, PAGES)
    label = f"{feed.name}-run-{run_id}"
    table.create()
    reader = landing.spark.read.format(source).options(
        feed_name=feed.name, run_id=run_id
    )
    pages_df = reader.load(endpoint=feed.endpoint, **options)
    pages_per_file = max(
        1, _RECORDS_PER_FILE // int(options.get("page_size", PAGE_SIZE))
    )
    table.append(pages_df, label, maxRecordsPerFile=pages_per_file)
    return table.read_loads([table.loads()[label]])


def fetch_feeds(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    limit: int | None = None,
    fetcher: Fetcher = fetch_over_http,
    feeds: Sequence[Feed] = FEEDS,
    **options,
) -> DataFrame:
    """Fetch every feed in full, or up to ``limit`` records, into the landing table as one run.

    Each feed is written atomically and idempotently to its own files. ``options`` are passed to
    the ``paged_feed`` source. Returns the outcome of each request.
    """
    run_id = new_run_id() if run_id is None else run_id
    landing = Folder(spark, data_dir)
    source = paged_feed.register_private_format(spark, fetcher)
    if limit is not None:
        options["limit"] = limit
    fetch = partial(land_feed, landing, run_id=run_id, source=source, **options)
    return request_outcomes(
        reduce(DataFrame.unionByName, map_concurrently(spark, fetch, feeds))
    )


def replay_page_requests(
    spark: SparkSession, data_dir: str, timeout: float = paged_feed.TIMEOUT_SECONDS
) -> DataFrame:
    """Replay every landed request against the archived pages and return each outcome.

    Uses the same code path as a live fetch with a different fetcher, so no network is needed.
    """
    archive = resolve_output_folder(spark)
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    source = paged_feed.register_private_format(
        spark, ArchiveFetcher.record(pages_df, archive)
    )
    return request_outcomes(
        spark.read.format(source).load(archive.uri, timeout=timeout)
    )


def find_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position ranges that are missing from each run and need to be refetched.

    A failed page yields no records, and therefore no failed rows, so its run can still be audited
    as successful. A failed request after the run's last record also counts as a gap, unless an
    earlier empty page marks the end of the feed. Such a gap extends to the next empty page. If
    there is none, the gap's end and size are unknown and returned as null.
    """
    run_key = ["run_id", "feed_name"]
    offset = col("page_offset")
    last_pos = col("last_pos")
    requests_df = truncate_lineage(
        request_outcomes(read_table(spark, data_dir, PAGES_TABLE))
    )
    running_max_df = with_running_aggregate(
        requests_df,
        "reached",
        last_pos,
        order=[offset],
        by=run_key,
        aggregate=F.max,
        inclusive=False,
    )
    # All requests after a page with records, up to the next such page, share the same running max.
    outcome = col("outcome")
    first_missing = col("first_missing")
    next_nonempty = F.min(when(last_pos >= first_missing, offset))
    first_empty = F.min(when((outcome == "empty") & (offset >= first_missing), offset))
    first_failed = F.min(
        when(~outcome.isin("ok", "empty") & (offset >= first_missing), offset)
    )
    is_gap = coalesce(
        next_nonempty > first_missing,
        first_failed < first_empty,
        first_failed.isNotNull(),
    )
    last_missing = coalesce(next_nonempty, first_empty) - 1
    return (
        running_max_df.withColumn("first_missing", coalesce(col("reached") + 1, lit(0)))
        .groupBy(*run_key, "first_missing")
        .agg(is_gap.alias("is_gap"), last_missing.alias("last_missing"))
        .filter("is_gap")
        .drop("is_gap")
        .withColumn("n_missing", col("last_missing") - first_missing + 1)
    )


def feed_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the pages as files and return one row per JSON array element.

    Each row has the element's position, its JSON text and, for objects, its location and primary
    metric. A non-object element does not affect the other elements of its page.
    """
    folder = resolve_output_folder(spark, output_dir) / f"pages-{uuid4().hex}"
    land_pages(read_table(spark, data_dir, PAGES_TABLE), folder.path)
    elements_df = explode_page_elements(read_landed_pages(spark, folder.path))
    values = col("values")
    return with_text_values(elements_df, PLACE_KEYS + VALUE_KEYS).select(
        "page_id",
        "src_pos",
        "run_id",
        "feed_name",
        values.isNotNull().alias("is_object"),
        coalesce(*(values[key] for key in PLACE_KEYS)).alias("place"),
        coalesce(*(values[key] for key in VALUE_KEYS)).alias("value_text"),
        json_text(col("element")).alias("record"),
    )


def apply_fetch_limit(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE, feed: Feed = DEATHS
) -> DataFrame:
    """Return the first ``limit`` landed records of each run, deduplicated."""
    records_df = read_table(spark, data_dir, feed.records_table)
    # Sort only the positions, so that the payload is shuffled once and only for retained rows.
    positions_df = records_df.select(*POSITION).distinct()
    ranked_df = with_running_aggregate(
        positions_df, "nth", lit(1), order=["src_pos"], by=["run_id"]
    )
    cutoffs_df = ranked_df.filter(col("nth") == limit + 1).select(
        "run_id", col("src_pos").alias("end")
    )
    return (
        records_df.join(materialise_lookup(cutoffs_df), "run_id", "left")
        .filter(col("end").isNull() | (col("src_pos") < col("end")))
        .drop("end")
        .distinct()
    )
