"""Load landed pages: incremental ingestion, failure recovery and the daily refresh."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
)

from feedlens.feeds import BATCH_SIZE, CHRONIC, DEATHS, FEEDS, Feed
from feedlens.functions.calendar import time_literal, utc_now
from feedlens.operators.joins import materialise_lookup
from feedlens.operators.latest import latest
from feedlens.operators.ordering import with_running_aggregate
from feedlens.operators.validation import LoadValidation
from feedlens.plans.ingestion.fetching import land_feed, new_run_id, request_outcomes
from feedlens.plans.ingestion.loader import Load, load_feeds, load_runs
from feedlens.plans.reports.health import data_freshness
from feedlens.plans.reports.publishing import run_all_reports
from feedlens.schemas import AUDIT, PAGES_TABLE
from feedlens.sources.fetchers import Fetcher, fetch_over_http
from feedlens.sources.paged_feed import register_private_format
from feedlens.sources.tables import union_feeds, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.tables import PublishedTable
from feedlens.storage.warehouse import Warehouse, open_warehouse

_OUTCOME_COLUMNS = ("rows_fetched", "rows_inserted", "rows_failed", "status")
_TIMESTAMP_COLUMNS = ("started_at", "completed_at")


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and id high-water mark of each fact table and the audit log."""
    size_dfs = (
        table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            F.max("id").alias("last_id"),
        )
        for table in warehouse.main_tables()
    )
    return reduce(DataFrame.unionByName, size_dfs)


def ensure_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set up a warehouse on top of the tables in ``data_dir`` and return its table sizes.

    Missing tables are created.
    """
    return get_table_sizes(open_warehouse(spark, output_dir, history_dir=data_dir))


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = BATCH_SIZE,
    feeds: Sequence[Feed] = FEEDS,
    since_fetch: bool = False,
) -> DataFrame:
    """Incrementally load landed pages and return the audit log. Rerun to resume after a failure.

    The log has one row per run and feed, even after late pages arrive. If ``since_fetch`` is set,
    a run's start time is the time of its first request rather than the load's start time.
    """
    warehouse = open_warehouse(spark, output_dir, feeds=feeds)
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    load_feeds(warehouse, lambda feed: pages_df, batch_size, feeds, since_fetch)
    return warehouse.audit.read().select("run_id", *AUDIT).drop("id")


def fetch_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
    fetcher: Fetcher = fetch_over_http,
    **options,
) -> DataFrame:
    """Fetch each live feed in full, load it, and return its load outcome and data freshness.

    Pages are retained in the landing table in ``data_dir`` for replay. A fetch or load failure in
    one feed does not stop the others. ``options`` are passed to the ``paged_feed`` source.
    """
    run_id = new_run_id() if run_id is None else run_id
    warehouse = open_warehouse(spark, output_dir)
    source = register_private_format(spark, fetcher)
    fetch = partial(
        land_feed, Folder(spark, data_dir), run_id=run_id, source=source, **options
    )
    load_feeds(warehouse, fetch, since_fetch=True)

    is_current_run = col("run_id") == run_id
    checked_at = utc_now()
    audit_df = warehouse.audit.read().filter(is_current_run | col("run_id").isNull())
    requests_df = request_outcomes(
        read_table(spark, data_dir, PAGES_TABLE).filter(is_current_run)
    )
    # A filter on the record count would be pushed down and parse each page several times.
    page_counts_df = requests_df.groupBy("feed_name").agg(
        count_if(col("n_records") > 0).alias("count")
    )
    freshness_df = data_freshness(spark, warehouse.root.path, checked_at)
    return (
        latest(
            audit_df, ["feed_name"], ["id"], [*_OUTCOME_COLUMNS, *_TIMESTAMP_COLUMNS]
        )
        .join(page_counts_df, "feed_name", "left")
        .join(freshness_df.withColumnRenamed("table_name", "feed_name"), "feed_name")
        .select(
            "feed_name",
            coalesce("count", lit(0)).alias("n_pages"),
            *_OUTCOME_COLUMNS,
            *_TIMESTAMP_COLUMNS,
            "last_ingested",
            time_literal(checked_at).alias("checked_at"),
            "data_age",
        )
    )


def reconcile_runs(warehouse: Warehouse) -> DataFrame:
    """Compare audit log counts with fact table counts for each run and feed."""
    audit_counts_df = (
        warehouse.audit.read()
        .groupBy("run_id", "feed_name")
        .agg(
            count("*").alias("audit_rows"),
            max_by("status", "id").alias("status"),
            max_by("rows_inserted", "id").alias("rows_inserted"),
        )
    )
    fact_counts_df = (
        union_feeds(lambda feed: warehouse.facts(feed).read().select("run_id", "id"))
        .groupBy("run_id", "feed_name")
        .agg(
            count("*").alias("stored_rows"), count_distinct("id").alias("distinct_ids")
        )
    )
    has_run = col("run_id").isNotNull()
    joined_df = audit_counts_df.filter(has_run).join(
        fact_counts_df.filter(has_run), ["run_id", "feed_name"], "full"
    )
    return joined_df.fillna(0, ["audit_rows", "stored_rows", "distinct_ids"])


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it, and return the run reconciliation.

    In a new warehouse, the first attempt completes the mortality feed and stops after writing the
    chronic-disease facts but before auditing them. Two regular ingests follow. The first must
    complete the load without duplicating rows, and the second must be a no-op.
    """
    warehouse = open_warehouse(spark)
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    load_runs(warehouse, DEATHS, pages_df)
    Load(warehouse, LoadValidation(pages_df, CHRONIC)).store()

    for _ in range(2):
        ingest_feeds(spark, data_dir, warehouse.root.path)
    return reconcile_runs(warehouse)


def ingest_late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate late-arriving data by delaying every second page of each run until after its audit.

    The on-time pages are first loaded into a new warehouse. The second load must correct the facts
    and the single audit row of each run with late pages, and the third must be a no-op. Returns
    each run's initial and final outcome.
    """
    warehouse = open_warehouse(spark)
    run_key = ["run_id", "feed_name"]
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    order = ["fetched_at", "page_id"]
    late_df = with_running_aggregate(
        pages_df.select(*run_key, *order), "nth", lit(1), order=order, by=run_key
    )
    late_df = late_df.filter("nth % 2 = 0")
    on_time_df = pages_df.join(
        materialise_lookup(late_df.select("page_id")), "page_id", "left_anti"
    )

    load_feeds(warehouse, lambda feed: on_time_df, since_fetch=True)
    # Files are listed when a scan is created, so this is a snapshot of the first load's audit log.
    initial_df = warehouse.audit.read().selectExpr(
        *run_key, "status AS first_status", "rows_inserted AS first_inserted"
    )
    for _ in range(2):
        final_df = ingest_feeds(spark, data_dir, warehouse.root.path, since_fetch=True)
    return (
        final_df.join(initial_df, run_key)
        .join(reconcile_runs(warehouse).select(*run_key, "stored_rows"), run_key)
        .join(
            late_df.groupBy(run_key).agg(count("*").alias("late_pages")),
            run_key,
            "left",
        )
        .fillna({"late_pages": 0})
        .select(
            *run_key,
            "late_pages",
            *initial_df.columns[2:],
            *_OUTCOME_COLUMNS,
            "stored_rows",
            *_TIMESTAMP_COLUMNS,
        )
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled refresh: load new pages, rebuild reports, and return each feed's health.

    The warehouse in ``output_dir`` extends the fact tables and audit log in ``data_dir``
    without modifying them. Reports are published to the warehouse's ``reports`` folder.
    """
    warehouse = open_warehouse(spark, output_dir, history_dir=data_dir)
    warehouse.withdraw_stopped(*FEEDS)
    # Files are listed when a scan is created, so these scans see a pre-load snapshot of the tables.
    previous_counts_df = union_feeds(
        lambda feed: warehouse.facts(feed).read().agg(count("*").alias("old_records"))
    )
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    load_feeds(warehouse, lambda feed: pages_df, since_fetch=True)

    reports_folder = warehouse.root / "reports"
    outcomes_df = run_all_reports(spark, warehouse.root.path, reports_folder.path)
    if failed := [row.report for row in outcomes_df.collect() if not row.succeeded]:
        raise RuntimeError(
            f"The feeds are loaded, but these reports failed: {', '.join(failed)}"
        )

    freshness_df = PublishedTable(reports_folder, "data_freshness").read()
    return (
        previous_counts_df.join(
            freshness_df.withColumnRenamed("table_name", "feed_name"), "feed_name"
        )
        .join(
            PublishedTable(reports_folder, "audit_summary").read(), "feed_name", "left"
        )
        .fillna(0, ["total_runs", "successful_runs", "failed_runs"])
        .select(
            "feed_name",
            "total_records",
            (col("total_records") - col("old_records")).alias("new_records"),
            "total_runs",
            "total_rows_inserted",
            "total_rows_failed",
            "successful_runs",
            "failed_runs",
            "success_rate_pct",
        )
    )
