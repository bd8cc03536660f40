"""Incrementally ingest landed pages with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.concurrency import map_concurrently
from feedlens.feeds import FEEDS, Feed
from feedlens.operators.validation import LoadValidation
from feedlens.plans.ingestion.loader import Load
from feedlens.schemas import PAGES_TABLE
from feedlens.sources.tables import read_batch_files, read_landing_stream, read_table
from feedlens.storage.warehouse import open_warehouse
from feedlens.streaming.deliveries import backfill, process_available


def update_warehouse(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Load the pages that landed since the last call, and return the audit row of every page.

    Pages are loaded independently, so a run need not be complete. Invalid records are quarantined
    individually. Retries are idempotent: a batch looks up its loads by name and skips existing ones.
    """
    warehouse = open_warehouse(spark, output_dir)

    def load_pages(batch_df: DataFrame, batch_label: str) -> None:
        pages = read_batch_files(batch_df, landing_dir, PAGES_TABLE)

        def load_feed(feed: Feed) -> None:
            Load(
                warehouse,
                LoadValidation(pages, feed, batch_size=None, per_page=True),
                batch_label,
            ).run()

        map_concurrently(pages.sparkSession, load_feed, FEEDS)

    new_files = read_landing_stream(spark, landing_dir, PAGES_TABLE).select(
        "_metadata.file_path"
    )
    process_available(new_files, warehouse.root, "pages", load_pages)
    return warehouse.audit.read().select(
        "page_id",
        "run_id",
        "feed_name",
        "rows_fetched",
        "rows_inserted",
        "rows_failed",
        "status",
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Backfill a new warehouse from the stored pages using :func:`update_warehouse`."""
    pages = read_table(spark, data_dir, PAGES_TABLE)
    return backfill(pages, ["page_id"], update_warehouse, output_dir, deliveries)
