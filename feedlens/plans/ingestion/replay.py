"""Reprocess loaded runs from their raw pages after a feed's mapping is corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bit_xor, col, xxhash64

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import CHRONIC, Feed
from feedlens.operators.joins import broadcast_if_small
from feedlens.operators.validation import LoadValidation
from feedlens.plans.ingestion.loader import Load, load_runs
from feedlens.schemas import PAGES_TABLE
from feedlens.sources.pages import object_keys, explode_page_elements
from feedlens.sources.tables import read_table
from feedlens.storage.warehouse import Warehouse, open_warehouse


def find_runs_with_key(pages_df: DataFrame, feed: Feed, key: str) -> DataFrame:
    """Return the feed's runs in which at least one record has the top-level ``key``."""
    # Only bodies that contain the literal key or an escape sequence need to be parsed.
    may_have_key = col("body").contains(key) | col("body").contains("\\")
    elements_df = explode_page_elements(
        pages_df.filter((col("feed_name") == feed.name) & may_have_key)
    )
    matched_df = elements_df.filter(array_contains(object_keys(col("element")), key))
    return matched_df.select("run_id").distinct()


def replay_runs(
    warehouse: Warehouse,
    feed: Feed,
    pages_df: DataFrame,
    runs_df: DataFrame,
    fix_name: str,
) -> None:
    """Reprocess the runs in ``runs_df`` with ``feed``'s mapping and atomically replace their rows.

    The runs' fact, quarantine and audit rows are all replaced without rewriting other runs' files.
    ``fix_name`` identifies the correction; reapplying it to the same pages is a no-op.
    """
    runs_df = truncate_lineage(runs_df)
    feed_pages_df = pages_df.filter(col("feed_name") == feed.name)
    affected_df = feed_pages_df.join(
        broadcast_if_small(runs_df, runs_df.count()), "run_id", "left_semi"
    )
    if fingerprint := affected_df.agg(F.hex(bit_xor(xxhash64("page_id")))).first()[0]:
        Load(
            warehouse,
            LoadValidation(affected_df, feed),
            f"replay-{fix_name}-{fingerprint}",
            runs_df,
        ).run()


def replay_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = CHRONIC,
    column: str = "data_value_unit",
    key: str = "datavalueunit",
) -> DataFrame:
    """Backfill ``column`` from fallback ``key`` in runs that have it, and return the fact table.

    Pending runs are first loaded with the feed's declared mapping. The defaults recover the
    units that some chronic-disease runs send under a differently spelled key.
    """
    warehouse = open_warehouse(spark, output_dir)
    pages_df = read_table(spark, data_dir, PAGES_TABLE)
    load_runs(warehouse, feed, pages_df)
    corrected_feed = feed.with_fallback(column, key)
    replay_runs(
        warehouse,
        corrected_feed,
        pages_df,
        find_runs_with_key(pages_df, feed, key),
        f"{column}-{key}",
    )
    return warehouse.facts(feed).read().select("run_id", "src_pos", *feed.columns)
