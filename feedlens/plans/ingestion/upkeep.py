"""Warehouse maintenance: rollback, compaction and publishing for downstream consumers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.concurrency import map_concurrently
from feedlens.feeds import DECIMAL, FEEDS, INTEGERS, Feed
from feedlens.labels import FAILED
from feedlens.operators.joins import broadcast_if_small, join_lookup
from feedlens.plans.ingestion.page_loads import ingest_feeds, get_table_sizes
from feedlens.plans.ingestion.replay import replay_raw
from feedlens.plans.monitoring.runs import LOAD_KEY, attribute_loads_to_runs
from feedlens.plans.vaccination import upsert
from feedlens.schemas import TABLES
from feedlens.sources.tables import union_feeds
from feedlens.storage.loads import AppendTable
from feedlens.storage.tables import PublishedTable
from feedlens.storage.warehouse import Warehouse, open_warehouse


def publish_tables(
    warehouse: Warehouse, **extra_dfs: DataFrame
) -> list[PublishedTable]:
    """Write the current facts, audit log and ``extra_dfs`` to ``<warehouse>/published/<name>``."""
    table_dfs = {
        t.name: t.read().select(*TABLES[t.name]) for t in warehouse.main_tables()
    } | extra_dfs

    def write_table(name: str) -> PublishedTable:
        table = PublishedTable(warehouse.root / "published", name)
        table.replace(table_dfs[name])
        return table

    return map_concurrently(warehouse.spark, write_table, table_dfs)


def _column_totals(table: PublishedTable) -> DataFrame:
    df = table.read()
    numeric_types = (*INTEGERS, DECIMAL)
    measures = {
        name: col(name)
        for name, dtype in df.drop("id").dtypes
        if dtype in numeric_types
    }
    totals = (
        struct(
            lit(table.folder.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            F.sum(measures.get(name, lit(None)).cast("decimal(38,8)")).alias(
                "value_sum"
            ),
        )
        for name in df.columns
    )
    return df.agg(array(*totals).alias("totals")).select(inline("totals"))


def publish_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the warehouse and publish its tables as folders that external tools can read.

    The three fact tables, the audit log and ``current_vaccination`` are written to
    ``<output_dir>/published``; a new warehouse is published once before it is modified. Then the
    landed pages are appended, the unit fix is replayed, the vaccination records are upserted, and
    the same paths are republished. Returns per-column totals read back from the published tables.
    """
    warehouse = open_warehouse(spark, output_dir, history_dir=data_dir)
    current_table = upsert.current_vaccination(warehouse.root, data_dir)

    def publish() -> list[PublishedTable]:
        return publish_tables(
            warehouse, current_vaccination=current_table.read().select(*upsert.COLUMNS)
        )

    if not (warehouse.root / "published").exists():
        publish()
    for update in (ingest_feeds, replay_raw, upsert.upsert_vaccination):
        update(spark, data_dir, warehouse.root.path)
    return reduce(DataFrame.unionByName, map(_column_totals, publish()))


def _get_rollback_table(warehouse: Warehouse, feed: Feed) -> AppendTable:
    schema = {**warehouse.facts(feed).schema, "audit_id": "bigint"}
    return AppendTable(warehouse.root, f"undone_{feed.name}", schema)


def _roll_back_runs(
    warehouse: Warehouse, feed: Feed, failed_loads_df: DataFrame
) -> None:
    fact_table = warehouse.facts(feed)
    rollback_table = _get_rollback_table(warehouse, feed)
    rollback_table.create()
    loads_df = failed_loads_df.filter(col("feed_name") == feed.name).select(
        *LOAD_KEY, "audit_id"
    )
    n_loads, fingerprint = loads_df.agg(
        count("*"), F.hex(bit_xor(xxhash64("*")))
    ).first()
    if n_loads:
        joined_df = join_lookup(
            fact_table.read(), broadcast_if_small(loads_df, n_loads), LOAD_KEY
        )
        rollback_table.append(
            joined_df.filter("audit_id IS NOT NULL").hint("rebalance"), fingerprint
        )
        fact_table.rewrite(joined_df.filter("audit_id IS NULL"))


def roll_back_failed_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete rows written by failed runs from the fact tables and return the deleted rows.

    The warehouse in ``output_dir`` extends the tables in ``data_dir`` without modifying them.
    Rows are attributed to runs as in ``audit_reconciliation``. Rows from FAILED runs are first
    archived in full to ``undone_<feed>``. Only affected tables are rewritten, each atomically.
    """
    warehouse = open_warehouse(spark, output_dir, history_dir=data_dir)
    warehouse.withdraw_stopped(*FEEDS)
    failed_runs_df = (
        warehouse.audit.read()
        .filter(col("status") == FAILED)
        .selectExpr("id AS audit_id")
    )
    failed_loads_df = truncate_lineage(
        attribute_loads_to_runs(warehouse).join(failed_runs_df, "audit_id", "left_semi")
    )
    map_concurrently(
        spark, lambda feed: _roll_back_runs(warehouse, feed, failed_loads_df), FEEDS
    )

    def get_deleted_rows(feed: Feed) -> DataFrame:
        n_remaining = (
            warehouse.facts(feed).read().agg(count("*")).scalar().alias("rows_left")
        )
        deleted_df = _get_rollback_table(warehouse, feed).read()
        return deleted_df.select("id", "audit_id", "ingested_at", n_remaining)

    return union_feeds(get_deleted_rows)


def compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each table's history, loads and replacements into one load, and return table sizes.

    The data is unchanged, but reads and later loads have far fewer folders to open. Run this
    periodically, when no stream has an incomplete micro-batch.
    """
    warehouse = open_warehouse(spark, output_dir, history_dir=data_dir)
    warehouse.withdraw_stopped(*FEEDS)

    def compact_table(table: AppendTable) -> None:
        table.rewrite(table.read())

    # Compact the audit log last, because its labels mark the other tables' loads as complete.
    map_concurrently(
        spark, compact_table, [*map(warehouse.facts, FEEDS), warehouse.quarantine]
    )
    compact_table(warehouse.audit)
    return get_table_sizes(warehouse)
