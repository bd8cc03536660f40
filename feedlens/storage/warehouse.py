"""The warehouse: a fact table for each feed, the audit log and the quarantine table."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens import schemas
from feedlens.feeds import FEEDS, Feed
from feedlens.storage.folders import Folder, resolve_output_folder
from feedlens.storage.loads import AppendTable


class Warehouse:
    """The tables under one root folder, which any job accepts as its ``data_dir``.

    Only one application may write at a time, but its threads may load different feeds concurrently.
    """

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark
        self.audit = AppendTable(root, schemas.AUDIT_TABLE, schemas.STORED_AUDIT)
        self.quarantine = AppendTable(
            root, schemas.QUARANTINE_TABLE, schemas.QUARANTINE
        )
        self._audit_lock = Lock()

    def facts(self, feed: Feed) -> AppendTable:
        return AppendTable(self.root, feed.table, schemas.stored_fact_schema(feed))

    def main_tables(self, feeds: Sequence[Feed] = FEEDS) -> list[AppendTable]:
        """Return the fact tables and the audit log."""
        return [*map(self.facts, feeds), self.audit]

    def log(
        self, entries: DataFrame, label: str, replaced_runs: DataFrame | None = None
    ) -> None:
        """Append audit rows, offsetting their unique positive ids by the log's maximum id."""
        with self._audit_lock:
            audit_df = entries.withColumn(
                "id", col("id") + max(self.audit.last_id(), 0)
            )
            self.audit.append(audit_df, label, replaced_runs)

    def withdraw_stopped(self, *feeds: Feed) -> None:
        """Roll back each feed's latest load if it was interrupted before writing its audit rows."""
        completed_loads = self.audit.loads()
        for feed in feeds:
            for table in (self.facts(feed), self.quarantine):
                loads = table.loads()
                labels = [label for label in loads if label.startswith(f"{feed.name}-")]
                if labels and labels[-1] not in completed_loads:
                    table.withdraw(loads[labels[-1]])


def open_warehouse(
    spark: SparkSession,
    path: str | None = None,
    history_dir: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> Warehouse:
    """Open the warehouse at ``path``, creating any missing tables.

    The fact tables and audit log in ``history_dir`` provide the initial rows. They are linked
    rather than copied, and are never modified.
    """
    warehouse = Warehouse(resolve_output_folder(spark, path))
    for table in warehouse.main_tables(feeds):
        table.create(Folder(spark, history_dir) if history_dir else None)
    warehouse.quarantine.create()
    return warehouse
