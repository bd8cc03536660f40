"""The write path shared by all loads.

A load writes its fact and quarantine rows, then its audit rows, all under one label. Each write
is atomic, so an interrupted load's progress can be determined from the warehouse alone. A load
without audit rows is rolled back by the feed's next load, which treats its runs as pending.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from feedlens.checkpoints import truncate_lineage
from feedlens.concurrency import map_concurrently
from feedlens.feeds import BATCH_SIZE, FEEDS, Feed
from feedlens.functions.calendar import time_literal, utc_now
from feedlens.labels import FAILED
from feedlens.operators.joins import broadcast_if_small
from feedlens.operators.validation import LoadValidation
from feedlens.schemas import STORED_AUDIT, to_ddl
from feedlens.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _make_load_label(feed: Feed, name: str | None = None) -> str:
    return f"{feed.name}-{name or uuid4().hex}"


class Load:
    """A single load of validated records. Rerunning it with the same ``name`` is a no-op.

    The load overwrites all existing warehouse rows for ``replaced_runs``. If ``since_fetch`` is
    set, a run's ``started_at`` is the time of its first request rather than the load's start time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        validation: LoadValidation,
        name: str | None = None,
        replaced_runs: DataFrame | None = None,
        since_fetch: bool = False,
    ):
        self.warehouse = warehouse
        self.screening = validation
        self.feed = validation.feed
        self.label = _make_load_label(self.feed, name)
        now = time_literal(utc_now())
        feed_name = lit(self.feed.name)
        self.replaced = replaced_runs and replaced_runs.withColumn(
            "feed_name", feed_name
        )
        self.started_at = coalesce("fetched_at", now) if since_fetch else now

    def store(self) -> None:
        """Write the fact and quarantine rows."""
        self.warehouse.withdraw_stopped(self.feed)
        totals = self.screening.settle().totals
        writers = [self._store_facts]
        if totals["n_flawed"] or self.replaced:
            writers.append(self._store_rejects)
        map_concurrently(self.warehouse.spark, lambda write: write(), writers)

    def _store_facts(self) -> None:
        fact_table = self.warehouse.facts(self.feed)
        accepted_df = self.screening.accepted(fact_table.last_id())
        timestamped_df = accepted_df.withColumn("ingested_at", time_literal(utc_now()))
        fact_table.append(timestamped_df, self.label, self.replaced)

    def _store_rejects(self) -> None:
        rejected_df = self.screening.rejected().hint("rebalance")
        self.warehouse.quarantine.append(rejected_df, self.label, self.replaced)

    def audit(self) -> None:
        """Write the audit rows, which mark the load as complete."""
        audit_df = self.screening.outcomes(F.min("ids_so_far").alias("id")).withColumns(
            {
                "feed_name": lit(self.feed.name),
                "started_at": self.started_at,
                "completed_at": time_literal(utc_now()),
            }
        )
        self.warehouse.log(audit_df, self.label, self.replaced)
        logger.info("Finished load %s: %s", self.label, dict(self.screening.totals))

    def run(self) -> None:
        if self.label not in self.warehouse.audit.loads():
            self.store()
            self.audit()


def _find_pending_runs(
    warehouse: Warehouse, feed: Feed, landed_df: DataFrame
) -> DataFrame:
    """Return runs with no audit row, plus ``audited`` runs that have late-arriving data."""
    audited_df = (
        warehouse.audit.read()
        .filter(col("feed_name") == feed.name)
        .groupBy("run_id")
        .agg(F.sum("n_landed").alias("n_loaded"), lit(True).alias("audited"))
    )
    runs_df = landed_df.groupBy("run_id").count().join(audited_df, "run_id", "left")
    return runs_df.filter("audited IS NULL OR count > n_loaded").select(
        "run_id", "audited"
    )


def load_runs(
    warehouse: Warehouse,
    feed: Feed,
    landed_df: DataFrame,
    batch_size: int | None = BATCH_SIZE,
    since_fetch: bool = False,
) -> None:
    """Load and audit the feed's pending runs from ``landed_df`` (pages or text records).

    A run that received data after its audit is reloaded in full, because a late page can
    invalidate a committed batch. ``landed_df`` must retain a run's pages while more can arrive.
    """
    if "feed_name" in landed_df.columns:
        landed_df = landed_df.filter(col("feed_name") == feed.name)
    stale_runs_df = None
    if not warehouse.audit.is_new():
        runs_df = truncate_lineage(_find_pending_runs(warehouse, feed, landed_df))
        n_runs, n_stale, min_run_id = runs_df.agg(
            count("*"), count("audited"), F.min("run_id")
        ).first()
        if not n_runs:
            return
        # The lower bound lets the scan skip the payloads of all older runs.
        recent_df = landed_df.filter(col("run_id") >= min_run_id)
        landed_df = recent_df.join(
            broadcast_if_small(runs_df, n_runs), "run_id", "left_semi"
        )
        stale_runs_df = runs_df.filter("audited") if n_stale else None
    validation = LoadValidation(landed_df, feed, batch_size)
    Load(
        warehouse, validation, replaced_runs=stale_runs_df, since_fetch=since_fetch
    ).run()


def _log_load_failure(
    warehouse: Warehouse, feed: Feed, started_at: datetime, message: str
) -> None:
    entry = {
        "id": 1,
        "feed_name": feed.name,
        "source_endpoint": feed.endpoint,
        "rows_fetched": 0,
        "rows_inserted": 0,
        "rows_failed": 0,
        "status": FAILED,
        "started_at": started_at,
        "completed_at": utc_now(),
        "error_message": message,
    }
    warehouse.log(
        warehouse.spark.createDataFrame([entry], to_ddl(STORED_AUDIT)),
        _make_load_label(feed),
    )


def load_feeds(
    warehouse: Warehouse,
    read_landed: Callable[[Feed], DataFrame],
    batch_size: int | None = BATCH_SIZE,
    feeds: Sequence[Feed] = FEEDS,
    since_fetch: bool = False,
) -> None:
    """Load all feeds concurrently. A failure in one feed does not stop the others.

    A failed feed gets a FAILED audit row with no run id, so the next ingest retries its runs.
    """

    def try_load_feed(feed: Feed) -> None:
        started_at = utc_now()
        try:
            load_runs(warehouse, feed, read_landed(feed), batch_size, since_fetch)
        except Exception as exc:
            logger.exception("Feed %s was not loaded", feed.name)
            _log_load_failure(
                warehouse, feed, started_at, f"{type(exc).__name__}: {exc}"
            )

    map_concurrently(warehouse.spark, try_load_feed, feeds)
