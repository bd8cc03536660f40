"""Run monitoring from the audit log: row count reconciliation, outages and load quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import FEEDS
from feedlens.functions.arithmetic import percent, sum_or_zero
from feedlens.functions.calendar import micros_between, epoch_minutes
from feedlens.functions.predicates import all_not_null
from feedlens.labels import FAILED, NO_DATA
from feedlens.operators.joins import join_lookup
from feedlens.operators.ordering import with_running_aggregate
from feedlens.schemas import AUDIT_TABLE
from feedlens.sources.tables import union_feeds, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.warehouse import Warehouse

# Fact table columns used to attribute a row to a run.
LOAD_KEY = ("ingested_at", "run_id", "page_id")


def _read_audited_runs(warehouse: Warehouse) -> DataFrame:
    runs = warehouse.audit.read().withColumnRenamed("id", "audit_id")
    return runs.filter(col("feed_name").isin([feed.name for feed in FEEDS]))


def _match_runs_by_time(load_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join loads to runs by unioning them and forward-filling the latest started run."""
    run_starts = runs.filter(all_not_null("started_at")).select(
        "feed_name",
        col("started_at").alias("ingested_at"),
        struct("started_at", "audit_id", "completed_at").alias("run"),
    )
    timeline = with_running_aggregate(
        run_starts.unionByName(load_counts, allowMissingColumns=True),
        "last_run",
        col("run"),
        order=["ingested_at", asc_nulls_first("n_rows")],
        band=epoch_minutes("ingested_at"),
        by=["feed_name"],
        aggregate=F.max,
    )
    audit_id = expr(
        "CASE WHEN ingested_at <= last_run.completed_at THEN last_run.audit_id END"
    )
    return timeline.filter(all_not_null("n_rows")).select(
        *load_counts.columns, audit_id.alias("audit_id")
    )


def attribute_loads_to_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``n_rows`` per feed and ``LOAD_KEY``, with the ``audit_id`` of the matching run.

    Rows with a ``run_id`` are joined to their audit row by key. The rest are matched to the feed's
    latest run without a ``run_id`` that had started by load time, unless it had already completed.
    """
    runs = _read_audited_runs(warehouse)
    join_keys = ["feed_name", "run_id", "page_id"]
    load_counts = truncate_lineage(
        union_feeds(
            lambda feed: warehouse.facts(feed).read().groupBy(*LOAD_KEY).count()
        )
    ).withColumnRenamed("count", "n_rows")
    audit_lookup = (
        runs.filter(all_not_null("run_id"))
        .groupBy(join_keys)
        .agg(F.max("audit_id").alias("audit_id"))
    )
    matched_by_time = _match_runs_by_time(
        load_counts.filter(~all_not_null("run_id")),
        runs.filter(~all_not_null("run_id")),
    )
    return join_lookup(
        load_counts.filter(all_not_null("run_id")), audit_lookup, join_keys
    ).unionByName(matched_by_time)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged row count with the fact rows attributed to it.

    Rows loaded by this library carry a ``run_id``. Other rows are matched to the feed's latest run
    that had started by load time, unless it had already completed. Unmatched rows are counted in
    one row per feed, with a null ``audit_id``.
    """
    warehouse = Warehouse(Folder(spark, data_dir))
    loads_by_run = attribute_loads_to_runs(warehouse).groupBy("feed_name", "audit_id")
    return (
        _read_audited_runs(warehouse)
        .select("feed_name", "audit_id", "status", "rows_inserted")
        .join(
            loads_by_run.agg(F.sum("n_rows").alias("rows_found")),
            ["feed_name", "audit_id"],
            "full",
        )
        .fillna({"rows_found": 0})
        .withColumn("difference", col("rows_found") - coalesce("rows_inserted", lit(0)))
    )


def find_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's streaks of consecutive failed or empty runs, with their recovery times."""
    is_down = coalesce(col("status").isin(FAILED, NO_DATA), lit(False))
    is_up = (~is_down).cast("int")
    runs = read_table(spark, data_dir, AUDIT_TABLE).filter(all_not_null("feed_name"))
    runs = runs.select("id", "feed_name", "status", "started_at", "completed_at")
    runs_with_up_count = with_running_aggregate(
        runs, "ups", is_up, order=["id"], by=["feed_name"]
    )
    # Gaps and islands: an outage's runs and its recovery run share a count of prior healthy runs.
    return (
        runs_with_up_count.groupBy(
            "feed_name", (col("ups") - is_up).alias("ups_before")
        )
        .agg(
            F.min(when(is_down, col("id"))).alias("first_id"),
            F.max(when(is_down, col("id"))).alias("last_id"),
            count_if(is_down).alias("n_runs"),
            count_if(col("status") == FAILED).alias("n_failed"),
            F.min(when(is_down, col("started_at"))).alias("began_at"),
            F.max(when(~is_down, col("completed_at"))).alias("recovered_at"),
        )
        .filter(col("n_runs") > 0)
        .drop("ups_before")
    )


def daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily volume, failure rate, run duration and prior-week failure rate."""
    fetched = col("rows_fetched")
    failed = col("rows_failed")
    duration_seconds = micros_between(col("started_at"), col("completed_at")) / 1e6
    prior_week_window = (
        Window.partitionBy("feed_name")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-7, -1)
    )
    prior_rate = percent(
        F.sum(failed).over(prior_week_window), F.sum(fetched).over(prior_week_window)
    )
    return (
        read_table(spark, data_dir, AUDIT_TABLE)
        .filter(all_not_null("feed_name", "started_at"))
        .groupBy("feed_name", col("started_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("n_runs"),
            sum_or_zero(fetched).alias("rows_fetched"),
            sum_or_zero(failed).alias("rows_failed"),
            avg(duration_seconds).alias("avg_seconds"),
        )
        .select(
            "feed_name",
            "load_date",
            "n_runs",
            fetched,
            failed,
            percent(failed, fetched).alias("failure_pct"),
            prior_rate.alias("prior_week_failure_pct"),
            "avg_seconds",
        )
    )
