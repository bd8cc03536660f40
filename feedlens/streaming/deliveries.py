"""Run streaming queries over landed files, and backfill them from stored tables."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from feedlens.session import overriding
from feedlens.sources.tables import literal_table
from feedlens.storage.folders import Folder, resolve_output_folder

DEFAULT_DELIVERIES = 3

_STREAM_SETTINGS = {
    # There is no watermark, so state grows without bound and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let AQE coalesce a small cached batch so that it is written from few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_stream_start_lock = Lock()

# Takes a session, a landing folder and an output folder, and returns the current result.
UpdateFunction = Callable[[SparkSession, str, str], DataFrame]


def process_available(
    stream: DataFrame,
    output: Folder,
    name: str,
    handler: Callable[[DataFrame, str], None],
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all available data in ``stream`` with ``handler``, blocking until it is done.

    ``handler`` receives each micro-batch and its label. After a failure, the uncommitted batch is
    replayed with the same label, so ``handler`` must be idempotent. ``state_partitions`` overrides
    the session's shuffle partition count, for state that is much smaller than its input.
    In append ``mode``, the stream must be stateless and its batches are not cached.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if mode != "append":
            # Every partition must be computed for its state to be committed, even when a
            # replayed batch skips the write.
            batch_df.persist().count()
        try:
            handler(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    settings = dict(_STREAM_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session config on start; lock so it cannot pick up another's overrides.
    with _stream_start_lock, overriding(stream.sparkSession, settings):
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", (output / "_checkpoints" / name).path)
            .trigger(availableNow=True)
            .foreachBatch(handle_batch)
            .start()
        )
    query.awaitTermination()


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for use before any data has landed."""
    return literal_table(stream.sparkSession, [], stream.schema.toNullable().toDDL())


def backfill(
    df: DataFrame,
    split_by: Sequence[str],
    update_fn: UpdateFunction,
    output_dir: str | None,
    deliveries: int,
) -> DataFrame:
    """Land ``df`` in ``<output_dir>/landing/<update_fn>`` in deliveries, updating after each one.

    Rows are hash-partitioned, so deliveries are evenly sized and not in time order. An interrupted
    backfill resumes where it left off, and later updates can reuse the landing and output folders.
    """
    spark = df.sparkSession
    output = resolve_output_folder(spark, output_dir)
    pending, landing = (
        output / stage / update_fn.__name__ for stage in ("waiting", "landing")
    )
    if not pending.exists():
        delivery = pmod(xxhash64(*split_by), lit(deliveries))
        # One open writer per delivery lets a task skip sorting its rows before the write.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)
        }
        with _stream_start_lock, overriding(
            spark, writer_settings
        ), pending.staged() as staging_dir:
            df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
                staging_dir.path
            )

    landing.create()
    result = None
    for partition in pending.glob("delivery=*"):
        partition.move_to(landing / partition.name.replace("=", "-"))
        result = update_fn(spark, landing.path, output.path)
    return update_fn(spark, landing.path, output.path) if result is None else result
