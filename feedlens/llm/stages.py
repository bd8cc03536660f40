"""Materialise intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import overriding
from feedlens.storage.folders import Folder, resolve_output_folder, scratch_folder

Store = Callable[[DataFrame], DataFrame]

_MATERIALISE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are held off-heap twice: in the executor and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def materialise(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` (by default a new shared folder) and return the written table.

    Spark only optimises a skewed join when both sides come directly from a shuffle, so
    materialise an aggregate before joining it back to its source rows.
    """
    with overriding(df.sparkSession, _MATERIALISE_CONF):
        return (folder or resolve_output_folder(df.sparkSession)).store(df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialise`` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda df: materialise(df, folder / uuid4().hex)
