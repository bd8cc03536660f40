"""Read the warehouse and landing tables."""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.feeds import DEATHS, FEEDS, Feed
from feedlens.schemas import (
    QUARANTINE,
    QUARANTINE_TABLE,
    TABLES,
    to_ddl,
    records_schema,
)
from feedlens.storage.folders import Folder
from feedlens.storage.loads import AppendTable


def read_table(
    spark: SparkSession, data_dir: str, name: str = DEATHS.table
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return AppendTable(Folder(spark, data_dir), name, TABLES[name]).read()


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records, adding ``part`` and ``part_index`` to distinguish duplicates."""
    table = AppendTable(
        Folder(spark, data_dir), feed.records_table, records_schema(feed)
    )
    path_hash = xxhash64("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return table.read(path_hash.alias("part"), row_index.alias("part_index"))


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` with the table's declared schema.

    A large backlog is split into several micro-batches, so a failure does not lose all progress.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.options(recursiveFileLookup=True, maxBytesPerTrigger=2**40).parquet(
        landing_dir
    )


def read_batch_files(files: DataFrame, landing_dir: str, table: str) -> DataFrame:
    """Read the landed files listed in a micro-batch's ``file_path`` column.

    Filters are not pushed down to a micro-batch's own scan. A separate batch read lets each feed
    skip the files and row groups of other feeds.
    """
    paths = [path for (path,) in files.select("file_path").distinct().collect()]
    reader = files.sparkSession.read.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(landing_dir).where(col("_metadata.file_path").isin(paths))


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view of the same name."""
    for name, schema in {**TABLES, QUARANTINE_TABLE: QUARANTINE}.items():
        table = AppendTable(Folder(spark, data_dir), name, schema)
        if table.exists():
            table.read().createOrReplaceTempView(name)


def union_feeds(
    build_df: Callable[[Feed], DataFrame], feed_column: str = "feed_name"
) -> DataFrame:
    """Union the results of ``build_df`` for all feeds, with the feed name as the first column."""
    dfs = (
        build_df(feed).select(lit(feed.name).alias(feed_column), "*") for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, dfs)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from ``rows``, using Arrow to avoid a Python worker on each scan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
