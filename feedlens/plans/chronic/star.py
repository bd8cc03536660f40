"""Export the chronic-disease table as a star schema for dashboard tools."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, xxhash64

from feedlens.concurrency import map_concurrently
from feedlens.feeds import CHRONIC
from feedlens.sources.tables import read_table
from feedlens.storage.folders import Folder, resolve_output_folder
from feedlens.storage.tables import PublishedTable

DIMENSIONS = {
    "indicator": (
        "category",
        "topic",
        "question",
        "data_value_type",
        "data_value_unit",
    ),
    "place": ("location_abbr", "location_desc"),
}

_HASH_SEEDS = range(5)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension table."""


def _hashed_key(dimension: str, seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = DIMENSIONS[dimension]
    return xxhash64(lit(seed), *columns, *(col(name).isNull() for name in columns))


def _write_star_schema(rows: DataFrame, folder: Folder, seed: int) -> None:
    keys = {name: _hashed_key(name, seed).alias(f"{name}_key") for name in DIMENSIONS}
    tables = {
        "fact": rows.select("*", *keys.values()).drop(*chain(*DIMENSIONS.values()))
    }
    for name, columns in DIMENSIONS.items():
        tables[name] = rows.select(*columns).distinct().select(keys[name], "*")

    def write_table(name: str) -> DataFrame:
        return (folder / name).store(tables[name])

    stored = dict(zip(tables, map_concurrently(folder.spark, write_table, tables)))

    def check_referential_integrity(name: str) -> None:
        key = f"{name}_key"
        foreign_keys = stored["fact"].select(key).distinct()
        matches = foreign_keys.join(stored[name].groupBy(key).count(), key, "left")
        if not matches.filter(~col("count").eqNullSafe(1)).isEmpty():
            raise ReferentialIntegrityError(
                f"Some facts do not find exactly one row under their {key}"
            )

    map_concurrently(folder.spark, check_referential_integrity, DIMENSIONS)


def _publish_star_schema(rows: DataFrame, star: PublishedTable) -> None:
    """Publish the star schema, retrying with a new seed on a hash collision.

    Collisions can occur with billions of distinct dimension rows.
    """
    for seed in _HASH_SEEDS:
        try:
            with star.new_version() as staging:
                _write_star_schema(rows, staging, seed)
            return
        except ReferentialIntegrityError:
            if seed == _HASH_SEEDS[-1]:
                raise


def chronic_star_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables ``fact``, ``indicator`` and ``place``, and summarise each indicator.

    Surrogate keys are hashes of the dimension attributes, so the fact table needs no join or
    shuffle. The three tables are published atomically after checking that every fact row matches
    exactly one row in each dimension.
    """
    star = PublishedTable(resolve_output_folder(spark, output_dir), "chronic_star")
    _publish_star_schema(read_table(spark, data_dir, CHRONIC.table), star)
    indicator_stats = (
        (star.current() / "fact")
        .read()
        .groupBy("indicator_key")
        .agg(
            count("*").alias("n_facts"),
            count_distinct("place_key").alias("n_places"),
            F.sum(col("data_value").cast("decimal(38,8)")).alias("value_sum"),
        )
    )
    return (star.current() / "indicator").read().join(indicator_stats, "indicator_key")
