"""Entity resolution for location codes and names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import CHRONIC
from feedlens.functions.predicates import all_not_null
from feedlens.operators.components import connected_components
from feedlens.sources.tables import read_table
from feedlens.storage.tables import publish_table

CODE, NAME = "location_abbr", "location_desc"


def _count_code_name_pairs(indicators: DataFrame) -> DataFrame:
    non_null_rows = indicators.filter(all_not_null(CODE, NAME))
    return non_null_rows.groupBy(CODE, NAME).agg(count("*").alias("n_rows"))


def _most_frequent(column: str) -> Column:
    return min_by(column, struct(-col("n_rows"), column))


def get_most_frequent_codes(indicators: DataFrame) -> DataFrame:
    """Return the most frequent ``location`` code per ``state``, using the smallest code on ties."""
    by_name = _count_code_name_pairs(indicators).groupBy(col(NAME).alias("state"))
    return by_name.agg(_most_frequent(CODE).alias("location"))


def build_crosswalk(indicators: DataFrame) -> DataFrame:
    """Map each (code, name) pair to its place's canonical code, canonical name and pair count."""
    pairs = truncate_lineage(
        _count_code_name_pairs(indicators.filter((col(CODE) != "") & (col(NAME) != "")))
    )
    # Connect codes that share a name through the smallest code, giving one edge per pair.
    anchors = pairs.groupBy(NAME).agg(F.min(CODE).alias("anchor"))
    components = connected_components(pairs.join(anchors, NAME).select(CODE, "anchor"))
    resolved = pairs.join(
        components.withColumnRenamed("node", CODE), CODE, "left"
    ).select(*pairs.columns, coalesce("component", CODE).alias("place_code"))
    places = (
        resolved.groupBy("place_code", NAME)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_pairs"))
        .groupBy("place_code")
        .agg(
            _most_frequent(NAME).alias("place_name"), F.sum("n_pairs").alias("n_pairs")
        )
    )
    return resolved.join(places, "place_code").select(
        *resolved.columns, "place_name", "n_pairs"
    )


def place_identity_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a crosswalk from former, current and misspelt codes and names to canonical places.

    Pairs resolve to the same place if shared codes or names connect them transitively. A place's
    smallest code and most frequent name are used as its canonical values.
    """
    crosswalk = build_crosswalk(read_table(spark, data_dir, CHRONIC.table))
    return publish_table(crosswalk, "place_crosswalk", output_dir)
