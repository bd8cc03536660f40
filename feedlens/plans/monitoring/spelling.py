"""Detect inconsistent label spellings, which split groups in reports that match text exactly."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, min_by, struct

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import Feed
from feedlens.functions.predicates import all_not_null
from feedlens.sources.tables import union_feeds, read_table


def _normalize_labels(spellings: pa.Array) -> pa.Array:
    # Spark needs a collation to ignore Unicode form, which makes grouping many times slower.
    return pc.utf8_lower(pc.utf8_normalize(pc.utf8_trim_whitespace(spellings), "NFKD"))


def find_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label variants that differ only in case, surrounding whitespace or Unicode form.

    Scans all string columns of the fact tables. Each variant is returned with its row count and
    its canonical ``usual_spelling``: the most frequent one, with ties broken by ascending order.
    """

    def count_spellings(feed: Feed) -> DataFrame:
        string_columns = [
            field.name for field in feed.fields if field.dtype == "string"
        ]
        return (
            read_table(spark, data_dir, feed.table)
            .unpivot([], string_columns, "column_name", "spelling")
            .filter(all_not_null("spelling"))
            .groupBy("column_name", "spelling")
            .agg(count("*").alias("n_rows"))
        )

    label_keys = ["table_name", "column_name", "label"]
    normalize_udf = arrow_udf(_normalize_labels, "string")
    spelling_counts = union_feeds(count_spellings, "table_name")
    spellings = truncate_lineage(
        spelling_counts.withColumn("label", normalize_udf("spelling"))
    )
    canonical = spellings.groupBy(label_keys).agg(
        min_by("spelling", struct(-col("n_rows"), "spelling")).alias("usual_spelling"),
        F.max("n_rows").alias("usual_rows"),
    )
    variants = spellings.join(canonical, label_keys).filter(
        col("spelling") != col("usual_spelling")
    )
    return variants.drop("label")
