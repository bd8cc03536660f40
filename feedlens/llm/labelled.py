"""Quality label cleaning, holdout splitting and bounded sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with ``quality`` 0 (poor) or 1 (good). Conflicts become 0."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )


def is_held_out() -> Column:
    """Return true for the deterministic 20% of ids held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows deterministically, using a hash of ``doc_id``."""
    sample_key = pmod(xxhash64("doc_id"), lit(max(df.count(), 1)))
    return (
        df.filter(sample_key < 2 * max_rows + 64)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
