"""Report model error metrics on a held-out test set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from feedlens.storage.tables import publish_table

logger = logging.getLogger(__name__)


def report_errors(
    test_df: DataFrame,
    model: Column,
    baseline: Column,
    table_name: str,
    output_dir: str | None,
) -> None:
    """Publish and log aggregate error metrics for a model and its baseline."""
    metrics = test_df.agg(
        count("*").alias("n_rows"),
        model.alias("model_error"),
        baseline.alias("baseline_error"),
    )
    stored = publish_table(metrics, table_name, output_dir)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", table_name, stored.first().asDict())
