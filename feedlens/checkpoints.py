"""Checkpoint intermediate results to storage shared by all executors."""

import tempfile
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        if not sc.getCheckpointDir():
            shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not shared_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="feedlens-"))
        return sc.getCheckpointDir()


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
