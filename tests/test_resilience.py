"""Tests for recovery from executor loss and for running streams concurrently."""

import pytest

from feedlens.catalog import jobs
from feedlens.concurrency import map_concurrently
from feedlens.definitions import definition
from feedlens.storage.folders import Folder
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.executorId()
    )
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_state_burden",
        "merge_death_revisions",
        "place_identity_groups",
        "prevalence_percentiles",
        "replay_raw",
        "stream_distinct_chronic",
        "stream_weekly_deaths",
    ],
)
def test_job_recovers_from_executor_loss_before_writes_and_collect(
    spark, awkward_dir, monkeypatch, name
):
    def staged_after_executor_loss(folder, original_staged=Folder.staged):
        simulate_executor_loss(spark)
        return original_staged(folder)

    monkeypatch.setattr(Folder, "staged", staged_after_executor_loss)
    result_df = jobs()[name](spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, definition(name), awkward_dir)


def test_concurrent_streams_leave_shuffle_partitions_unchanged(spark, awkward_dir):
    def run_and_verify(name):
        assert_matches_sql(
            jobs()[name](spark, awkward_dir), definition(name), awkward_dir
        )

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    map_concurrently(
        spark, run_and_verify, ["stream_feed_health", "stream_distinct_chronic"]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
