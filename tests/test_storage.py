"""Tests that writes are atomic, idempotent and non-destructive."""

from itertools import count, pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from feedlens.checkpoints import CHECKPOINT_SETTING
from feedlens.feeds import DEATHS
from feedlens.sources.tables import literal_table, read_table
from feedlens.storage.folders import Folder, resolve_output_folder, scratch_folder
from feedlens.storage.loads import AppendTable
from feedlens.storage.tables import KeyedTable, PublishedTable
from feedlens.storage.warehouse import open_warehouse
from tests.building import death
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, "id bigint, run_id bigint")


@pytest.fixture
def root(spark, output_dir):
    return Folder(spark, output_dir)


@pytest.fixture
def log(root):
    table = AppendTable(root, "log", {"id": "bigint", "run_id": "bigint"})
    table.create()
    return table


def make_failing_df(spark):
    failing_col = when(col("id") == 7, raise_error("stopped")).otherwise(col("id"))
    return spark.range(8, numPartitions=8).withColumn("run_id", failing_col)


def test_append_is_idempotent_per_label(log, rows):
    for label, row in [("a", (1, 1)), ("b", (2, 1)), ("a", (3, 1))]:
        log.append(rows(row), label)
    assert_rows_equal(log.read(), [(1, 1), (2, 1)])


def test_failed_append_commits_no_rows(spark, log, output_dir):
    with pytest.raises(Exception, match="stopped"):
        log.append(make_failing_df(spark), "a")
    assert_rows_equal(log.read(), [])
    assert not log.loads()


def test_last_id_skips_empty_loads(log, rows):
    assert log.last_id() == 0
    log.append(rows((5, 1), (9, 1)), "z")
    log.append(rows(), "a")
    assert log.last_id() == 9


def test_replacing_runs_preserves_other_runs_and_later_loads(log, rows):
    log.append(rows((1, 1), (2, 2), (3, 3)), "first")
    log.append(
        rows((4, 2)), "fix", rows((0, 2), (0, 3)).withColumn("feed_name", lit("f"))
    )
    log.append(rows((5, 3)), "after")
    assert_rows_equal(log.read(), [(1, 1), (4, 2), (5, 3)])


def test_failed_replace_preserves_previous_version(spark, root, rows):
    table = PublishedTable(root, "result")
    table.replace(rows((1, 1)))
    table.replace(rows((2, 2)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_df(spark))
    assert_rows_equal(spark.read.parquet(table.folder.path), [(2, 2)])
    (archived_version,) = root.glob("_retired/result/*")
    assert_rows_equal(archived_version.read(), [(1, 1)])


@pytest.mark.parametrize("renames", range(5))
def test_table_stays_consistent_when_any_rename_fails(
    spark, root, rows, monkeypatch, renames
):
    def failing_move_to(folder, target, original_move_to=Folder.move_to):
        if next(rename_counter) == renames:
            raise OSError("stopped")
        original_move_to(folder, target)

    table = KeyedTable(
        root, "result", {"id": "bigint", "run_id": "bigint"}, ["id"], col("id")
    )
    table.upsert(rows((1, 1), (2, 1)))
    rename_counter = count()
    monkeypatch.setattr(Folder, "move_to", failing_move_to)
    with pytest.raises(OSError, match="stopped"):
        table.upsert(rows((1, 2), (2, 2)))
    assert_rows_equal(spark.read.parquet(table.folder.path).select("id"), [(1,), (2,)])
    assert_rows_equal(table.read().select("run_id"), [(2 if renames else 1,)] * 2)


def test_read_completes_interrupted_swap(root, rows):
    table = PublishedTable(root, "result")
    table.replace(rows((1, 1)))
    (root / "_ready-result").store(rows((2, 2)))
    table.retire(table.folder)
    assert_rows_equal(table.read(), [(2, 2)])


def test_upsert_overwrites_by_key_for_table_and_parquet_readers(spark, root, rows):
    schema = {"id": "bigint", "run_id": "bigint"}
    expected = {}
    table = KeyedTable(root, "result", schema, ["id"], col("id") % 2)
    assert_rows_equal(table.read(), [])
    for changes in [{}, {1: 1, 2: 1}, {2: None}, {3: 3, 1: 3}, {}, {1: 5}]:
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
        assert_rows_equal(
            spark.read.parquet(table.folder.path).drop("part"), list(expected.items())
        )
    assert_rows_equal(table.read(near=rows((1, 0))), [(1, 5), (3, 3)])


def test_scratch_folder_is_deleted_on_exit(spark, rows):
    with scratch_folder(spark) as folder:
        assert folder.store(rows((1, 1))).count() == 1
    assert not folder.exists()


def test_history_is_linked_and_not_copied(spark, tables, output_dir):
    history_dir = tables(raw_covid_deaths=[death(4, id=70)])
    open_warehouse(spark, output_dir, history_dir=history_dir)
    assert read_table(spark, output_dir, DEATHS.table).count() == 1
    assert open_warehouse(spark, output_dir).facts(DEATHS).last_id() == 70
    assert not list(Path(output_dir).rglob("part-*"))


def test_history_links_can_be_chained(spark, tables, tmp_path):
    directories = [
        tables(raw_covid_deaths=[death(4, id=70)]),
        str(tmp_path / "1"),
        str(tmp_path / "2"),
    ]
    for history_dir, warehouse_dir in pairwise(directories):
        fact_table = open_warehouse(
            spark, warehouse_dir, history_dir=history_dir
        ).facts(DEATHS)
    assert (fact_table.read().count(), fact_table.last_id()) == (1, 70)


def test_open_warehouse_rejects_plain_parquet_tables(spark, tables):
    with pytest.raises(ValueError, match="plain Parquet"):
        open_warehouse(spark, tables())


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert spark.conf.get(CHECKPOINT_SETTING) in first.path and first != second


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        resolve_output_folder(SimpleNamespace(sparkContext=context, conf={}))
