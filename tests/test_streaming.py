"""Tests for streaming jobs across micro-batches, failures and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.definitions import definition
from feedlens.feeds import DEATHS
from feedlens.storage.folders import Folder
from feedlens.storage.tables import KeyedTable
from feedlens.storage.warehouse import open_warehouse
from feedlens.streaming.chronic import update_distinct_chronic
from feedlens.streaming.deaths import update_weekly_deaths
from feedlens.streaming.health import update_feed_health
from feedlens.streaming.ingest import update_warehouse
from feedlens.streaming.vaccination import (
    stream_dose_increments,
    update_dose_increments,
    update_vaccination_progress,
)
from tests.building import death, make_rows, page, week_end_date, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal

DOSE_COLUMNS = "id location date administered_dose1"
RUN = {"feed_name": "f", "completed_at": datetime(2021, 3, 14, 2, 30)}

# Per stream: source table, two input batches, and expected values of selected columns after both.
CASES = {
    update_warehouse: (
        "feed_pages",
        [page([{}], page_id=1)],
        [page([{}, 5, {}], page_id=2, page_offset=1)],
        {("page_id", "rows_inserted", "rows_failed"): [(1, 1, 0), (2, 2, 1)]},
    ),
    update_weekly_deaths: (
        "raw_covid_deaths",
        [death(5, id=1, age_group="young"), death(7, id=2, age_group="old")],
        [
            death(6, id=0, age_group="young", data_as_of=week_end_date(9)),
            death(99, id=4, age_group="old", data_as_of=None),
        ],
        {("n_cells", "deaths", "latest_release"): [(2, 13, week_end_date(9))]},
    ),
    update_distinct_chronic: (
        "chronic_records",
        make_rows("topic", [("a",), ("a",), (None,)]),
        make_rows("topic", [("a",), ("",), ("",), (None,)]),
        {("topic",): [("a",), ("",), (None,)]},
    ),
    update_vaccination_progress: (
        "raw_vaccination",
        make_rows("location series_complete", [("A", 9), ("B", 5)]),
        make_rows("location series_complete", [("A", 1), ("C", 20)]),
        {("location", "vaccination_rank"): [("C", 1), ("A", 2), ("B", 3)]},
    ),
    update_dose_increments: (
        "raw_vaccination",
        make_rows(
            DOSE_COLUMNS,
            [
                (5, "A", week_end_date(1), 10),
                (6, "A", week_end_date(3), 40),
                (7, "A", week_end_date(4), 45),
            ],
        ),
        make_rows(
            DOSE_COLUMNS,
            [(8, "A", week_end_date(2), 50), (1, "A", week_end_date(4), 0)],
        ),
        {
            ("date", "new_doses"): [
                (week_end_date(1), None),
                (week_end_date(2), 40),
                (week_end_date(3), -10),
                (week_end_date(4), 5),
            ]
        },
    ),
    update_feed_health: (
        "load_audit",
        [{**RUN, "status": "SUCCESS"}],
        [{**RUN, "status": "FAILED"}],
        {("n_runs", "n_success", "n_failed"): [(2, 1, 1)] * 7},
    ),
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize("update", CASES)
@pytest.mark.parametrize("stop_after_write", [False, True])
def test_failed_stream_restarts_without_data_loss_or_duplicates(
    spark, landing, output_dir, monkeypatch, update, stop_after_write
):
    def failing_move_to(staging_folder, target, original_move_to=Folder.move_to):
        if stop_after_write:
            original_move_to(staging_folder, target)
        raise OSError("stopped")

    table, first_batch, second_batch, expected = CASES[update]
    write_table(landing / "1.parquet", table, first_batch)
    update(spark, str(landing), output_dir)
    write_table(landing / "2.parquet", table, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "move_to", failing_move_to)
        update(spark, str(landing), output_dir)

    # The first call completes the interrupted batch, and the second finds no new data.
    for _ in range(2):
        for columns, rows in expected.items():
            assert_rows_equal(
                update(spark, str(landing), output_dir).select(*columns), rows
            )
    if update is update_warehouse:
        warehouse = open_warehouse(spark, output_dir)
        assert_rows_equal(
            warehouse.facts(DEATHS).read().select("src_pos"), [(0,), (1,), (3,)]
        )
        assert_rows_equal(
            warehouse.quarantine.read().select("src_pos", "reasons"),
            [(2, ["not_object"])],
        )


def test_dose_increments_match_sql_across_many_small_batches(spark, awkward_dir):
    increments_df = stream_dose_increments(spark, awkward_dir, deliveries=8)
    assert_matches_sql(increments_df, definition("stream_dose_increments"), awkward_dir)


def test_backfill_is_idempotent_and_supports_incremental_updates(
    spark, tables, output_dir
):
    table, first_batch, second_batch, expected = CASES[update_dose_increments]
    input_dir = tables(**{table: first_batch})
    for _ in range(2):
        assert stream_dose_increments(
            spark, input_dir, output_dir, deliveries=2
        ).count() == len(first_batch)
    landing_dir = Path(output_dir, "landing", "update_dose_increments")
    write_table(landing_dir / "later.parquet", table, second_batch)
    for columns, rows in expected.items():
        assert_rows_equal(
            update_dose_increments(spark, str(landing_dir), output_dir).select(
                *columns
            ),
            rows,
        )


def test_late_record_touches_only_its_own_and_adjacent_partitions(
    spark, landing, output_dir, monkeypatch
):
    def spy_read(table, near=None, original_read=KeyedTable.read):
        df = original_read(table, near)
        if near and table.folder.name == "dose_increments":
            scanned_partitions.update(
                Path(file).parent.name for file in df.inputFiles()
            )
        return df

    def list_data_files() -> set[Path]:
        return set(Path(output_dir, "dose_increments").rglob("*.parquet"))

    weeks = (1, 15, 30, 70, 85, 100)
    history = [
        (n, location, week_end_date(n), n) for n in weeks for location in "ABCDEFGH"
    ]
    write_table(
        landing / "1.parquet", "raw_vaccination", make_rows(DOSE_COLUMNS, history)
    )
    update_dose_increments(spark, str(landing), output_dir)
    files_before = list_data_files()
    scanned_partitions = set()
    monkeypatch.setattr(KeyedTable, "read", spy_read)

    write_table(
        landing / "2.parquet",
        "raw_vaccination",
        make_rows(DOSE_COLUMNS, [(0, "A", week_end_date(45), 40)]),
    )
    result_df = update_dose_increments(spark, str(landing), output_dir).filter(
        "location = 'A'"
    )
    increments = [row.new_doses for row in result_df.orderBy("date").collect()]
    assert increments == [None, 14, 15, 10, 30, 15, 15]
    assert len(files_before) > 12 and len(scanned_partitions) == 2
    assert (
        len(files_before - list_data_files()) == 1
        and len(list_data_files() - files_before) == 2
    )
