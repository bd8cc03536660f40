"""Tests for feed loading, audit logging and failure recovery. Invalid records are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from feedlens.definitions import definition
from feedlens.feeds import CHRONIC, DEATHS, FEEDS, VACCINATION, Feed, Field
from feedlens.plans.ingestion import page_loads, record_loads
from feedlens.plans.ingestion.loader import Load
from feedlens.plans.ingestion.page_loads import daily_refresh, ingest_feeds
from feedlens.plans.ingestion.quality import reject_malformed
from feedlens.plans.ingestion.replay import replay_raw, find_runs_with_key
from feedlens.sources.tables import read_table
from feedlens.storage.loads import AppendTable
from feedlens.storage.tables import read_published
from feedlens.storage.warehouse import open_warehouse
from tests.building import AS_OF, death, page
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql, to_tuples

OUTCOME_COLUMNS = ("rows_fetched", "rows_inserted", "rows_failed", "status")


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_scenario_pages() -> list[dict]:
    mixed_records = [{"covid_19_deaths": "abc"}] * 2500
    mixed_records[10], mixed_records[1500] = "no object", {"flag": "x" * 11}
    mixed_records[20] = {"covid_19_deaths": "inf", "end_week": "not checked"}
    return [
        page([{"state": "A"}] * 2500, run_id=1),
        page(mixed_records[:1200], run_id=2),
        page(mixed_records[1200:], run_id=2, page_offset=1200),
        page([{}, {"end_week": "junk"}, {}], run_id=3),
        page([], run_id=4),
        page([{}], run_id=5, http_status=500),
        page([{}], run_id=6),
        page('{"error": true}', run_id=6, page_offset=1),
        page([{}], "unknown_feed", run_id=7),
    ]


@pytest.mark.parametrize(
    "batch_size, mixed_run, short_run",
    [(1000, (2500, 1498, 1002), (3, 0, 3)), (None, (2500, 2497, 3), (3, 2, 1))],
)
def test_ingest_reports_each_run_status(
    spark, tables, output_dir, batch_size, mixed_run, short_run
):
    audit_df = ingest_feeds(
        spark, tables(feed_pages=make_scenario_pages()), output_dir, batch_size
    )
    assert to_tuples(audit_df.orderBy("run_id").select(*OUTCOME_COLUMNS)) == [
        (2500, 2500, 0, "SUCCESS"),
        (*mixed_run, "PARTIAL"),
        (*short_run, "PARTIAL"),
        (0, 0, 0, "NO_DATA"),
        (0, 0, 0, "NO_DATA"),
        (0, 0, 0, "FAILED"),
    ]
    for row in page_loads.reconcile_runs(open_warehouse(spark, output_dir)).collect():
        assert row.rows_inserted == row.stored_rows == row.distinct_ids


def test_audit_log_records_counts_and_run_metadata(spark, data_dir):
    audit_df = ingest_feeds(spark, data_dir)
    counts_df = audit_df.select("feed_name", "run_id", *OUTCOME_COLUMNS)
    assert_matches_sql(counts_df, definition("run_status"), data_dir)
    endpoints_sql = (
        "SELECT run_id, feed_name, min(source_endpoint) FROM feed_pages GROUP BY ALL"
    )
    assert set(to_tuples(audit_df.select(audit_df.columns[:3]))) <= set(
        to_tuples(run_sql(endpoints_sql, data_dir))
    )
    for row in audit_df.collect():
        assert row.started_at <= row.completed_at
        assert bool(row.error_message) == (row.status in ("NO_DATA", "FAILED"))
        assert (row.error_message == "No records returned from API") == (
            row.status == "NO_DATA"
        )


def test_ids_increase_across_incremental_loads(spark, tables, output_dir):
    pages = [
        page([{}] * 3, run_id=run, page_offset=offset)
        for run in (2, 1, 4, 3)
        for offset in (3, 0)
    ]
    ingest_feeds(spark, tables(feed_pages=pages[:4]), output_dir, feeds=[DEATHS])
    ingest_feeds(spark, tables(feed_pages=pages), output_dir, feeds=[DEATHS])
    warehouse = open_warehouse(spark, output_dir)
    stored_df = warehouse.facts(DEATHS).read().orderBy("id").select("run_id", "src_pos")
    assert to_tuples(stored_df) == [
        (run, position) for run in (1, 2, 3, 4) for position in range(6)
    ]
    assert to_tuples(warehouse.audit.read().orderBy("id").select("run_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_ingest_skips_runs_already_in_history(spark, tables, tmp_path, output_dir):
    input_dir = tables(feed_pages=[page([{}])])
    history_dir = str(tmp_path / "earlier")
    ingest_feeds(spark, input_dir, history_dir, feeds=[DEATHS])
    open_warehouse(spark, output_dir, history_dir=history_dir)
    assert ingest_feeds(spark, input_dir, output_dir, feeds=[DEATHS]).count() == 1
    assert read_table(spark, output_dir, DEATHS.table).count() == 1


@pytest.mark.parametrize(
    "stop_before", ["raw_covid_deaths", "quarantine", "load_audit"]
)
def test_restart_after_crash_is_idempotent(
    spark, tables, output_dir, monkeypatch, stop_before
):
    class SimulatedCrash(BaseException):
        pass

    def failing_append(table, *args, original_append=AppendTable.append):
        if table.name == stop_before:
            raise SimulatedCrash
        original_append(table, *args)

    pages = [page([{}, {}, 5], run_id=run) for run in (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendTable, "append", failing_append)
        ingest_feeds(spark, tables(feed_pages=pages[:1]), output_dir, feeds=[DEATHS])

    # A second run has landed by the time the job restarts.
    input_dir = tables(feed_pages=pages)
    ingest_feeds(spark, input_dir, output_dir)
    warehouse = open_warehouse(spark, output_dir)
    expected = [(run, "covid_deaths", 1, "PARTIAL", 2, 2, 2) for run in (1, 2)]
    assert_rows_equal(page_loads.reconcile_runs(warehouse), expected)
    assert warehouse.facts(DEATHS).read().select("id").distinct().count() == 4
    assert_rows_equal(
        warehouse.quarantine.read().select("run_id", "src_pos"), [(1, 2), (2, 2)]
    )

    mtimes_after_restart = get_file_mtimes(output_dir)
    ingest_feeds(spark, input_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_after_restart


def test_feed_failure_does_not_block_other_feeds(
    spark, tables, output_dir, monkeypatch
):
    def failing_store(load, *args, original_store=Load.store):
        if load.feed is CHRONIC:
            raise OSError("disk full")
        original_store(load, *args)

    input_dir = tables(feed_pages=[page([{}], feed.name) for feed in FEEDS])
    with monkeypatch.context() as patch:
        patch.setattr(Load, "store", failing_store)
        audit_df = ingest_feeds(spark, input_dir, output_dir)
    expected = [
        ("covid_deaths", "SUCCESS", None),
        ("chronic_disease", "FAILED", "OSError: disk full"),
        ("vaccination", "SUCCESS", None),
    ]
    assert_rows_equal(audit_df.select("feed_name", "status", "error_message"), expected)

    retry_audit_df = ingest_feeds(spark, input_dir, output_dir).select(
        "feed_name", "status", "error_message"
    )
    assert_rows_equal(retry_audit_df, [*expected, ("chronic_disease", "SUCCESS", None)])


def test_new_feed_requires_only_a_feed_definition(spark, tables, output_dir):
    beds_feed = Feed(
        "beds",
        "https://feeds.example/beds",
        "bed_records",
        (Field("n", "int", "in_use"),),
    )
    input_dir = tables(feed_pages=[page([{"in_use": "1,200"}], "beds")])
    ingest_feeds(spark, input_dir, output_dir, feeds=[beds_feed])
    assert_rows_equal(
        open_warehouse(spark, output_dir).facts(beds_feed).read().select("n"), [(1200,)]
    )


def test_quarantine_stores_raw_record_and_all_rejection_reasons(
    spark, tables, output_dir
):
    invalid_record = {"end_week": "soon", "flag": "x" * 11, "covid_19_deaths": "3e9"}
    input_dir = tables(
        deaths_records=[{"state": "A"}, invalid_record],
        vaccination_records=[{"mmwr_week": "inf"}],
    )
    record_loads.load_with_quarantine(spark, input_dir, output_dir)
    quarantined_rows = sorted(
        open_warehouse(spark, output_dir).quarantine.read().collect()
    )
    assert [
        (row.src_pos, json.loads(row.record), row.reasons) for row in quarantined_rows
    ] == [
        (
            1,
            invalid_record,
            ["end_week:bad_date", "covid_19_deaths:out_of_range", "flag:too_long"],
        ),
        (0, {"mmwr_week": "inf"}, ["infinite_number"]),
    ]
    assert_rows_equal(
        read_table(spark, output_dir, DEATHS.table).select("state"), [("A",)]
    )


def test_malformed_records_are_rejected_with_raw_text(spark, tables, output_dir):
    input_dir = tables(feed_pages=[page('[{}, "text", {"covid_19_deaths": "-inf"}]')])
    reject_malformed(spark, input_dir, output_dir)
    assert_rows_equal(
        read_published(spark, output_dir, "malformed_records").select(
            "record", "reason"
        ),
        [('"text"', "not_object"), ('{"covid_19_deaths":"-inf"}', "infinite_number")],
    )


def test_find_runs_with_key_matches_only_top_level_keys(spark, tables):
    bodies = [
        '[{"unit":null}]',
        r'[{"\u0075nit":1}]',
        '[{"a":{"unit":1}}]',
        '["unit"]',
        "[{}]",
    ]
    input_dir = tables(
        feed_pages=[page(body, run_id=run) for run, body in enumerate(bodies)]
    )
    assert_rows_equal(
        find_runs_with_key(read_table(spark, input_dir, "feed_pages"), DEATHS, "unit"),
        [(0,), (1,)],
    )


def test_replay_replaces_only_affected_runs(spark, tables, output_dir):
    records_by_run = {
        1: [{"datavaluunit": "%"}],
        2: [
            {"datavalueunit": "cases"},
            {"datavaluunit": "%", "datavalueunit": "ignored"},
        ],
        3: [{"datavalueunit": "x" * 51}, {}],
    }
    input_dir = tables(
        feed_pages=[
            page(body, CHRONIC.name, run_id=run) for run, body in records_by_run.items()
        ]
    )
    ingest_feeds(spark, input_dir, output_dir, feeds=[CHRONIC])
    mtimes_after_load = get_file_mtimes(output_dir)

    replayed_df = replay_raw(spark, input_dir, output_dir).select(
        "run_id", "data_value_unit"
    )
    assert_rows_equal(replayed_df, [(1, "%"), (2, "cases"), (2, "%")])
    assert read_table(spark, output_dir, CHRONIC.table).count() == 3
    mtimes_after_replay = get_file_mtimes(output_dir)
    assert mtimes_after_load.items() <= mtimes_after_replay.items()

    replay_raw(spark, input_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_after_replay


def test_daily_refresh_reports_include_existing_and_new_rows(spark, tables, output_dir):
    input_dir = tables(
        raw_covid_deaths=[death(30, id=2**40)],
        feed_pages=[page([{"state": "B", "covid_19_deaths": 70}])],
    )
    input_mtimes = get_file_mtimes(input_dir)
    for new_record_count in (1, 0):
        health_df = daily_refresh(spark, input_dir, output_dir).filter(
            "feed_name = 'covid_deaths'"
        )
        assert_rows_equal(
            health_df, [("covid_deaths", 2, new_record_count, 1, 1, 0, 1, 0, 100.0)]
        )
    report_df = read_published(spark, f"{output_dir}/reports", "deaths_by_state")
    assert_rows_equal(report_df, [("B", 70, 1, 70.0), ("A", 30, 2, 30.0)])
    stored_df = (
        read_table(spark, output_dir, DEATHS.table).orderBy("id").select("state")
    )
    assert to_tuples(stored_df) == [("A",), ("B",)]
    assert get_file_mtimes(input_dir) == input_mtimes


def test_append_adds_rows_after_existing_ids(spark, data_dir):
    existing_rows = to_tuples(read_table(spark, data_dir, VACCINATION.table))
    stored_df = record_loads.append_rows(spark, data_dir)
    new_df = stored_df.filter("run_id IS NOT NULL")
    assert_rows_equal(
        stored_df.filter("run_id IS NULL").drop("run_id", "src_pos"), existing_rows
    )
    assert_matches_sql(
        new_df.drop("id", "ingested_at"), definition("loaded_vaccination"), data_dir
    )
    assert new_df.filter(
        new_df["id"] <= max((row[0] for row in existing_rows), default=0)
    ).isEmpty()


def test_append_adds_audit_rows_after_existing_ids(spark, data_dir):
    existing_rows = to_tuples(read_table(spark, data_dir, "load_audit").orderBy("id"))
    audit_df = record_loads.append_with_audit(spark, data_dir)
    assert (
        to_tuples(audit_df.drop("run_id").orderBy("id"))[: len(existing_rows)]
        == existing_rows
    )
    assert audit_df.count() == audit_df.select("id").distinct().count()
    counts_df = audit_df.filter("run_id IS NOT NULL").select(
        "feed_name", "run_id", *OUTCOME_COLUMNS[:3]
    )
    assert_matches_sql(counts_df, definition("load_counts"), data_dir)


def test_assigned_ids_exceed_existing_max_and_follow_load_order(spark, data_dir):
    rows = sorted(to_tuples(record_loads.stamp_rows(spark, data_dir, AS_OF)))
    positions = to_tuples(
        run_sql("SELECT run_id, src_pos FROM deaths_records", data_dir)
    )
    [(max_id,)] = to_tuples(run_sql("SELECT max(id) FROM raw_covid_deaths", data_dir))
    assert [row[1:3] for row in rows] == sorted(positions)
    assert all(row[3] == AS_OF for row in rows)
    assert all(
        n == 1 and row_id > max_id for row_id, n in Counter(r[0] for r in rows).items()
    )
