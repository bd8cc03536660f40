"""Warehouse tests for late-arriving pages, replay, rollback and publishing, on synthetic data."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlens.catalog import jobs
from feedlens.feeds import CHRONIC, DEATHS, VACCINATION
from feedlens.functions.calendar import utc_now
from feedlens.operators.validation import LoadValidation
from feedlens.plans.ingestion import upkeep
from feedlens.plans.ingestion.loader import Load
from feedlens.plans.ingestion.page_loads import ingest_feeds
from feedlens.plans.ingestion.record_loads import load_vaccination
from feedlens.plans.ingestion.replay import replay_raw
from feedlens.plans.monitoring.runs import audit_reconciliation
from feedlens.plans.reports.health import audit_summary, data_freshness
from feedlens.session import overriding
from feedlens.sources.tables import read_table
from feedlens.storage.loads import AppendTable
from feedlens.storage.warehouse import open_warehouse
from feedlens.streaming.ingest import incremental_ingest
from tests.building import (
    death,
    make_rows,
    page,
    make_prevalence_row,
    week_end_date,
    write_table,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.test_loading import get_file_mtimes


def read_parquet_rows(path: str, columns: str = "*") -> list[tuple]:
    """Read all Parquet files under a path with DuckDB, as an external reader would."""
    return duckdb.sql(
        f"SELECT {columns} FROM '{path}/**/*.parquet' ORDER BY ALL"
    ).fetchall()


def assert_reconciled(spark, warehouse_dir: str, n_runs: int) -> None:
    assert_rows_equal(
        audit_reconciliation(spark, warehouse_dir).select("difference"), [(0,)] * n_runs
    )


def test_late_page_updates_only_its_own_run(spark, tables, output_dir):
    initial_pages = [page([{}, {}, 5], run_id=run_id) for run_id in (1, 2, 3, 4)]
    late_bodies = {2: [{}, {}], 3: [{"end_week": "junk"}], 4: "{}"}
    ingest_feeds(spark, tables(feed_pages=initial_pages), output_dir, feeds=[DEATHS])
    warehouse = open_warehouse(spark, output_dir)
    run_1_snapshot = [
        to_tuples(table.read().filter("run_id = 1"))
        for table in warehouse.main_tables()
    ]

    pages = initial_pages + [
        page(body, run_id=run_id, page_offset=3) for run_id, body in late_bodies.items()
    ]
    audit_df = ingest_feeds(spark, tables(feed_pages=pages), output_dir, feeds=[DEATHS])
    assert_rows_equal(
        audit_df.select("run_id", "rows_fetched", "rows_inserted", "status"),
        [
            (1, 3, 2, "PARTIAL"),
            (2, 5, 4, "PARTIAL"),
            (3, 4, 0, "PARTIAL"),
            (4, 0, 0, "FAILED"),
        ],
    )
    assert run_1_snapshot == [
        to_tuples(table.read().filter("run_id = 1"))
        for table in warehouse.main_tables()
    ]
    assert warehouse.facts(DEATHS).read().select("id").distinct().count() == 6
    assert warehouse.quarantine.read().filter("run_id = 2").count() == 1
    assert_reconciled(spark, output_dir, 4)


def test_audit_log_reconciles_after_interruption_replay_and_compaction(
    spark, tables, output_dir
):
    pages = [
        page([{"datavalueunit": "%"}, {}, 5], feed.name) for feed in (CHRONIC, DEATHS)
    ]
    input_dir = tables(feed_pages=pages)
    warehouse = open_warehouse(spark, output_dir)
    Load(
        warehouse, LoadValidation(read_table(spark, input_dir, "feed_pages"), CHRONIC)
    ).store()
    for step, n_loads in [
        (ingest_feeds, 1),
        (replay_raw, 2),
        (upkeep.compact_warehouse, 1),
    ]:
        step(
            spark,
            output_dir if step is upkeep.compact_warehouse else input_dir,
            output_dir,
        )
        assert_reconciled(spark, output_dir, 2)
        summary_df = audit_summary(spark, output_dir).select(
            "total_runs", "total_rows_inserted"
        )
        assert_rows_equal(summary_df, [(1, 2)] * 2)
        assert warehouse.quarantine.read().count() == 2
        assert len(warehouse.facts(CHRONIC).loads()) == n_loads

    compacted_mtimes = get_file_mtimes(output_dir)
    ingest_feeds(spark, input_dir, output_dir)
    assert get_file_mtimes(output_dir) == compacted_mtimes


def test_streaming_ingest_reconciles_per_page(spark, tables, output_dir):
    pages = [page([{}]), page([{}, {}], page_offset=1)]
    incremental_ingest(spark, tables(feed_pages=pages), output_dir, deliveries=1)
    assert_reconciled(spark, output_dir, 2)


def test_duplicates_across_files_get_unique_ids_in_batch_order(spark, tmp_path):
    positions = [
        (run_id, src_pos)
        for src_pos in (2500, 0, 999, 0, 1000, -7, 2500)
        for run_id in (9, 3, 5)
    ]
    table_dir = tmp_path / "vaccination_records.parquet"
    table_dir.mkdir()
    for name in "abc":
        write_table(
            table_dir / f"{name}.parquet",
            table_dir.stem,
            make_rows("run_id src_pos", positions),
        )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = sorted(load_vaccination(spark, str(tmp_path)).collect())
    batches = [(row.run_id, row.src_pos // 1000) for row in rows]
    assert len({row.id for row in rows}) == 3 * len(positions) and rows[0].id > 0
    assert batches == sorted(batches)


def test_data_age_is_recomputed_on_each_action(spark, tables):
    report_df = data_freshness(
        spark, tables(raw_covid_deaths=[death(1, ingested_at=utc_now())])
    )
    first_age, second_age = (
        report_df.agg(F.max("data_age")).first()[0] for _ in range(2)
    )
    assert 0 < first_age < second_age < 600 * 10**6


@pytest.mark.parametrize(
    "job, table, n_rows",
    [
        ("run_all_reports", "deaths_by_state", 1),
        ("deaths_cube", "deaths_cube", 16),
        ("state_scorecard", "state_scorecard", 1),
        ("chronic_star_export", "chronic_star/place", 1),
    ],
)
def test_external_reader_sees_only_latest_output(
    spark, tables, output_dir, job, table, n_rows
):
    for state in ("old", "new"):
        input_dir = tables(
            raw_covid_deaths=[death(1, state=state, age_group="young")],
            raw_chronic_disease=[make_prevalence_row(state, "x", 1)],
        )
        jobs()[job](spark, input_dir, output_dir)
    rows = read_parquet_rows(f"{output_dir}/{table}")
    assert len(rows) == spark.read.parquet(f"{output_dir}/{table}").count() == n_rows
    assert "new" in str(rows) and "old" not in str(rows)


def test_publish_writes_each_current_row_once(spark, tables, output_dir):
    input_dir = tables(
        raw_chronic_disease=[make_prevalence_row("A", "x", "1.5")],
        raw_vaccination=make_rows(
            "location date mmwr_week",
            [("A", week_end_date(1), 1), ("B", week_end_date(30), 2)],
        ),
        load_audit=[{"rows_fetched": 10}],
        feed_pages=[page([{"datavalueunit": "%", "datavalue": "2"}, 5], CHRONIC.name)],
        vaccination_records=make_rows(
            "location date mmwr_week", [("A", str(week_end_date(1)), "7")]
        ),
    )
    input_mtimes = get_file_mtimes(input_dir)
    published_dir = f"{output_dir}/published"
    totals = {
        row[:2]: row[2:]
        for row in to_tuples(upkeep.publish_warehouse(spark, input_dir, output_dir))
    }
    assert len(totals) == 50 and get_file_mtimes(input_dir) == input_mtimes
    assert totals["raw_chronic_disease", "data_value"] == (2, 0, Decimal("3.5"))
    assert totals["raw_chronic_disease", "id"] == (2, 0, None)
    assert totals["raw_covid_deaths", "covid_19_deaths"] == (0, 0, None)
    assert totals["load_audit", "rows_fetched"] == (2, 0, 12)
    assert read_parquet_rows(
        f"{published_dir}/raw_chronic_disease", "data_value_unit"
    ) == [("%",), (None,)]
    assert read_parquet_rows(f"{published_dir}/current_vaccination", "mmwr_week") == [
        (2,),
        (7,),
    ]


def test_rollback_recovers_from_interruption_and_is_idempotent(
    spark, tables, output_dir, monkeypatch
):
    def fail_rewrite(table, df):
        raise OSError("stopped")

    timestamps = [datetime(2021, 1, 1, hour) for hour in range(6)]
    runs = [
        (VACCINATION.name, "FAILED", *timestamps[1:3]),
        (VACCINATION.name, None, *timestamps[4:]),
    ]
    input_dir = tables(
        load_audit=make_rows("feed_name status started_at completed_at", runs),
        raw_vaccination=[{"location": "X", "ingested_at": ts} for ts in timestamps],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(AppendTable, "rewrite", fail_rewrite)
        upkeep.roll_back_failed_runs(spark, input_dir, output_dir)
    assert read_table(spark, output_dir, VACCINATION.table).count() == 6

    for _ in range(2):
        removed_df = upkeep.roll_back_failed_runs(spark, input_dir, output_dir)
        assert_rows_equal(
            removed_df, [("vaccination", n + 1, 1, timestamps[n], 4) for n in (1, 2)]
        )
    remaining_df = read_table(spark, output_dir, VACCINATION.table).select("id")
    assert_rows_equal(remaining_df, [(1,), (4,), (5,), (6,)])
    archive_path = str(Path(output_dir, "undone_vaccination.parquet"))
    assert read_parquet_rows(archive_path, "id, location") == [(2, "X"), (3, "X")]
