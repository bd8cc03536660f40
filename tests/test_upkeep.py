"""Tests for the output, idempotency and failure handling of table maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedlens.feeds import CHRONIC, DEATHS
from feedlens.labels import AGE_ADJUSTED
from feedlens.plans.chronic import star
from feedlens.plans.chronic.upkeep import compact_chronic, refresh_prevalence_summary
from feedlens.plans.mortality.revisions import (
    current_deaths,
    death_revision_history,
    rank_states_as_of,
    merge_death_revisions,
)
from feedlens.plans.vaccination.upsert import upsert_vaccination
from feedlens.sources.tables import read_table
from feedlens.storage.folders import Folder
from feedlens.storage.tables import PublishedTable, read_published
from tests.building import (
    death,
    make_rows,
    make_prevalence_row,
    week_end_date,
    write_table,
)
from tests.comparing import assert_rows_equal, to_tuples


def test_cell_and_excluded_row_counts_reconcile_with_source(
    spark, awkward_dir, output_dir
):
    cell_row_count = (
        current_deaths(spark, awkward_dir, output_dir).agg(F.sum("n_rows")).first()[0]
    )
    excluded_row_count = read_published(
        spark, output_dir, "deaths_without_cell"
    ).count()
    assert (
        cell_row_count + excluded_row_count
        == read_table(spark, awkward_dir, DEATHS.table).count()
    )


def test_current_deaths_uses_latest_release_regardless_of_id(spark, tables):
    rows = [
        death(1, data_as_of=date(1969, 12, 30), id=2**63 - 1),
        death(2, data_as_of=date(1969, 12, 31), id=-(2**63)),
        death(3, data_as_of=None, id=2**63 - 2),
    ]
    assert (
        current_deaths(spark, tables(raw_covid_deaths=rows)).first().covid_19_deaths
        == 2
    )


def test_reverting_to_earlier_value_creates_new_version(spark, tables):
    counts = [5, 5, 8, None, None, 5]
    input_dir = tables(
        raw_covid_deaths=[
            death(n, data_as_of=week_end_date(i)) for i, n in enumerate(counts, 1)
        ]
    )
    assert [
        row[4:] for row in sorted(to_tuples(death_revision_history(spark, input_dir)))
    ] == [
        (1, week_end_date(1), week_end_date(3), 5, None),
        (2, week_end_date(3), week_end_date(4), 8, 3),
        (3, week_end_date(4), week_end_date(6), None, None),
        (4, week_end_date(6), None, 5, None),
    ]
    rankings_df = rank_states_as_of(
        spark,
        input_dir,
        [week_end_date(9), week_end_date(0), week_end_date(3), week_end_date(4)],
    )
    assert_rows_equal(
        rankings_df.select("cutoff", "total_deaths"),
        [(week_end_date(3), 8), (week_end_date(4), 0), (week_end_date(9), 5)],
    )


def test_repeated_merge_leaves_values_unchanged(spark, tables, output_dir):
    common_fields = {
        "end_week": str(week_end_date(1)),
        "condition": "c",
        "age_group": "All Ages",
    }
    revisions = [
        ("A", "2021-02-01"),
        ("B", "2021-01-06"),
        ("D", "2021-01-01"),
        ("E", ""),
        ("F", "junk"),
    ]
    input_dir = tables(
        raw_covid_deaths=[death(1, state=state) for state in "ABC"],
        deaths_records=[
            {**common_fields, **revision, "covid_19_deaths": "9"}
            for revision in make_rows("state data_as_of", revisions)
        ],
    )
    for actions in ("updated stale untouched inserted", "stale stale untouched stale"):
        merged_df = merge_death_revisions(spark, input_dir, output_dir)
        expected = list(zip("ABCD", (9, 1, 1, 9), actions.split()))
        assert_rows_equal(
            merged_df.select("state", "covid_19_deaths", "action"), expected
        )
    assert_rows_equal(
        read_published(spark, output_dir, "merged_deaths_quarantine").select(
            "src_pos", "reasons"
        ),
        [(3, ["data_as_of:missing_key"]), (4, ["data_as_of:bad_date"])],
    )


def test_repeated_upsert_leaves_values_unchanged(spark, tables, output_dir):
    day = str(week_end_date(1))
    input_dir = tables(
        raw_vaccination=make_rows(
            "location date mmwr_week",
            [("A", week_end_date(1), 1), ("B", week_end_date(1), 1)],
        ),
        vaccination_records=make_rows(
            "location date mmwr_week",
            [("A", day, "1"), ("B", day, None), ("C", day, "2")],
        ),
    )
    for actions in ("unchanged updated inserted", "unchanged unchanged unchanged"):
        upserted_df = upsert_vaccination(spark, input_dir, output_dir)
        expected = list(zip("ABC", (1, None, 2), actions.split()))
        assert_rows_equal(
            upserted_df.select("location", "mmwr_week", "action"), expected
        )


def test_compaction_that_loses_rows_is_not_published(
    spark, tables, output_dir, monkeypatch
):
    original_store = Folder.store
    monkeypatch.setattr(
        Folder, "store", lambda folder, df: original_store(folder, df.limit(1))
    )
    input_dir = tables(
        raw_chronic_disease=[
            make_prevalence_row("A", "x", 1),
            make_prevalence_row("A", "x", 2),
        ]
    )
    with pytest.raises(RuntimeError, match="1 of 2 rows"):
        compact_chronic(spark, input_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir, "compact_chronic")


def test_summary_refresh_applies_each_run_once_without_rereading_facts(
    spark, tables, tmp_path, output_dir
):
    labels = {"locationdesc": "A", "category": "x", "datavaluetype": AGE_ADJUSTED}
    records = [
        {**labels, "run_id": run_id, "datavalue": str(10 * run_id)} for run_id in (2, 6)
    ]
    input_dir = tables(
        raw_chronic_disease=[make_prevalence_row("A", "x", 10)],
        chronic_records=records[:1],
    )
    assert_rows_equal(
        refresh_prevalence_summary(spark, input_dir, output_dir),
        [("A", "x", 2, 1, 15.0)],
    )

    write_table(tmp_path / "chronic_records.parquet", "chronic_records", records)
    for _ in range(2):
        summary_df = refresh_prevalence_summary(spark, str(tmp_path), output_dir)
        assert_rows_equal(summary_df, [("A", "x", 3, 2, 30.0)])


def test_star_schema_join_reconstructs_source_table(spark, awkward_dir, output_dir):
    star.chronic_star_export(spark, awkward_dir, output_dir)
    export_folder = PublishedTable(Folder(spark, output_dir), "chronic_star").current()
    joined_df = (export_folder / "fact").read()
    for name in star.DIMENSIONS:
        joined_df = joined_df.join((export_folder / name).read(), f"{name}_key")
    source_df = read_table(spark, awkward_dir, CHRONIC.table)
    assert_rows_equal(joined_df.select(source_df.columns), to_tuples(source_df))


def test_star_schema_with_key_collisions_is_not_published(
    spark, tables, output_dir, monkeypatch
):
    def colliding_hashed_key(dimension, seed, original_hashed_key=star._hashed_key):
        return (
            original_hashed_key(dimension, seed)
            if seed == collision_free_seed
            else lit(1).cast("bigint")
        )

    monkeypatch.setattr(star, "_hashed_key", colliding_hashed_key)
    input_dir = tables(
        raw_chronic_disease=[
            make_prevalence_row("A", "x", 1),
            make_prevalence_row("B", "y", 2),
        ]
    )
    collision_free_seed = None
    with pytest.raises(star.ReferentialIntegrityError):
        star.chronic_star_export(spark, input_dir, output_dir)
    assert not PublishedTable(Folder(spark, output_dir), "chronic_star").exists()

    collision_free_seed = 1
    assert star.chronic_star_export(spark, input_dir, output_dir).count() == 2
