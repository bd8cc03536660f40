"""Check that every job expressible in SQL returns exactly the result of its SQL definition."""

from inspect import signature
from pathlib import Path

import pytest

import feedlens
from feedlens.catalog import jobs
from feedlens.definitions import definition
from feedlens.sources.tables import read_table
from tests.building import AS_OF
from tests.comparing import assert_matches_sql

_SQL_DEFINITIONS = {path.stem for path in Path(feedlens.__file__).parent.rglob("*.sql")}

# Jobs with a shared or partial SQL definition: job name -> (definition name, *excluded columns).
_PARTIAL_SQL_DEFINITIONS = {
    "load_deaths": ("loaded_deaths", "id", "ingested_at"),
    "load_chronic": ("loaded_chronic", "id", "ingested_at"),
    "load_vaccination": ("loaded_vaccination", "id", "ingested_at"),
    "ingest_late_pages": ("ingest_late_pages", "completed_at"),
    "feed_scan": ("scanned_elements", "record"),
    "chronic_star_export": ("indicator_usage", "indicator_key"),
    "stream_vaccination_progress": ("vaccination_progress",),
}


@pytest.mark.parametrize(
    "name",
    [name for name in jobs() if name in {*_SQL_DEFINITIONS, *_PARTIAL_SQL_DEFINITIONS}],
)
def test_job_matches_sql_definition(spark, data_dir, name):
    job = jobs()[name]
    sql_name, *excluded_columns = _PARTIAL_SQL_DEFINITIONS.get(name, [name])
    is_report = job.__module__.startswith("feedlens.plans.reports")
    options = {"as_of": AS_OF} if "as_of" in signature(job).parameters else {}
    result_df = job(spark, data_dir, **options).drop(*excluded_columns)
    assert_matches_sql(result_df, definition(sql_name), data_dir, ordered=is_report)


def test_read_table_returns_full_table(spark, data_dir):
    assert_matches_sql(read_table(spark, data_dir), definition("read_table"), data_dir)
