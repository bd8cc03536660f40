"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from feedlens import cli
from feedlens.catalog import jobs
from feedlens.functions.calendar import utc_now
from feedlens.sources.tables import read_table
from tests.building import death, page


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == list(jobs())


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_ingest_writes_table_and_prints_status(spark, tables, output_dir, capsys):
    cli.main(
        [
            "run",
            "ingest_feeds",
            tables(feed_pages=[page([{}])]),
            "--output-dir",
            output_dir,
        ]
    )
    assert "SUCCESS" in capsys.readouterr().out
    assert read_table(spark, output_dir, "raw_covid_deaths").count() == 1


def test_sql_command_queries_tables(tables, capsys):
    data_dir = tables(raw_covid_deaths=[death(4000), death(321)])
    cli.main(["sql", data_dir, "SELECT sum(covid_19_deaths) FROM raw_covid_deaths"])
    assert "4321" in capsys.readouterr().out


def test_data_freshness_uses_current_time(spark, tables, output_dir):
    data_dir = tables(raw_covid_deaths=[death(1, ingested_at=utc_now())])
    cli.main(["run", "data_freshness", data_dir, "--save", output_dir])
    age = spark.read.parquet(output_dir).filter("total_records = 1").first().data_age
    assert 0 < age < 600 * 10**6


@pytest.mark.parametrize(
    "arguments",
    [["ingest_feeds", "data"], ["deaths_by_age", "data", "--output-dir", "out"]],
)
def test_run_rejects_missing_or_unexpected_output_dir(arguments):
    with pytest.raises(SystemExit, match="keeps"):
        cli.main(["run", *arguments])
