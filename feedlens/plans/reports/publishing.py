"""Publish the standard reports as tables for dashboards or as views for SQL users."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlens.concurrency import map_concurrently
from feedlens.plans.reports import chronic, deaths, health, vaccination
from feedlens.sources.tables import literal_table
from feedlens.storage.folders import resolve_output_folder
from feedlens.storage.tables import PublishedTable

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, str], DataFrame]


def standard_reports(as_of: datetime | None = None) -> dict[str, Report]:
    """Return the eleven standard reports keyed by name, in presentation order."""
    return {
        "deaths_by_state": deaths.deaths_by_state,
        "deaths_by_age": deaths.deaths_by_age,
        "weekly_death_trend": deaths.weekly_death_trend,
        "top_conditions_by_age": deaths.top_conditions_by_age,
        "prevalence_percentiles": chronic.prevalence_percentiles,
        "prevalence_yoy": chronic.prevalence_yoy,
        "state_burden": chronic.state_burden,
        "vaccination_progress": vaccination.vaccination_progress,
        "vaccination_velocity": vaccination.vaccination_velocity,
        "audit_summary": health.audit_summary,
        "data_freshness": partial(health.data_freshness, as_of=as_of),
    }


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish each standard report under its name and return its status and row count.

    Each result overwrites the previous output. If a report fails, the error is logged, its
    previous output is preserved and the other reports still run.
    """
    output = resolve_output_folder(spark, output_dir)
    reports = standard_reports(as_of)

    def publish_report(name: str) -> int | None:
        try:
            return (
                PublishedTable(output, name)
                .replace(reports[name](spark, data_dir))
                .count()
            )
        except Exception:
            logger.exception("Report %s was not published", name)
            return None

    row_counts = map_concurrently(spark, publish_report, reports)
    status_rows = [
        (name, report_no, row_count is not None, row_count)
        for report_no, (name, row_count) in enumerate(zip(reports, row_counts), start=1)
    ]
    return literal_table(
        spark,
        status_rows,
        "report string, report_no int, succeeded boolean, row_count bigint",
    )


def register_reports(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> None:
    """Register each standard report as a temporary view of the same name for ``spark.sql``."""
    for name, report in standard_reports(as_of).items():
        report(spark, data_dir).createOrReplaceTempView(name)
