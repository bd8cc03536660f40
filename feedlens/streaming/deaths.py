"""Weekly death totals in which revised figures supersede earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedlens.feeds import DEATHS
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.functions.calendar import year_quarter_key
from feedlens.functions.predicates import not_in, all_not_null
from feedlens.labels import NON_AGE_BANDS
from feedlens.plans.mortality.cells import CELL_KEY, RELEASE_ORDER
from feedlens.sources.tables import read_landing_stream, read_table
from feedlens.storage.folders import Folder
from feedlens.storage.tables import KeyedTable
from feedlens.streaming.deliveries import (
    DEFAULT_DELIVERIES,
    backfill,
    process_available,
)

_WEEK_KEY = ("state", "end_week")
_VALUE_COLUMNS = ("id", "data_as_of", "covid_19_deaths")


def _weekly_totals(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_WEEK_KEY).agg(
        count("*").alias("n_cells"),
        sum_or_zero("covid_19_deaths").alias("deaths"),
        F.max("data_as_of").alias("latest_release"),
    )


def update_weekly_deaths(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update each state's weekly deaths, summed across age bands.

    Revisions can arrive years late, so no watermark could safely evict a cell. The latest cells are
    stored in a table partitioned by quarter, and only the weeks affected by a batch are updated.
    """
    output = Folder(spark, output_dir)
    stream = (
        read_landing_stream(spark, landing_dir, DEATHS.table)
        .filter(all_not_null(*CELL_KEY) & not_in("age_group", NON_AGE_BANDS))
        .select(*CELL_KEY, *_VALUE_COLUMNS)
    )
    quarter = year_quarter_key("end_week")
    totals_schema = dict(_weekly_totals(stream).dtypes)
    cells_table = KeyedTable(
        output, "weekly_death_cells", dict(stream.dtypes), CELL_KEY, quarter
    )
    totals_table = KeyedTable(
        output, "weekly_deaths", totals_schema, _WEEK_KEY, quarter
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        cells_table.upsert(batch_df, order=RELEASE_ORDER, together=_WEEK_KEY)
        # Aggregate first so the join processes one row per state and week instead of every cell.
        totals_df = _weekly_totals(cells_table.read(near=batch_df))
        totals_table.upsert(
            totals_df.join(batch_df.select(*_WEEK_KEY).distinct(), [*_WEEK_KEY])
        )

    process_available(stream, output, "weekly_deaths", upsert_batch)
    return totals_table.read()


def stream_weekly_deaths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Backfill the weekly totals from the mortality table using :func:`update_weekly_deaths`."""
    deaths_df = read_table(spark, data_dir, DEATHS.table).select(
        *CELL_KEY, *_VALUE_COLUMNS
    )
    return backfill(deaths_df, ["id"], update_weekly_deaths, output_dir, deliveries)
