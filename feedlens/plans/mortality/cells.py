"""Deduplicate mortality rows by cell: a combination of week, state, condition and age group."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date

from feedlens.functions.predicates import all_not_null
from feedlens.labels import ALL_AGES, SUPPRESSED_FLAG
from feedlens.operators.grouping import reduce_by_key
from feedlens.operators.latest import latest

CELL_KEY = ("end_week", "state", "condition", "age_group")

# Key shared by an 'All Ages' total and the age group cells that roll up to it.
AGE_BREAKDOWN_KEY = ("end_week", "state", "condition")

# Order by release date first, so a stale copy loaded later never overrides a newer release.
RELEASE_ORDER = ("data_as_of", "id")


def _release_sort_key() -> Column:
    """Encode ``RELEASE_ORDER`` as a single numeric sort key, with null release dates first."""
    release_day = coalesce(unix_date("data_as_of"), lit(-(2**32))).cast("decimal(10,0)")
    return release_day * lit(Decimal(2**64)) + col("id")


def is_suppressed() -> Column:
    """Return a predicate matching rows whose death count was suppressed for being small."""
    return col("covid_19_deaths").isNull() & col("flag").eqNullSafe(SUPPRESSED_FLAG)


def _get_latest_per_cell(
    rows: DataFrame, columns: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    if any(dtype == "string" for name, dtype in rows.dtypes if name in columns):
        return latest(rows, CELL_KEY, RELEASE_ORDER, columns, *aggregates)
    # With no string value columns, a numeric sort key lets Spark avoid a sort-based aggregation.
    with_sort_key = rows.withColumn("_order", _release_sort_key())
    return latest(with_sort_key, CELL_KEY, ["_order"], columns, *aggregates)


def current_cells(
    rows: DataFrame, columns: Sequence[str] = ("covid_19_deaths",), *aggregates: Column
) -> DataFrame:
    """Return one row per cell, with ``columns`` taken from its latest release."""
    get_latest = partial(_get_latest_per_cell, columns=columns, aggregates=aggregates)
    # Colocate each total with its age groups so that comparing them needs no extra shuffle.
    return reduce_by_key(
        rows.filter(all_not_null(*CELL_KEY)), AGE_BREAKDOWN_KEY, get_latest
    )


def get_all_ages_counts(rows: DataFrame) -> DataFrame:
    """Return the current published 'All Ages' ``deaths`` per week, state and condition."""
    cells = current_cells(rows.filter(col("age_group") == ALL_AGES))
    deaths = col("covid_19_deaths").cast("bigint").alias("deaths")
    return cells.filter(all_not_null("covid_19_deaths")).select(
        *AGE_BREAKDOWN_KEY, deaths
    )


def deduplicate_releases(rows: DataFrame) -> DataFrame:
    """Return one row per cell and ``data_as_of``, keeping the most recently loaded count."""
    keys = [*CELL_KEY, "data_as_of"]
    get_last_loaded = partial(
        latest, keys=keys, order=["id"], columns=["covid_19_deaths"]
    )
    # Colocate each cell's releases so that comparing them needs no extra shuffle.
    return reduce_by_key(rows.filter(all_not_null(*keys)), CELL_KEY, get_last_loaded)
