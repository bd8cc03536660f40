"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    dayofweek,
    expr,
    hour,
    lit,
    minute,
    quarter,
    trunc,
    unix_date,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_clock() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``, evaluated at query execution."""
    return expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(now()) * INTERVAL '0.000001' SECOND"
    )


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def week_end(date_col: str) -> Column:
    """Return the end of a date's epidemiological week: the Saturday on or after it."""
    return date_add(date_col, 7 - dayofweek(date_col))


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` values, unaffected by DST."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def epoch_minutes(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole minutes since the Unix epoch."""
    epoch_days = unix_date(col(timestamp_col).cast("date")).cast("bigint")
    return (epoch_days * 24 + hour(timestamp_col)) * 60 + minute(timestamp_col)


def year_quarter_key(date_col: str) -> Column:
    """Encode a date's year and quarter as an integer that sorts chronologically, e.g. 20234."""
    return year(date_col) * 10 + quarter(date_col)
