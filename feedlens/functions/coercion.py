"""Coerce raw feed strings to typed values. These expressions never raise on invalid input."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    replace,
    rtrim,
    substring,
    when,
)

from feedlens.feeds import DECIMAL, Field

# Spark's cast also accepts Java literals such as 1d and 0x1p3, which are invalid in a feed.
_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
_NUMBER_PATTERN = rf"\A\s*+[+-]?+(?:{_UNSIGNED_NUMBER_PATTERN}|(?i:infinity|inf))\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INFINITY = float("inf")


def _strip_commas(text: Column) -> Column:
    return replace(text, lit(","))


def to_number(text: Column) -> Column:
    """Parse the nearest double (possibly infinite), ignoring commas and surrounding whitespace.

    Accepts ASCII decimals with an optional sign, fraction and exponent, as well as ``inf`` and
    ``infinity`` (case-insensitive). Returns null for anything else.
    """
    cleaned = _strip_commas(text)
    return when(cleaned.rlike(_NUMBER_PATTERN), cleaned.try_cast("double"))


def _truncate_to_integer(number: Column, dtype: str) -> Column:
    # Without the range check, the cast would silently clamp 2^63 to the maximum bigint.
    return when(number < 2.0**63, number.try_cast(dtype))


def _to_decimal(text: Column, number: Column) -> Column:
    # Use the parsed double to guard against extreme exponents, which would stall the decimal cast.
    magnitude = F.abs(number)
    return when(magnitude < 1e-9, lit(0).cast(DECIMAL)).when(
        magnitude < 1e17, _strip_commas(text).try_cast(DECIMAL)
    )


def to_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse a number, truncating toward zero. Return null if invalid or it overflows ``dtype``."""
    return _truncate_to_integer(to_number(text), dtype)


def to_decimal(text: Column) -> Column:
    """Parse a decimal, rounding to 8 places. Return null if invalid or its magnitude is >= 1e16."""
    return _to_decimal(text, to_number(text))


def to_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing time, time zone or other text."""
    date_prefix = substring(text, 1, 10)
    return when(date_prefix.rlike(_ISO_DATE_PATTERN), date_prefix.try_cast("date"))


def is_missing(text: Column) -> Column:
    """Return true for null or empty strings. Whitespace-only strings do not count as empty."""
    return text.isNull() | (text == "")


@dataclass(frozen=True)
class Conversion:
    """The converted value and validation flags for one field. The flags are never null.

    ``refused`` flags a value that the target column cannot store, with the cause in ``reason``.
    ``unparsed`` flags text in a numeric field that does not parse to a finite number.
    ``malformed`` flags an infinite value in an integer field.
    """

    value: Column
    refused: Column
    reason: str
    unparsed: Column
    malformed: Column


def _parsed_column_name(field: Field) -> str:
    return f"_parsed_{field.name}"


# Cache the expressions per field: Columns are immutable and take many JVM calls to build.
@cache
def _parse_field(field: Field) -> Column:
    return (to_date if field.dtype == "date" else to_number)(col(field.source_key))


@cache
def _build_conversion(field: Field) -> Conversion:
    text = col(field.source_key)
    parsed = col(_parsed_column_name(field))
    false_lit = lit(False)
    if field.dtype == "string":
        if field.limit is None:
            return Conversion(text, false_lit, "too_long", false_lit, false_lit)
        # Check the byte length first: it is O(1), whereas counting characters scans the string.
        within_limit = text.isNull() | (octet_length(text) <= field.limit)
        value = when(within_limit, text).otherwise(substring(text, 1, field.limit))
        too_long = ~within_limit & (length(rtrim(text)) > field.limit)
        return Conversion(value, too_long, "too_long", false_lit, false_lit)
    if field.dtype == "date":
        return Conversion(
            parsed,
            parsed.isNull() & ~is_missing(text),
            "bad_date",
            false_lit,
            false_lit,
        )

    is_finite = coalesce(F.abs(parsed) < _INFINITY, false_lit)
    if field.dtype == DECIMAL:
        value = _to_decimal(text, parsed)
        malformed = false_lit
    else:
        value = _truncate_to_integer(parsed, field.dtype)
        malformed = F.abs(parsed).eqNullSafe(_INFINITY)
    unparsed = ~is_finite & ~is_missing(text)
    return Conversion(
        value, is_finite & value.isNull(), "out_of_range", unparsed, malformed
    )


def convert_fields(
    records: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, dict[Field, Conversion]]:
    """Return ``records`` with parsed columns added, and each field's conversion to select from it.

    Each date and numeric field is parsed once into an intermediate column. If the expression
    were inlined, Spark would parse the string again for every check.
    """
    parsed = {
        _parsed_column_name(field): _parse_field(field)
        for field in fields
        if field.dtype != "string"
    }
    return records.withColumns(parsed), {
        field: _build_conversion(field) for field in fields
    }
