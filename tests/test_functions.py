"""Check type conversions and arithmetic against known examples and exact Python arithmetic."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedlens.feeds import DECIMAL, Field
from feedlens.functions.arithmetic import exact_mean, rounded_percent
from feedlens.functions.calendar import micros_between, time_literal, week_end
from feedlens.functions.coercion import convert_fields, to_date, to_decimal, to_integer
from feedlens.session import overriding
from feedlens.sources.tables import literal_table
from tests.comparing import to_tuples

fast_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)

# Synthetic invalid numeric inputs.
INVALID_VALUES = [
    None,
    "",
    " ",
    "abc",
    "nan",
    "NaN",
    "true",
    "1d",
    "2f",
    "0x1p3",
    "1_000",
    "١٢",
    "12.5%",
]
INVALID_VALUES += [
    "1.2.3",
    ".",
    "+",
    "1e",
    "e5",
    "1 2",
    "\u00a08",
    "\x018",
    "inf",
    "-Infinity",
    "1e400",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def make_text_df(spark, values):
    return spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )


def apply_conversion(spark, converter, values) -> dict:
    return dict(
        to_tuples(make_text_df(spark, values).select("text", converter(col("text"))))
    )


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value > 0 else -unscaled, 10**scale)


def test_to_integer(either_mode):
    expected = {
        **{
            "42": 42,
            "42.9": 42,
            "1,234": 1234,
            "-5": -5,
            "-7.9": -7,
            "-0.4": 0,
            "+3": 3,
        },
        **{
            "1e3": 1000,
            "1,2,3": 123,
            " \t8\r\n\x0b\x0c": 8,
            ".5": 0,
            "7.": 7,
            ", 9": 9,
        },
        "9007199254740993": 9007199254740992,
        "-9223372036854775808": -(2**63),
        "9223372036854775807": None,
        "-1e19": None,
        **dict.fromkeys(INVALID_VALUES),
    }
    assert apply_conversion(either_mode, to_integer, expected) == expected


def test_to_decimal(either_mode):
    valid_cases = {
        **{
            "3.14": "3.14",
            "1,234.56": "1234.56",
            ".5": "0.5",
            "7.": "7",
            "\t+1.5E2\x0b": "150",
        },
        **{
            "0.000000005": "1e-8",
            "-0.000000005": "-1e-8",
            "0.0000000049": "0",
            "1e-12": "0",
        },
        **{
            "0e99": "0",
            "1e-999999999": "0",
            "0." + "3" * 60: "0.33333333",
            "0" * 60 + "1": "1",
        },
        "9999999999999999.99999999": "9999999999999999.99999999",
    }
    overflow_values = ["1e16", "9999999999999999.999999995", "1e300", "1e9999999999"]
    expected = {text: Decimal(number) for text, number in valid_cases.items()}
    expected |= dict.fromkeys(overflow_values + INVALID_VALUES)
    assert apply_conversion(either_mode, to_decimal, expected) == expected


def test_to_date(either_mode):
    invalid = [
        "2023-02-30",
        "31/12/2022",
        "2023-1-5",
        " 2023-01-15",
        "2023",
        "0000-01-01",
        "junk",
    ]
    expected = {
        "2023-01-15": date(2023, 1, 15),
        "2023-01-15T00:00:00.000": date(2023, 1, 15),
        "2024-03-09T23:00:00-08:00": date(2024, 3, 9),
        "2024-02-29 (est.)": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys([None, "", *invalid]),
    }
    assert apply_conversion(either_mode, to_date, expected) == expected


@pytest.mark.parametrize(
    "field, refused, unparsed, malformed, fine",
    [
        (
            Field("text", "int"),
            ["2147483648"],
            ["x", " "],
            ["-inf"],
            ["", "-2147483648.9"],
        ),
        (Field("text", "bigint"), ["1e19"], ["nan"], ["1e400", " Infinity"], ["3e9"]),
        (Field("text", DECIMAL), ["-1e16"], ["inf", "1e400"], [], ["", "1e15"]),
        (Field("text", "date"), [" ", "2021-13-01"], [], [], ["", "2021-12-01x"]),
        (
            Field("text", "string", limit=3),
            ["abcd", "abc\t", " abc"],
            [],
            [],
            ["𝔸𝔸𝔸", "abc  "],
        ),
    ],
)
def test_convert_fields_classifies_conversion_errors(
    either_mode, field, refused, unparsed, malformed, fine
):
    expected = {
        **dict.fromkeys(refused, (True, False, False)),
        **dict.fromkeys(unparsed, (False, True, False)),
        **dict.fromkeys(malformed, (False, True, True)),
        **dict.fromkeys([None, *fine], (False, False, False)),
    }
    records_df, conversions = convert_fields(
        make_text_df(either_mode, expected), [field]
    )
    checks = conversions[field]
    actual = to_tuples(
        records_df.select("text", checks.refused, checks.unparsed, checks.malformed)
    )
    assert {row[0]: row[1:] for row in actual} == expected


@fast_settings
@given(st.lists(st.text("0123456789,.+-eE \t", max_size=7), min_size=100, max_size=100))
def test_to_integer_matches_python_reference(spark, values):
    def parse_integer(text):
        try:
            number = float(text.replace(",", ""))
        except ValueError:
            return None
        return math.trunc(number) if -(2**63) <= number < 2**63 else None

    assert apply_conversion(spark, to_integer, values) == {
        text: parse_integer(text) for text in values
    }


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-800, 800)), min_size=50
    )
)
def test_rounded_percent_matches_exact_arithmetic(spark, pairs):
    pairs = [*pairs, (201, 20_000), (-201, 20_000), (1, 0)]
    df = literal_table(spark, pairs, "part bigint, whole bigint")
    result_df = df.select(rounded_percent(col("part"), col("whole"), 2))
    assert to_tuples(result_df) == [
        (
            (
                float(
                    round_half_away_from_zero(Fraction(100 * numerator, denominator), 2)
                )
                if denominator
                else None
            ),
        )
        for numerator, denominator in pairs
    ]


@pytest.mark.parametrize(
    "values",
    [["1", "0", "0"], ["-2", "0", "0"], ["9999999999999999.99999999"] * 7 + ["1e-8"]],
)
def test_exact_mean_preserves_twenty_decimal_places(spark, values):
    df = literal_table(
        spark, [(Decimal(value),) for value in values], f"value {DECIMAL}"
    )
    mean = df.agg(exact_mean("value")).first()[0]
    assert Fraction(mean) == round_half_away_from_zero(
        sum(map(Fraction, values)) / len(values), 20
    )


def test_week_end_returns_saturday_on_or_after_date(spark):
    days_df = literal_table(
        spark, [(date(2021, 1, day),) for day in (2, 3, 8, 9)], "day date"
    )
    assert [row[0].day for row in to_tuples(days_df.select(week_end("day")))] == [
        2,
        9,
        9,
        9,
    ]


def test_elapsed_time_ignores_daylight_saving(spark):
    start = time_literal(datetime(2021, 3, 14, 1, 30))
    end = time_literal(datetime(2021, 3, 14, 5, 30, 0, 7, timezone(timedelta(hours=2))))
    assert (
        spark.range(1).select(micros_between(start, end)).first()[0]
        == 2 * 3600 * 10**6 + 7
    )
