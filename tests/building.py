"""Helpers for building small input tables for tests."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedlens.labels import AGE_ADJUSTED
from feedlens.schemas import TABLES

# Fixed current timestamp assumed by the SQL definitions and the worked examples.
AS_OF = datetime(2024, 3, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(24,8)": pa.decimal128(24, 8),
}


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema.

    ``id``, ``page_id`` and ``src_pos`` default to sequential values and ``run_id`` to 1.
    Other missing columns are null.
    """
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    rows_with_keys = [
        {"id": i + 1, "page_id": i + 1, "run_id": 1, "src_pos": i, **row}
        for i, row in enumerate(rows)
    ]
    pq.write_table(pa.Table.from_pylist(rows_with_keys, schema), path)


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    for table_name in {*TABLES, *tables}:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def make_rows(columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to row dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def week_end_date(week_number: int) -> date:
    """Return the Saturday that ends the given week, where week 1 ends on 2021-01-02."""
    return date(2021, 1, 2) + timedelta(weeks=week_number - 1)


def death(count: int | None, week_number: int = 1, **columns) -> dict:
    """Build a mortality row with all dimensions populated, released four days after week end."""
    return {
        "end_week": week_end_date(week_number),
        "data_as_of": week_end_date(week_number) + timedelta(days=4),
        "state": "A",
        "condition": "c",
        "age_group": "All Ages",
        "covid_19_deaths": count,
        **columns,
    }


def make_prevalence_row(
    state: str | None, category: str | None, value: object, **columns
) -> dict:
    """Build an age-adjusted chronic disease prevalence row."""
    return {
        "location_desc": state,
        "category": category,
        "data_value_type": AGE_ADJUSTED,
        "data_value": None if value is None else round(Decimal(str(value)), 8),
        **columns,
    }


def page(body: list | str | None, feed_name: str = "covid_deaths", **columns) -> dict:
    """Build a raw API page row. A list body is serialized to JSON; a string is stored as is."""
    return {
        "feed_name": feed_name,
        "source_endpoint": f"https://feeds.example/{feed_name}",
        "page_offset": 0,
        "http_status": 200,
        "fetched_at": datetime(2024, 2, 1),
        "body": json.dumps(body) if isinstance(body, list) else body,
        **columns,
    }
