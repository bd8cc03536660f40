"""Explicit schemas for the warehouse and landing tables. Schema inference is never used."""

from collections.abc import Mapping

from feedlens.feeds import FEEDS, Feed

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

AUDIT_TABLE = "load_audit"
PAGES_TABLE = "feed_pages"
QUARANTINE_TABLE = "quarantine"

POSITION: Schema = {"run_id": "bigint", "src_pos": "bigint"}

AUDIT: Schema = {
    "id": "bigint",
    "feed_name": "string",
    "source_endpoint": "string",
    "rows_fetched": "bigint",
    "rows_inserted": "bigint",
    "rows_failed": "bigint",
    "status": "string",
    "started_at": "timestamp_ntz",
    "completed_at": "timestamp_ntz",
    "error_message": "string",
}

# Audit rows written by this library also record the run or page they cover, and how many of its
# pages or raw text records had landed.
STORED_AUDIT: Schema = {
    **AUDIT,
    "run_id": "bigint",
    "page_id": "bigint",
    "n_landed": "bigint",
}

REQUESTS: Schema = {
    "page_id": "bigint",
    "run_id": "bigint",
    "feed_name": "string",
    "source_endpoint": "string",
    "page_offset": "bigint",
}

PAGES: Schema = {
    **REQUESTS,
    "http_status": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

QUARANTINE: Schema = {
    "feed_name": "string",
    "page_id": "bigint",
    **POSITION,
    "record": "string",
    "reasons": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``createDataFrame``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def fact_schema(feed: Feed) -> Schema:
    """Return the base schema shared by all rows of a feed's fact table."""
    field_types = {field.name: field.dtype for field in feed.fields}
    return {"id": "bigint", **field_types, "ingested_at": "timestamp_ntz"}


def stored_fact_schema(feed: Feed) -> Schema:
    """Return the fact schema plus the source position and audit page ID this library writes."""
    return {"id": "bigint", **POSITION, **fact_schema(feed), "page_id": "bigint"}


def records_schema(feed: Feed) -> Schema:
    """Return a feed's landing schema: the source position plus each source field as a string."""
    return {**POSITION, **dict.fromkeys(feed.source_keys, "string")}


TABLES: Mapping[str, Schema] = {
    **{feed.table: fact_schema(feed) for feed in FEEDS},
    **{feed.records_table: records_schema(feed) for feed in FEEDS},
    AUDIT_TABLE: AUDIT,
    PAGES_TABLE: PAGES,
}
