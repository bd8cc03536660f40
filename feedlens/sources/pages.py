"""Write, read and parse landed pages, the raw responses to feed requests."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedlens.schemas import PAGES, to_ddl
from feedlens.sources.json_text import as_text, parts

HTTP_OK = 200
NOT_ARRAY = "not_array"

# Matches the end of an unquoted number that might not round-trip exactly: a fraction with a
# trailing zero or six leading zeros, an exponent, twenty consecutive digits, or negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"\d(?:\.\d++(?<=0)|\.0{6}\d*+|[eE][+-]?+\d++|\d{19}(?:\.\d++)?+|(?<=-0))\s*+[,\]}]"
)

_RAW_ELEMENT_TYPE = pa.struct(
    {"text": pa.string(), "members": pa.map_(pa.string(), pa.string())}
)
_SPLIT_BODY_TYPE = pa.struct({"elements": pa.list_(_RAW_ELEMENT_TYPE)})


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append pages to a Parquet folder, with every column cast to string.

    Packing pages into Parquet keeps the files few and splittable, regardless of page size.
    """
    string_df = pages.select(*(col(name).cast("string") for name in PAGES))
    string_df.write.mode("append").parquet(folder)


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by :func:`land_pages`."""
    string_df = spark.read.schema(to_ddl(dict.fromkeys(PAGES, "string"))).parquet(
        folder
    )
    return string_df.select(*(col(name).cast(dtype) for name, dtype in PAGES.items()))


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read externally downloaded pages stored as ``feed_name=*/run_id=*/page_offset=*/<file>``."""
    schema = "value string, feed_name string, run_id bigint, page_offset bigint"
    return (
        spark.read.schema(schema)
        .text(folder, wholetext=True)
        .withColumns(
            {
                "page_id": xxhash64("feed_name", "run_id", "page_offset"),
                "source_endpoint": lit(folder),
                "http_status": lit(HTTP_OK),
                "fetched_at": col("_metadata.file_modification_time").cast(
                    "timestamp_ntz"
                ),
                "body": col("value"),
            }
        )
        .select(*PAGES)
    )


def _split_body(body: str) -> dict | None:
    """Split a JSON array into each element's raw text and, for objects, its members.

    Return None for invalid JSON. For valid JSON that is not an array, ``elements`` is None.
    """
    try:
        texts = [text for _, text in parts(body)]
    except ValueError:
        return None
    elements = (
        (
            text,
            (
                {key: as_text(value) for key, value in parts(text)}
                if text[0] == "{"
                else None
            ),
        )
        for text in texts
    )
    return {"elements": list(elements) if body.lstrip().startswith("[") else None}


def _split_bodies(bodies: pa.Array) -> pa.Array:
    results = [_split_body(body) if body else None for body in bodies.to_pylist()]
    return pa.array(results, _SPLIT_BODY_TYPE)


def parse_pages(pages: DataFrame, all_ordinary: bool = False) -> DataFrame:
    """Replace each page's body with its ``outcome`` and its array ``elements``, if any.

    The outcome is no_response, http_error, not_json, not_array, empty or ok. Most bodies are
    parsed once, as variants: unlike ``from_json``, the variant parser is strict about syntax and
    handles mixed-type elements. However, it rejects very large or deeply nested values and
    duplicate keys, and normalizes some numbers. Only those bodies fall back to a Python parser,
    which preserves each element's raw text. Set ``all_ordinary`` to skip the fallback when no
    valid JSON body needs it.
    """
    # The parser stops after the first value. To detect trailing content, append a sentinel to the
    # body and check that it is parsed as the next value.
    status = col("http_status")
    sentinel = xxhash64("body")
    wrapped = concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    json_input = when(
        (status == HTTP_OK) & ~col("body").rlike(_LOSSY_NUMBER_PATTERN), wrapped
    )
    has_sentinel = try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    is_fast_path = col("_unusual").isNull()
    variants = when(is_fast_path, try_variant_get("_parsed", "$[0]", "array<variant>"))
    outcome = (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(~is_fast_path & col("_split").isNull(), "not_json")
        .when(col("_variants").isNull() & col("_split.elements").isNull(), NOT_ARRAY)
        .when(size("elements") == 0, "empty")
        .otherwise("ok")
    )
    elements = arrays_zip(
        coalesce("_variants", array()).alias("parsed"),
        coalesce("_split.elements", array()).alias("written"),
    )
    fallback_body = when((status == HTTP_OK) & ~has_sentinel, coalesce("body", lit("")))
    fallback_result = lit(None).cast(from_arrow_type(_SPLIT_BODY_TYPE))
    if not all_ordinary:
        fallback_result = arrow_udf(_split_bodies, from_arrow_type(_SPLIT_BODY_TYPE))(
            "_unusual"
        )
    return (
        pages.withColumn("_parsed", try_parse_json(json_input))
        .withColumn("_unusual", fallback_body)
        .withColumns({"_variants": variants, "_split": fallback_result})
        .withColumn("elements", elements)
        .withColumn("outcome", outcome)
        .drop("body", "_parsed", "_unusual", "_variants", "_split")
    )


def explode_page_elements(
    pages: DataFrame, keep_empty_pages: bool = False, all_ordinary: bool = False
) -> DataFrame:
    """Explode pages into one row per array ``element``, with its feed position ``src_pos``.

    Use the functions below to access an element. With ``keep_empty_pages``, a page with no
    elements yields one row in which both columns are null.
    """
    # A non-outer explode would make Spark add a filter that parses every body a second time.
    exploded = parse_pages(pages, all_ordinary).select(
        "*", posexplode_outer("elements").alias("_index", "element")
    )
    if not keep_empty_pages:
        exploded = exploded.where(col("_index").isNotNull())
    with_position = exploded.withColumn("src_pos", col("page_offset") + col("_index"))
    return with_position.drop("elements", "_index")


def with_text_values(elements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``values``, a struct of the top-level ``keys`` as strings, or null for non-objects."""
    schema = dict.fromkeys(keys, "string")
    members = col("element.written.members")
    raw_values = when(
        members.isNotNull(), struct(*(members[key].alias(key) for key in schema))
    )
    values = raw_values.otherwise(
        col("element.parsed").try_cast(f"struct<{to_ddl(schema)}>")
    )
    # A generator blocks predicate pushdown. A filter pushed below a plain projection would repeat
    # this expensive cast for every key it references.
    return elements.withColumn("values", explode(array(values)))


def object_keys(element: Column) -> Column:
    """Return the element's top-level keys, or null if it is not a JSON object."""
    members = element["parsed"].try_cast("map<string,string>")
    return map_keys(coalesce(element["written"]["members"], members))


def used_fallback_parser(element: Column) -> Column:
    """Return whether the element came from a body that needed the Python fallback parser."""
    return element["written"].isNotNull()


def json_text(element: Column) -> Column:
    """Return the element as a JSON string, preserving the original number formatting."""
    return coalesce(element["written"]["text"], to_json(element["parsed"]))
