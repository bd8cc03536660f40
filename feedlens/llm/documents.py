"""Shared helpers for document operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def private_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid4().hex}"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, plus all rows with a null id.

    Checks for duplicates first, to avoid shuffling the full table when ids are already unique.
    """
    with_id = docs.filter(col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = max_by(struct("*"), coalesce("text", lit("")))
    deduplicated = (
        with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    updates = {"text": coalesce(new_text, "text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(new_text), "n_chars")
    return docs.withColumns(updates)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to ``docs`` and return the result with exactly the input columns.

    Columns other than ``doc_id``, ``text`` and ``n_chars`` are temporarily renamed, so they keep
    their values even if the operator adds a column of the same name.
    """
    core_cols = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_cols else private_name("other") for name in docs.columns
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
