"""Upsert landed records into a keyed table instead of appending them."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    when,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import Feed
from feedlens.functions.predicates import all_not_null
from feedlens.operators.validation import SOUND, has_verdict, validate
from feedlens.schemas import POSITION
from feedlens.storage.folders import Folder
from feedlens.storage.tables import KeyedTable, PublishedTable

INSERTED, UPDATED = "inserted", "updated"


def filter_valid_records(
    records: DataFrame,
    feed: Feed,
    required_cols: Sequence[str],
    quarantine: PublishedTable,
) -> DataFrame:
    """Return valid records with non-null ``required_cols`` and write the rest to ``quarantine``."""
    validated = validate(records, feed)
    is_valid = has_verdict(SOUND) & all_not_null(*required_cols)
    null_reasons = (
        when(col(name).isNull(), f"{name}:missing_key") for name in required_cols
    )
    invalid = validated.filter(all_not_null("src_pos") & ~is_valid).select(
        *POSITION,
        coalesce("record", to_json(struct(*feed.columns))).alias("record"),
        coalesce("reasons", array_compact(array(*null_reasons))).alias("reasons"),
    )
    quarantine.replace(invalid.hint("rebalance"))
    return validated.filter(is_valid)


def get_or_create_merge_target(
    output: Folder,
    name: str,
    initial_rows: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> KeyedTable:
    """Return the :func:`merge_changes` target, creating it from ``initial_rows`` if absent."""
    null_string = lit(None).cast("string")
    rows = initial_rows.withColumns({"merge_id": null_string, "action": null_string})
    table = KeyedTable(output, name, dict(rows.dtypes), keys, partition_expr)
    if not table.exists():
        table.upsert(rows)
    return table


def merge_changes(
    table: KeyedTable,
    changes: DataFrame,
    supersedes: Callable[[Column, Column], Column],
    if_lost: str,
    if_absent: str,
) -> DataFrame:
    """Merge one change per key into ``table``, and return it with each row's ``action``.

    An existing row is updated when ``supersedes(new, old)`` is true for the structs of non-key
    columns. The action is inserted, updated, ``if_lost`` for a skipped change, or ``if_absent``
    for a row with no matching change. The merge reads and rewrites only the affected partitions.
    """
    keys, merge_id = table.keys, uuid4().hex
    payload = struct(*(name for name in changes.columns if name not in keys))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), INSERTED)
        .when(supersedes(new, old), UPDATED)
        .otherwise(if_lost)
    )
    changes = truncate_lineage(changes)
    existing = table.read(near=changes).select(*keys, payload.alias("old"))
    table.upsert(
        changes.select(*keys, payload.alias("new"))
        .join(existing, keys, "left")
        .withColumn("action", action)
        .withColumn("kept", when(col("action") == if_lost, old).otherwise(new))
        .select(*keys, "kept.*", lit(merge_id).alias("merge_id"), "action")
    )
    current_action = when(col("merge_id") == merge_id, col("action")).otherwise(
        if_absent
    )
    return table.read().select(*changes.columns, current_action.alias("action"))
