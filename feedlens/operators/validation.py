"""Validate a feed's records against the load rules without writing any output.

A record is *malformed* if it is not a JSON object or has an infinite number in an integer field.
It is *violating* if one of its values violates a constraint of the typed table. Otherwise it is
valid (*sound*); unparseable values in numeric fields are simply converted to null.
"""

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    inline_outer,
    lead,
    lit,
    spark_partition_id,
    split,
    struct,
    to_json,
    when,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import BATCH_SIZE, Feed
from feedlens.functions.coercion import Conversion, convert_fields, is_missing
from feedlens.labels import FAILED, NO_DATA, PARTIAL, SUCCESS
from feedlens.operators.joins import broadcast_if_small
from feedlens.schemas import PAGES, POSITION
from feedlens.sources.pages import (
    NOT_ARRAY,
    used_fallback_parser,
    json_text,
    explode_page_elements,
    with_text_values,
)

SOUND = "sound"
MALFORMED = "malformed"
VIOLATING = "violating"

# Error messages written to the audit log.
NO_DATA_MESSAGE = "No records returned from API"
NOT_ARRAY_MESSAGE = "The feed answered with JSON that is not an array of records"

_PROVENANCE_COLUMNS = {*PAGES, *POSITION, "not_array", "unusual", "part", "part_index"}

# SQL expressions that LoadValidation sums over ``pieces`` to compute ``totals``.
_TOTALS = {
    **{
        name: name
        for name in ("n_records", "n_sound", "n_broken", "n_unusual", "n_ids")
    },
    "n_pieces": "1",
    "n_flawed": "int(n_sound < n_records)",
}


def has_verdict(*verdicts: str) -> Column:
    """Return a predicate matching rows from :func:`validate` with any of the given verdicts."""
    return col("verdict").isin(*verdicts)


def _any_infinite(conversions: Iterable[Conversion]) -> Column:
    return reduce(or_, (conversion.malformed for conversion in conversions))


def _batch_no(batch_size: int) -> Column:
    if batch_size < 1:
        raise ValueError("The batch size must be positive")
    return expr(
        f"(src_pos - pmod(src_pos, {batch_size:d})) div {batch_size:d} AS batch_no"
    )


def _records_from_pages(pages: DataFrame, feed: Feed, skip_fallback: bool) -> DataFrame:
    keys = {
        field.source_key: (field.source_key, *field.fallback_keys)
        for field in feed.fields
    }
    pages = pages.filter(col("feed_name") == feed.name)
    elements = explode_page_elements(
        pages, keep_empty_pages=True, all_ordinary=skip_fallback
    )
    values = col("values")
    return with_text_values(elements, sum(keys.values(), ())).select(
        "run_id",
        "page_id",
        "source_endpoint",
        "fetched_at",
        "src_pos",
        col("page_id").alias("part"),
        (col("src_pos") - col("page_offset")).alias("part_index"),
        json_text(col("element")).alias("_json"),
        used_fallback_parser(col("element")).alias("unusual"),
        (col("outcome") == NOT_ARRAY).alias("not_array"),
        values.isNotNull().alias("is_object"),
        *(coalesce(*(values[key] for key in keys[name])).alias(name) for name in keys),
    )


def _records_from_table(records: DataFrame, feed: Feed) -> DataFrame:
    return records.select(
        "*",
        lit(None).cast("bigint").alias("page_id"),
        lit(feed.endpoint).alias("source_endpoint"),
        lit(None).cast("timestamp_ntz").alias("fetched_at"),
        to_json(struct(*feed.source_keys)).alias("_json"),
        lit(False).alias("unusual"),
        lit(False).alias("not_array"),
        lit(True).alias("is_object"),
    )


def validate(raw_df: DataFrame, feed: Feed, skip_fallback: bool = False) -> DataFrame:
    """Convert and validate the feed's records in ``raw_df``, which holds pages or text records.

    Each row has provenance columns, typed columns and a ``verdict``. Invalid rows also have
    ``reasons`` and the ``record`` as JSON text. An empty page produces one row with a null
    ``src_pos`` and verdict so that it can still be audited.
    """
    if "body" in raw_df.columns:
        records = _records_from_pages(raw_df, feed, skip_fallback)
    else:
        records = _records_from_table(raw_df, feed)
    records, conversions = convert_fields(records, feed.fields)
    violations = (
        when(c.refused, f"{f.source_key}:{c.reason}") for f, c in conversions.items()
    )
    provenance_cols = [name for name in records.columns if name in _PROVENANCE_COLUMNS]
    checked = records.select(
        *provenance_cols,
        "_json",
        *(
            conversion.value.alias(field.name)
            for field, conversion in conversions.items()
        ),
        when(~col("is_object"), "not_object")
        .when(_any_infinite(conversions.values()), "infinite_number")
        .alias("_defect"),
        concat_ws("\n", *violations).alias("_violations"),
    )
    verdict = (
        when(col("src_pos").isNull(), None)
        .when(col("_defect").isNotNull(), MALFORMED)
        .when(col("_violations") != "", VIOLATING)
        .otherwise(SOUND)
    )
    reasons = split(coalesce("_defect", "_violations"), "\n")
    validated = checked.select(
        *provenance_cols,
        *feed.columns,
        verdict.alias("verdict"),
        when(verdict != SOUND, reasons).alias("reasons"),
        when(verdict != SOUND, col("_json")).alias("record"),
    )
    # Block predicate pushdown on the verdict, which would convert each value several times.
    return validated.withColumn("verdict", explode(array("verdict")))


def _verdict_counts() -> list[Column]:
    return [
        count("src_pos").alias("n_records"),
        count_if(has_verdict(SOUND)).alias("n_sound"),
        count_if(has_verdict(MALFORMED)).alias("n_malformed"),
        count_if(has_verdict(VIOLATING)).alias("n_violating"),
    ]


def count_verdicts_by_batch(validated: DataFrame, batch_size: int) -> DataFrame:
    """Count records by verdict for each run and batch."""
    return validated.groupBy("run_id", _batch_no(batch_size)).agg(*_verdict_counts())


class LoadValidation:
    """Derive accepted, rejected and audit rows from raw pages or ``read_records`` output.

    A violation fails its entire batch of ``batch_size`` consecutive positions within the run. If
    ``batch_size`` is None, only the violating record fails. A page that is not a JSON array fails
    its entire run, unless pages are validated independently (``per_page``).

    These decisions use one narrow summary table, ``pieces``, with a row per batch and page or
    file. The records themselves are only read and written, never cached or sorted.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        feed: Feed,
        batch_size: int | None = BATCH_SIZE,
        per_page: bool = False,
    ):
        if per_page and batch_size is not None:
            raise ValueError(
                "Batches span pages, so pages can stand alone only without them"
            )
        self.feed = feed
        self.batch_size = batch_size
        self.per_page = per_page
        self._landed = raw_df
        self._batch_no = _batch_no(BATCH_SIZE if batch_size is None else batch_size)
        self._validated = validate(raw_df, feed)
        self.totals: Counter[str] = Counter()

        index = col("part_index")
        has_pages = "body" in raw_df.columns
        is_input_row = coalesce(index, lit(0)) == 0 if has_pages else lit(True)
        window = Window.partitionBy("run_id", "batch_no")
        committed = (
            lit(True) if batch_size is None else F.max("n_violating").over(window) == 0
        )
        self.pieces = (
            self._validated.groupBy(
                "run_id", self._batch_no, "part", "page_id", "source_endpoint"
            )
            .agg(
                *_verdict_counts(),
                count_if("not_array").alias("n_broken"),
                count_if("unusual").alias("n_unusual"),
                count_if(is_input_row).alias("n_landed"),
                F.min("fetched_at").alias("fetched_at"),
                F.min("src_pos").alias("first_pos"),
                F.max(index).alias("last_index"),
                coalesce(F.max(index) - F.min(index) + 1, lit(1)).alias("n_ids"),
            )
            .repartitionByRange("run_id", "batch_no")
            .withColumn("committed", committed)
        )

    def settle(self) -> Self:
        """Materialise ``pieces`` once, compute ``totals`` and allocate an id range to each row.

        Ids are prefix sums, computed by a window within each range partition and on the driver
        across partitions.
        """
        window = Window.partitionBy("slice").orderBy(
            "run_id", "batch_no", "first_pos", "part"
        )
        sums = (
            F.sum(expr(sql)).over(window).alias(name) for name, sql in _TOTALS.items()
        )
        pieces = truncate_lineage(
            self.pieces.withColumn("slice", spark_partition_id()).withColumns(
                {
                    "so_far": struct(*sums),
                    "is_last": lead("slice").over(window).isNull(),
                }
            )
        )
        partition_totals = sorted(
            pieces.filter("is_last").select("slice", "so_far").collect()
        )
        offsets = np.zeros(
            partition_totals[-1].slice + 1 if partition_totals else 1, np.int64
        )
        for partition_id, counts in partition_totals:
            offsets[partition_id] = self.totals["n_ids"]
            self.totals.update(counts.asDict())
        offset = lit(offsets)[col("slice")]
        self.pieces = pieces.withColumn("ids_so_far", offset + col("so_far.n_ids"))
        return self

    def accepted(self, last_id: int = 0) -> DataFrame:
        """Return the records to insert, with ids above ``last_id`` assigned in batch order.

        Call :meth:`settle` first.
        """
        committed = self.pieces.filter("committed AND n_sound > 0")
        if not self.per_page and self.totals["n_broken"]:
            committed = committed.join(
                self.pieces.filter("n_broken > 0"), "run_id", "left_anti"
            )
        id_base = max(last_id, 0) + col("ids_so_far") - col("last_index")
        id_bases = committed.select(
            "run_id", "batch_no", "part", id_base.alias("id_base")
        )
        id_bases = broadcast_if_small(id_bases, self.totals["n_pieces"])
        valid_records = self._records(self._landed, SOUND).select("*", self._batch_no)
        rows = valid_records.join(id_bases, ["run_id", "batch_no", "part"])
        row_id = (col("id_base") + col("part_index")).alias("id")
        return rows.select(row_id, *POSITION, *self.feed.columns, self._audited_page())

    def rejected(self) -> DataFrame:
        """Return quarantine rows for the invalid records.

        Call :meth:`settle` first. Only pages or batches with invalid records are revalidated.
        """
        raw_df, join_keys = self._landed, ["page_id"]
        if "body" not in raw_df.columns:
            raw_df = raw_df.select("*", self._batch_no)
            join_keys = ["run_id", "batch_no"]
        affected = self.pieces.filter("n_sound < n_records").select(join_keys)
        affected = broadcast_if_small(affected, self.totals["n_flawed"])
        invalid = self._records(
            raw_df.join(affected, join_keys, "left_semi"), MALFORMED, VIOLATING
        )
        feed_name = lit(self.feed.name).alias("feed_name")
        return invalid.select(feed_name, "page_id", *POSITION, "record", "reasons")

    def _records(self, raw_df: DataFrame, *verdicts: str) -> DataFrame:
        skip_fallback = "body" in raw_df.columns and not self.totals["n_unusual"]
        can_reuse = raw_df is self._landed and not skip_fallback
        validated = (
            self._validated if can_reuse else validate(raw_df, self.feed, skip_fallback)
        )
        return validated.filter(has_verdict(*verdicts))

    def _audited_page(self) -> Column:
        return (col("page_id") if self.per_page else lit(None).cast("bigint")).alias(
            "page_id"
        )

    def outcomes(self, *extra_aggs: Column) -> DataFrame:
        """Aggregate ``pieces`` per run or page into counts, status, error and ``extra_aggs``."""
        has_invalid_page = F.sum("n_broken") > 0
        n_committed = when(col("committed"), col("n_sound")).otherwise(0)
        fetched = when(has_invalid_page, 0).otherwise(F.sum("n_records"))
        inserted = when(has_invalid_page, 0).otherwise(F.sum(n_committed))
        return self.pieces.groupBy("run_id", self._audited_page()).agg(
            F.min("source_endpoint").alias("source_endpoint"),
            F.min("fetched_at").alias("fetched_at"),
            F.sum("n_landed").alias("n_landed"),
            fetched.alias("rows_fetched"),
            inserted.alias("rows_inserted"),
            (fetched - inserted).alias("rows_failed"),
            when(has_invalid_page, FAILED)
            .when(fetched == 0, NO_DATA)
            .when(fetched == inserted, SUCCESS)
            .otherwise(PARTIAL)
            .alias("status"),
            when(has_invalid_page, NOT_ARRAY_MESSAGE)
            .when(fetched == 0, NO_DATA_MESSAGE)
            .alias("error_message"),
            *extra_aggs,
        )


def find_rejected_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value the typed table would reject, skipping malformed records."""
    records, conversions = convert_fields(records, feed.fields)
    violations = (
        when(
            conversion.refused,
            struct(
                lit(field.source_key).alias("source_key"),
                lit(conversion.reason).alias("reason"),
                col(field.source_key).alias("source_text"),
            ),
        )
        for field, conversion in conversions.items()
    )
    any_rejected = reduce(
        or_, (conversion.refused for conversion in conversions.values())
    )
    findings = when(
        any_rejected & ~_any_infinite(conversions.values()), array(*violations)
    )
    return (
        records.select("run_id", "src_pos", findings.alias("_findings"))
        .select("run_id", "src_pos", inline_outer("_findings"))
        .filter(col("source_key").isNotNull())
    )


def profile_column_quality(records: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, unparseable and rejected values per source key in a single pass."""
    records, conversions = convert_fields(records, feed.fields)
    profiles = (
        struct(
            lit(field.source_key).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_missing(col(field.source_key))).alias("n_missing"),
            count_if(conversion.unparsed).alias("n_unparsed"),
            count_if(conversion.refused).alias("n_violations"),
        )
        for field, conversion in conversions.items()
    )
    return records.agg(array(*profiles).alias("_profiles")).select(inline("_profiles"))
