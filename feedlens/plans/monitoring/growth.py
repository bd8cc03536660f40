"""Growth, duplicate and cardinality metrics for the fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    struct,
)

from feedlens.feeds import DEATHS, Feed
from feedlens.functions.arithmetic import percent
from feedlens.functions.calendar import month_start
from feedlens.functions.predicates import all_not_null
from feedlens.functions.sketches import distinct_sketch, hash_columns
from feedlens.operators.grouping import reduce_by_key, compact_composite_key
from feedlens.plans.mortality.cells import CELL_KEY
from feedlens.sources.tables import union_feeds, read_table


def _first_load_months(facts_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate on the feed's columns, keeping the ``load_month`` of the lowest-id row."""
    string_columns = [field.name for field in feed.fields if field.dtype == "string"]
    keys = ["_texts", *(name for name in feed.columns if name not in string_columns)]
    # Long, repeated strings make up most of each row, so compact them to reduce shuffle size.
    month = month_start("ingested_at")
    keyed_df = facts_df.withColumns(
        {"_texts": compact_composite_key(facts_df, string_columns), "_month": month}
    )
    first_month = min_by("_month", "id").alias("load_month")
    return reduce_by_key(keyed_df, keys, lambda df: df.groupBy(*keys).agg(first_month))


def repeated_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows that duplicate a lower-id row, per table and load month."""

    def count_duplicates(feed: Feed) -> DataFrame:
        facts_df = read_table(spark, data_dir, feed.table)
        # Count duplicates as total rows minus first occurrences to avoid sorting each group.
        deduplicated_df = _first_load_months(facts_df, feed)
        month = month_start("ingested_at").alias("load_month")
        n_rows = count_if(~col("is_first"))
        return (
            facts_df.select(month, lit(False).alias("is_first"))
            .unionByName(
                deduplicated_df.select("load_month", lit(True).alias("is_first"))
            )
            .groupBy("load_month")
            .agg(
                n_rows.alias("n_rows"),
                (n_rows - count_if("is_first")).alias("n_repeats"),
            )
        )

    monthly_counts_df = union_feeds(count_duplicates, "table_name")
    return monthly_counts_df.withColumn(
        "repeat_pct", percent(col("n_repeats"), col("n_rows"))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per fact column, in one pass over each table."""

    def profile_columns(feed: Feed) -> DataFrame:
        facts_df = read_table(spark, data_dir, feed.table)
        # The inline generator keeps the hashing in codegen, which sketch aggregations do not use.
        hashes = struct(*(hash_columns(name).alias(name) for name in facts_df.columns))
        hashed_df = facts_df.select(inline(array(hashes)))
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                (count("*") - count(name)).alias("n_null"),
                hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
            )
            for name in facts_df.columns
        )
        return hashed_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return union_feeds(profile_columns, "table_name")


def approx_cell_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortality row and approximate distinct cell counts, per load month and cumulatively.

    The table is scanned once. The monthly HLL sketches are merged to count each cell only once.
    """
    cumulative_window = Window.orderBy("load_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = hll_union_agg("cells").over(cumulative_window)
    return (
        read_table(spark, data_dir, DEATHS.table)
        .filter(all_not_null(*CELL_KEY, "ingested_at"))
        .groupBy(month_start("ingested_at").alias("load_month"))
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch(hash_columns(*CELL_KEY)).alias("cells"),
        )
        .select(
            "load_month",
            "n_rows",
            F.sum("n_rows").over(cumulative_window).alias("rows_so_far"),
            hll_sketch_estimate("cells").alias("approx_cells"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_cells_so_far"),
        )
    )
