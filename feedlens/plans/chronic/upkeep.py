"""Deduplicate the chronic-disease table and incrementally refresh its summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from feedlens.feeds import CHRONIC
from feedlens.functions.arithmetic import sum_or_zero
from feedlens.operators.grouping import reduce_by_key
from feedlens.operators.validation import LoadValidation
from feedlens.plans.chronic.prevalence import prevalence_values
from feedlens.sources.tables import read_records, read_table
from feedlens.storage.folders import resolve_output_folder
from feedlens.storage.tables import PublishedTable


def _deduplicate_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CHRONIC.columns).agg(
        F.min("id").alias("id"),
        min_by("ingested_at", "id").alias("ingested_at"),
        count("*").alias("n_copies"),
    )


def compact_chronic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a deduplicated table with the lowest-id row and row count of each duplicate group.

    Duplicates match on every column except id and ingestion time. The result is published only
    if the group counts sum to the input row count.
    """
    rows = read_table(spark, data_dir, CHRONIC.table)
    deduplicated = reduce_by_key(rows, CHRONIC.columns, _deduplicate_records)
    compacted = deduplicated.select(*rows.columns, "n_copies")
    table = PublishedTable(resolve_output_folder(spark, output_dir), "compact_chronic")
    with table.new_version() as staging:
        actual = staging.store(compacted).agg(sum_or_zero("n_copies")).first()[0]
        if actual != (expected := rows.count()):
            raise RuntimeError(
                f"The compacted table accounts for {actual} of {expected} rows"
            )
    return table.read()


class PrevalenceSummary:
    """Track prevalence counts and sums per state and category, along with the processed runs.

    Both tables are updated atomically, so a run is never counted twice or lost.
    """

    _TOTALS = "state string, category string, n_values bigint, n_added bigint, total decimal(38,8)"
    _RUNS = "run_id bigint"

    def __init__(self, table: PublishedTable):
        self.table = table

    def start(self, facts: DataFrame) -> None:
        """Initialise the summary from the fact table. Later refreshes do not rescan it."""
        empty_runs = facts.sparkSession.range(0).toDF("run_id")
        self._publish(self._contributions(facts, added=False), empty_runs)

    def add_runs(self, records: DataFrame) -> None:
        """Update the summary with the records a load would accept from unprocessed runs."""
        processed_runs = (self.table.current() / "runs").read(self._RUNS)
        new_records = records.join(processed_runs, "run_id", "left_anti")
        validation = LoadValidation(new_records, CHRONIC).settle()
        if validation.totals["n_records"]:
            deltas = self._contributions(validation.accepted(), added=True)
            new_runs = validation.pieces.select("run_id").distinct()
            self._publish(
                self._totals().unionByName(deltas), processed_runs.unionByName(new_runs)
            )

    def means(self) -> DataFrame:
        mean = col("total").cast("double") / col("n_values")
        return self._totals().withColumn("avg_prevalence", mean).drop("total")

    def _totals(self) -> DataFrame:
        return (self.table.current() / "totals").read(self._TOTALS)

    @staticmethod
    def _contributions(indicators: DataFrame, added: bool) -> DataFrame:
        return prevalence_values(indicators).select(
            "state",
            "category",
            lit(1).alias("n_values"),
            lit(int(added)).alias("n_added"),
            col("data_value").cast("decimal(38,8)").alias("total"),
        )

    def _publish(self, contributions: DataFrame, runs: DataFrame) -> None:
        sums = (F.sum(name).alias(name) for name in ("n_values", "n_added", "total"))
        with self.table.new_version() as staging:
            (staging / "totals").store(
                contributions.groupBy("state", "category").agg(*sums)
            )
            (staging / "runs").store(runs)


def refresh_prevalence_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the mean prevalence per state and category from the landed runs.

    ``n_added`` counts the values that came from landed runs rather than the fact table.
    """
    table = PublishedTable(
        resolve_output_folder(spark, output_dir), "prevalence_summary"
    )
    summary = PrevalenceSummary(table)
    if not table.exists():
        summary.start(read_table(spark, data_dir, CHRONIC.table))
    summary.add_runs(read_records(spark, data_dir, CHRONIC))
    return summary.means()
