"""Impute missing prevalence values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from feedlens.checkpoints import truncate_lineage
from feedlens.feeds import CHRONIC
from feedlens.labels import AGE_ADJUSTED
from feedlens.operators.joins import materialise_lookup
from feedlens.plans.evaluation import report_errors
from feedlens.sources.tables import read_table
from feedlens.storage.folders import resolve_output_folder
from feedlens.storage.tables import publish_table

# Grouping columns for each factor, in fitting order.
_FACTORS = {
    "by_place": ("location_desc", "category"),
    "by_year": ("year_start", "category"),
    "by_breakdown": ("stratification1",),
}
# Shrink each factor toward 1, as if this many extra observations matched the estimate.
_PRIOR_WEIGHT = 0.5


def _apply_factors(df: DataFrame, join_key: str, factors: DataFrame) -> DataFrame:
    scaled = col("estimate") * coalesce("factor", lit(1.0))
    return (
        df.join(factors, join_key, "left").withColumn("estimate", scaled).drop("factor")
    )


def _with_estimates(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add the model's ``estimate`` and the ``baseline``, both fitted on ``training`` only.

    Factors are fitted sequentially, each by least squares on the remaining error.
    This requires only the count and sum for each combination of grouping keys.
    """
    n = col("n")
    total = col("total")
    estimate = col("estimate")
    groups = truncate_lineage(
        training.groupBy("question", *_FACTORS).agg(
            count("*").alias("n"), F.sum("data_value").cast("double").alias("total")
        )
    )
    mean = F.sum(total) / F.sum(n)
    global_mean = lit(groups.agg(mean).first()[0] or 0.0)
    question_means = materialise_lookup(
        groups.groupBy("question").agg(mean.alias("baseline"))
    )
    initial_values = dict.fromkeys(
        ["baseline", "estimate"], coalesce("baseline", global_mean)
    )
    groups = groups.join(question_means, "question", "left").withColumns(initial_values)
    df = df.join(question_means, "question", "left").withColumns(initial_values)

    raw_factor = try_divide(F.sum(total * estimate), F.sum(n * estimate * estimate))
    factor = 1 + (raw_factor - 1) * F.sum(n) / (F.sum(n) + _PRIOR_WEIGHT)
    for key in _FACTORS:
        factors = materialise_lookup(groups.groupBy(key).agg(factor.alias("factor")))
        groups = _apply_factors(groups, key, factors)
        df = _apply_factors(df, key, factors)
    return df


def impute_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an ``estimate`` for every age-adjusted row, whether its value is missing or known.

    The estimate is the question's mean multiplied by location, year and stratification factors.
    Rows whose id is a multiple of ten form the test set. The test RMSE of the model and of the
    question-mean baseline are published as ``imputation_errors``.
    """
    value = col("data_value")
    role = (
        when(value.isNull(), "missing")
        .when(col("id") % 10 == 0, "test")
        .otherwise("train")
    )
    keys = (xxhash64(*group_cols).alias(key) for key, group_cols in _FACTORS.items())
    df = (
        read_table(spark, data_dir, CHRONIC.table)
        .filter(col("data_value_type") == AGE_ADJUSTED)
        .select(
            "id",
            role.alias("role"),
            value,
            xxhash64("question").alias("question"),
            *keys
        )
    )
    estimated = _with_estimates(df, training=df.filter(col("role") == "train"))
    output_dir = resolve_output_folder(spark, output_dir).path
    columns = ["id", "role", "data_value", "estimate"]
    stored = publish_table(
        estimated.select(*columns, "baseline"), "imputed_prevalence", output_dir
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - value) ** 2))

    test_df = stored.filter(col("role") == "test")
    report_errors(
        test_df, rmse("estimate"), rmse("baseline"), "imputation_errors", output_dir
    )
    return stored.select(columns)
