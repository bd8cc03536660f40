"""Pipeline that transforms raw documents into packed training batches.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from feedlens.llm.decontamination import decontaminate
from feedlens.llm.documents import apply_preserving_columns
from feedlens.llm.jaccard_join import drop_near_duplicates
from feedlens.llm.labelled import is_held_out
from feedlens.llm.line_dedup import has_words, remove_repeated_lines
from feedlens.llm.packing import pack_documents
from feedlens.llm.quality_classifier import score_quality, train_quality_model
from feedlens.llm.queries import read_corpus_table
from feedlens.llm.stages import materialise
from feedlens.llm.tokenizing import Vocabulary
from feedlens.storage.folders import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Each row is scored independently on its full text. If there are no labels, every text with at
    least one word is kept.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_quality_model(docs, labels)
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    Rows with no words or a null ID pass through unchanged. Rows with the same ID collapse to one.
    """
    has_content = (size("removed_lines") == 0) | has_words(col("text"))
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(has_content)
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates.

    Rows with no words or a null ID are never near-duplicates. Rows with the same ID collapse to one.
    """
    return apply_preserving_columns(docs, drop_near_duplicates)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Each row is processed independently. Null and empty texts are kept. If the benchmark is empty,
    all rows are kept.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: decontaminate(df, benchmark).filter("kept")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and assign every resulting sequence to a batch and slot.

    Long texts are split into several sequences. Null and empty texts produce only the end token.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back by
    the next stage. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), output_root / name)
    return docs
