"""Queries that run each operator with its default settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. A job
requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from feedlens.llm.decontamination import decontaminate
from feedlens.llm.documents import select_id_and_text
from feedlens.llm.jaccard_join import near_duplicate_groups
from feedlens.llm.labelled import is_held_out
from feedlens.llm.line_dedup import remove_repeated_lines
from feedlens.llm.packing import pack_documents
from feedlens.llm.quality_classifier import score_quality, train_quality_model
from feedlens.llm.quality_rules import screen_documents
from feedlens.llm.secret_scan import BASE_RULES, find_secrets
from feedlens.llm.token_store import write_tokens
from feedlens.llm.tokenizing import Vocabulary
from feedlens.llm.warc import read_archives, write_archives


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return screen_documents(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report the removed lines per document."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a checksum of matched item ids."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir))
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a digest of base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's location, size and checksum."""
    store = write_tokens(
        read_corpus_table(spark, data_dir), Vocabulary.load(), output_dir
    )
    return store.documents(with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each token sequence of each document."""
    return pack_documents(read_corpus_table(spark, data_dir), Vocabulary.load())


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archives = write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, archives, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )
