"""Tests for the corpus operators with default settings on realistic sample tables."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedlens.llm import queries
from feedlens.llm.chat import build_chat_windows, conversation_digests
from feedlens.llm.secret_scan import RULES
from feedlens.llm.trigrams import (
    candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from feedlens.storage.folders import Folder
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import plain
from tests.llm.test_tokens import reference_token_ids
from tests.test_plans import plan
from tests.test_resilience import simulate_executor_loss


@pytest.fixture(autouse=True)
def plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of each stored table and simulate executor loss after each write."""

    def patched_store(folder, df, original_store=Folder.store):
        captured_plans.append(plan(df))
        stored_df = original_store(folder, df)
        simulate_executor_loss(spark)
        return stored_df

    captured_plans = []
    monkeypatch.setattr(Folder, "store", patched_store)
    return captured_plans


@pytest.fixture(scope="module")
def column(sample_dir):
    def read_column(table: str, key_col: str, value_col: str) -> dict:
        pairs = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=[key_col, value_col]
        )
        return dict(sorted(to_tuples(pairs)))

    return read_column


@pytest.fixture(scope="module")
def texts(column) -> dict[int, str]:
    return column("documents", "doc_id", "text")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def label_recall(predictions: list[tuple], true_labels: dict, label: int) -> float:
    return np.mean(
        [
            predicted == label
            for i, predicted in predictions
            if true_labels.get(i) == label
        ]
    )


def test_rule_verdicts(spark, sample_dir, texts, column):
    screened_df = queries.rule_verdicts(spark, sample_dir)
    stats_df = screened_df.select("doc_id", *plain.STATISTICS)
    assert_rows_equal(
        stats_df,
        [
            (doc_id, *plain.compute_rule_statistics(text))
            for doc_id, text in texts.items()
        ],
    )
    assert screened_df.where("base_failed AND kept").isEmpty()
    predictions = to_tuples(
        screened_df.where("NOT base_failed").select("doc_id", "kept")
    )
    true_labels = column("labels", "doc_id", "quality")
    assert (
        label_recall(predictions, true_labels, 1) > 0.98
        and label_recall(predictions, true_labels, 0) > 0.9
    )


def test_quality_scores_on_held_out_labels(spark, sample_dir, texts, column):
    scores = queries.quality_scores(spark, sample_dir).collect()
    held_out = [(row.doc_id, row.predicted) for row in scores if row.held_out]
    assert len(scores) == len(texts)
    assert sorted(dict(held_out)) == [
        i for i in texts if zlib.crc32(b"%d" % i) % 5 == 0
    ]
    true_labels = column("labels", "doc_id", "quality")
    assert (
        label_recall(held_out, true_labels, 1) > 0.98
        and label_recall(held_out, true_labels, 0) > 0.9
    )


def test_near_duplicates(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        plain.find_near_duplicate_groups(texts),
    )


def test_deduplicated_lines(spark, sample_dir, texts):
    result_df = queries.deduplicated_lines(spark, sample_dir).select(
        "doc_id", "text", "removed_lines"
    )
    assert_rows_equal(result_df, plain.deduplicate_lines(texts))


def test_benchmark_overlap(spark, sample_dir, texts, column):
    benchmark_index = plain.index_benchmark_windows(
        column("benchmark", "item_id", "text").items()
    )
    expected = []
    for doc_id, text in texts.items():
        n_words, n_hit, items = plain.find_benchmark_hits(text, benchmark_index)
        expected.append(
            (doc_id, n_words, n_hit, len(items), sha256(",".join(items)), n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlap(spark, sample_dir).drop("longest_match"), expected
    )


def test_secret_findings(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = plain.find_base_secrets(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert_rows_equal(
        queries.secret_findings(spark, sample_dir).drop("spans"), expected
    )


def test_token_files_and_packed_sequences(spark, sample_dir, texts):
    token_ids = [reference_token_ids(text) for text in texts.values()]
    token_counts = list(map(len, token_ids))
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = list(
        zip(texts, accumulate(token_counts, initial=0), token_counts, checksums)
    )
    assert_rows_equal(queries.token_files(spark, sample_dir).drop("first_id"), expected)
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert_rows_equal(
        packed_df.groupBy("doc_id").sum("n_tokens"), list(zip(texts, token_counts))
    )


def test_archived_pages(spark, sample_dir, column):
    pages = column("pages", "page_id", "html").items()
    result_df = queries.archived_pages(spark, sample_dir)
    expected = [
        (page_id, len(html.encode()), sha256(html), None) for page_id, html in pages
    ]
    assert_rows_equal(
        result_df.select("page_id", "payload_bytes", "payload_digest", "error"),
        expected,
    )


def test_chat_and_secret_scan_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, plans
):
    turns_df = queries.read_corpus_table(spark, sample_dir, "conversations")
    index = build_trigram_index(queries.read_corpus_table(spark, sample_dir))
    results = [
        conversation_digests(build_chat_windows(turns_df)),
        candidate_blocks(index, [build_trigram_query(RULES[0].pattern)]),
        queries.secret_findings(spark, sample_dir),
    ]
    plan_text = "".join([*plans, *map(plan, results)])
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_text)
