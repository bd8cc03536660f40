"""Test line deduplication against an all-pairs reference implementation."""

import random

import pytest
from pyspark.sql.functions import length

from feedlens.llm import line_dedup, line_filters
from feedlens.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    make_docs_df,
)

RESULT_COLUMNS = ("doc_id", "text", "removed_lines")


def make_shuffled_variants() -> dict[int, str | None]:
    """Build texts mixing variants of 2- to 1,500-word lines with many short, small-vocabulary lines."""
    lines = [make_random_text(3 + seed % 9, seed, vocabulary=14) for seed in range(600)]
    for seed, n_words in enumerate([*range(2, 130, 3), 400, 1500]):
        original = make_random_text(n_words, seed)
        lines += [
            apply_random_edits(original, variant * n_words // 25, variant)
            for variant in range(8)
        ]
    random.Random(0).shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]
    return {(i * 7919) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize("threshold", [0.8, 0.4, 1.0])
def test_removed_lines_match_all_pairs_reference(spark, threshold):
    texts = make_shuffled_variants()
    result = remove_repeated_lines(documents(spark, texts), threshold)
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), plain.deduplicate_lines(texts, threshold)
    )


def test_salting_weak_signatures_and_unranked_words_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_BUCKET", 20)
    monkeypatch.setattr(line_dedup, "RANKED_WORDS", 5)
    monkeypatch.setattr(line_filters, "FIRST_CANDIDATES", 1)
    monkeypatch.setattr(line_filters, "_MAX_BLOCKS", 1)
    texts = make_shuffled_variants()
    result = remove_repeated_lines(documents(spark, texts), 0.6)
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), plain.deduplicate_lines(texts, 0.6)
    )


def test_near_duplicates_of_removed_lines_are_also_removed(spark):
    texts = ["a b c d\n\nD C B A a", "a b c d e\n \nkept", "a b c d e f", "a b c x y"]
    docs = documents(spark, texts, "n_lines", "line").withColumn(
        "n_chars", length("text")
    )
    assert_rows_equal(
        remove_repeated_lines(docs),
        [
            (0, "a b c d\n", 3, "mine", 8, [2]),
            (1, " \nkept", 3, "mine", 6, [0]),
            (2, "", 1, "mine", 0, [0]),
            (3, "a b c x y", 1, "mine", 9, []),
        ],
    )


def test_verification_cost_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    def verification_spy(pairs, *args, wrapped=line_dedup._verified):
        candidate_counts.append(pairs.count())
        return wrapped(pairs, *args)

    candidate_counts, n_copies = [], 5000
    monkeypatch.setattr(line_dedup, "_verified", verification_spy)
    monkeypatch.setattr(line_dedup, "POSTINGS_PER_BUCKET", 1000)
    docs = documents(
        spark, [f"{make_random_text(30, 1)} copy{i}" for i in range(n_copies)]
    )
    assert_rows_equal(
        remove_repeated_lines(docs).filter("text != ''").select("doc_id"), [(0,)]
    )
    assert sum(candidate_counts) < 20 * n_copies


def test_handles_duplicate_and_null_doc_ids(spark):
    rows = [(None, "a\na"), (1, "a"), (1, "a"), (2, "a"), (2, "b\na"), (3, None)]
    result = remove_repeated_lines(make_docs_df(spark, rows)).select(*RESULT_COLUMNS)
    assert_rows_equal(
        result, [(None, "a\na", []), (1, "a", []), (2, "b", [1]), (3, None, [])]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])
