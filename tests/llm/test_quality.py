"""Tests for rule-based filtering and the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.isolation import IsolationForest
from feedlens.llm.quality_classifier import (
    QualityModel,
    score_quality,
    term_frequencies,
    train_quality_model,
)
from feedlens.llm.quality_rules import rule_statistics, screen_documents
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text, make_docs_df


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


def make_labeled_texts(count: int) -> tuple[list[str], list[int]]:
    """Return texts and quality labels, corrupting every fifth text with symbols or all caps."""
    texts = [
        make_random_text(80 + i % 200, i).replace(" t ", ". T ") for i in range(count)
    ]
    texts[0::10] = [text.replace(" ", "### ") for text in texts[0::10]]
    texts[5::10] = [text.upper().replace(" ", "!! ") for text in texts[5::10]]
    return texts, [int(i % 5 > 0) for i in range(count)]


def test_rule_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a a a",
        "a a a a",
        "#1 <b>\n#1 <b>\n #1 <b>\n \n ",
    ]
    texts += [
        make_random_text(300, seed, vocabulary=9).replace(" a ", "\n")
        for seed in range(20)
    ]
    stats_df = rule_statistics(documents(spark, texts, "n_words")).select(
        "doc_id", *plain.STATISTICS
    )
    assert_rows_equal(
        stats_df,
        [(i, *plain.compute_rule_statistics(text)) for i, text in enumerate(texts)],
    )


def test_base_rules_at_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(75)]
    word_lists = [words[:49], words[:50], words + words[:25], words[:74] + words[:25]]
    stats_df = rule_statistics(
        documents(spark, [" ".join(word_list) for word_list in word_lists])
    )
    assert_rows_equal(
        stats_df.select("doc_id", "base_failed"),
        list(enumerate([True, False, False, True])),
    )


def test_anomaly_score_increases_with_outlier_distance():
    samples = np.random.default_rng(0).normal(size=(1000, 3))
    scores = IsolationForest(samples).scores(
        np.array([[0, 0, 0], [2, 0, 0], [5, 0, 0], [50.0, 0, 0]])
    )
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < scores[-1] < 1


def test_isolation_forest_rejects_unlabeled_low_quality_documents(spark):
    texts, quality = make_labeled_texts(600)
    labels_df = make_labels_df(
        spark, [*enumerate(quality[:400]), (None, 1), (3, None), (10**6, 0)]
    )
    screened_df = screen_documents(
        documents(spark, texts, "kept"), labels_df, training_rows=200
    )
    held_out = to_tuples(screened_df.filter("doc_id >= 400").select("doc_id", "kept"))
    assert (
        len(held_out) == 200
        and sum(is_kept == quality[doc_id] for doc_id, is_kept in held_out) >= 196
    )


def test_only_base_rules_apply_without_labels(spark):
    noisy_text = make_random_text(90, 1).replace(" ", "### ")
    docs_df = make_docs_df(
        spark,
        [(1, noisy_text), (1, noisy_text), (None, noisy_text), (2, None), (3, "")],
    )
    screened_df = screen_documents(docs_df, make_labels_df(spark, [])).select(
        "doc_id", "kept"
    )
    assert_rows_equal(
        screened_df, [(1, True), (1, True), (None, True), (2, False), (3, False)]
    )


@pytest.mark.parametrize("neighbours", [1, 5, 1000])
def test_scores_match_cosine_weighted_knn_vote(neighbours):
    texts = pa.array(make_labeled_texts(90)[0])
    labels = np.random.default_rng(0).integers(0, 2, 60)
    model = QualityModel.fit(term_frequencies(texts[:60]), labels, dimensions=16)
    for text, score in zip(texts[60:], model.scores(texts[60:], neighbours)):
        vector = term_frequencies(pa.array([text]))[0] @ model.projection
        similarities = [
            vector @ train_vector / np.linalg.norm(vector)
            for train_vector in model.vectors
        ]
        nearest = sorted(zip(similarities, labels), reverse=True)[:neighbours]
        expected = np.average(
            [label for _, label in nearest], weights=[max(sim, 0) for sim, _ in nearest]
        )
        assert score == pytest.approx(expected, abs=1e-4)


def test_knn_vote_includes_all_tied_neighbours():
    identical_texts = pa.array(["the same text"] * 4)
    model = QualityModel.fit(
        term_frequencies(identical_texts), np.array([1, 0, 0, 0]), dimensions=8
    )
    assert model.scores(identical_texts[:1], neighbours=1) == pytest.approx([0.25])


def test_classifier_trains_on_bounded_sample_and_scores_all_rows(spark):
    texts, quality = make_labeled_texts(500)
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = make_docs_df(spark, rows, "score", "quality")
    labels_df = make_labels_df(
        spark, [*enumerate(quality[:300]), (0, 1), (None, 1), (10**6, 0)]
    )
    model = train_quality_model(docs_df, labels_df, training_rows=150)
    assert len(model.vectors) == 150

    scored = score_quality(docs_df, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(row.score == 0 for row in scored if not plain.words(row.text))
    assert all(
        row.predicted == quality[row.doc_id] for row in scored if row.doc_id is not None
    )
    assert {row.quality for row in scored} == {"mine"}


def test_model_without_labels_rejects_only_blank_texts(spark):
    docs_df = documents(spark, ["some words", " ", None])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, make_labels_df(spark, []))
    )
    assert_rows_equal(scored_df.drop("text"), [(0, 0.5, 1), (1, 0.0, 0), (2, 0.0, 0)])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = make_labels_df(spark, [(1, 1)])
    assert_rows_equal(screen_documents(docs_df, labels_df), [])
    assert_rows_equal(
        score_quality(docs_df, train_quality_model(docs_df, labels_df)), []
    )
