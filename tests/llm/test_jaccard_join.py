"""Test near-duplicate grouping against an all-pairs reference implementation."""

import numpy as np
import pytest

from feedlens.llm import jaccard_join, shingles
from feedlens.llm.jaccard_join import (
    choose_prefix_matches,
    drop_near_duplicates,
    near_duplicate_groups,
)
from feedlens.llm.postings import Jaccard
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    make_docs_df,
)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build variants above and below the threshold, a chain of overlaps, and shared boilerplate."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed in range(25):
        original = make_random_text(10 + 12 * seed, seed)
        texts += [
            apply_random_edits(original, variant * seed // 12, variant)
            for variant in range(8)
        ]
    chain_words = make_random_text(400, 98).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{make_random_text(100, 99)} {make_random_text(n_words, n_words)}"
        for n_words in range(60)
    ]
    return {(i * 7919) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "threshold, width, max_matches", [(0.75, 5, 8), (0.5, 2, 3), (1.0, 1, 1)]
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, threshold, width, max_matches
):
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 3000)
    monkeypatch.setattr(shingles, "HOT_FREQUENCY", 8)
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts, "token", "size", "group", "component_id")
    groups = near_duplicate_groups(docs, threshold, width, max_matches)
    assert_rows_equal(groups, plain.find_near_duplicate_groups(texts, threshold, width))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    canonical_ids = {}
    expected = []
    for doc_id in sorted(texts):
        if (doc_shingles := plain.shingles(texts[doc_id])) in canonical_ids:
            expected.append((doc_id, canonical_ids[doc_shingles], 1.0))
        elif doc_shingles:
            pairs = (
                (doc_id, i, len(doc_shingles & s) / len(doc_shingles | s))
                for s, i in canonical_ids.items()
            )
            expected += [pair for pair in pairs if pair[2] >= 0.75]
            canonical_ids[doc_shingles] = doc_id
    assert_rows_equal(jaccard_join.similar_pairs(documents(spark, texts)), expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(60_000)]
    texts = [
        words[:104],
        words[:79],
        words[26:104],
        words,
        words[:30_000] + words[:29_999:-1],
    ]
    groups = near_duplicate_groups(documents(spark, [" ".join(text) for text in texts]))
    assert_rows_equal(
        groups, [(0, 100, 0), (1, 75, 0), (2, 74, 2), (3, 59_996, 3), (4, 59_996, 4)]
    )


@pytest.mark.parametrize("n_notices", [0, 3000])
def test_join_cost_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch, n_notices
):
    def links_spy(candidates, *args, wrapped=jaccard_join._links):
        candidate_counts.append(candidates.count())
        return wrapped(candidates, *args)

    candidate_counts = []
    original = make_random_text(120, 1)
    n_copies = 1500
    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    texts = [f"{apply_random_edits(original, 1, i)} copy{i}" for i in range(n_copies)]
    # With even more frequent boilerplate appended, the original heads its posting lists but matches no copy.
    boilerplate = make_random_text(100, 2)
    texts += [
        f"{original} {boilerplate}",
        *(f"{original[-40:]} {boilerplate}" for _ in range(n_notices)),
    ]
    groups = near_duplicate_groups(documents(spark, texts)).filter(
        f"doc_id < {n_copies}"
    )
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, n_copies)])
    assert sum(candidate_counts) < 150 * n_copies


def test_prefix_is_extended_only_while_cost_is_low():
    rare_throughout = [2] * 100
    common_after_prefix = [2] * 17 + [10**6] * 83
    frequencies = np.array(rare_throughout + common_after_prefix + [5])
    bounds = np.array([0, 100, 200, 201])
    sizes = np.array([100, 100, 1])
    assert choose_prefix_matches(
        frequencies, bounds, sizes, Jaccard(0.75), 8
    ).tolist() == [8, 3, 1]


def test_handles_duplicate_and_null_doc_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "B"),
        (2, "B"),
        (3, "a"),
        (None, "b"),
        (None, None),
    ]
    docs = make_docs_df(spark, rows, "row")
    expected_groups = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (None, 1, None),
        (None, 0, None),
    ]
    assert_rows_equal(near_duplicate_groups(docs), expected_groups)
    expected_docs = [
        (1, "b", "mine"),
        (3, "a", "mine"),
        (None, "b", "mine"),
        (None, None, "mine"),
    ]
    assert_rows_equal(drop_near_duplicates(docs), expected_docs)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, [])), [])
