"""Test benchmark decontamination against an exhaustive n-gram search. All items are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from feedlens.llm.automaton import SuffixAutomaton
from feedlens.llm.decontamination import decontaminate
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text, make_docs_df

TOKENS = st.lists(st.integers(0, 2), max_size=14)


def make_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id bigint, text string")


@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3)),
)
def test_automaton_finds_all_ngrams_and_longest_match(items, stream):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [width for _, width in items]
    )
    all_ngrams = {
        ngram
        for item, _ in items
        for n in range(15)
        for ngram in plain.windows(item, n)
    }
    hits = set()
    for end, width, state, match_length in automaton.find(stream):
        hits |= {(end, item_idx) for item_idx in automaton.windows[state][width]}
        assert end - match_length == min(
            start for start in range(end) if tuple(stream[start:end]) in all_ngrams
        )
    assert hits == {
        (start + width, item_idx)
        for item_idx, (item, width) in enumerate(items)
        for start, ngram in enumerate(plain.windows(stream, width))
        if ngram in plain.windows(item, width)
    }


@pytest.mark.parametrize(
    "min_words, coverage, shard_chars", [(10, 1.0, 10**6), (6, 0.7, 300)]
)
def test_hits_match_exhaustive_ngram_search(spark, min_words, coverage, shard_chars):
    items = [
        (item_id, make_random_text(4 + item_id, item_id, vocabulary=6))
        for item_id in range(25)
    ]
    items += [
        (3, "One"),
        (None, "two words"),
        (90, None),
        (91, "?!"),
        (92, items[20][1]),
        items[5],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(400, 100 + seed, vocabulary=7) for seed in range(30)),
    ]
    texts += [f"x {text.upper().replace(' ', ', ')[3:]} y" for _, text in items[:25]]
    index = plain.index_benchmark_windows(items, min_words, coverage)
    docs = documents(spark, texts, "n_hit", "item_id")
    benchmark = make_benchmark_df(spark, items)

    cleaned = decontaminate(
        docs, benchmark, min_words, coverage, shard_chars=shard_chars
    ).collect()
    assert len(cleaned) == len(texts)
    for row in cleaned:
        text = texts[row.doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == plain.find_benchmark_hits(
            text, index
        )
        assert plain.find_benchmark_hits(row.text, index)[1] == 0
        assert (row.text == text) == (row.n_hit == 0)


def test_removes_matched_spans_and_rejects_mostly_contaminated_docs(spark):
    item = "a b c d e f g h i j k l"
    clean_text = make_random_text(50_000, 1)
    rows = [
        (1, f"{clean_text} É (B c d e f g h i j K-l). End"),
        (2, item),
        (2, item),
        (None, item[:17]),
    ]
    docs = make_docs_df(spark, rows).withColumn("n_chars", length("text"))
    cleaned = decontaminate(docs, make_benchmark_df(spark, [(7, item)]))
    assert_rows_equal(
        cleaned.select("text", "n_chars", "longest_match", "hit_spans", "kept"),
        [
            (
                f"{clean_text} É (…). End",
                len(clean_text) + 11,
                11,
                [{"start": 50_001, "end": 50_012}],
                True,
            ),
            *[("…", 1, 12, [{"start": 0, "end": 12}], False)] * 2,
            (item[:17], 17, 0, [], True),
        ],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    unchanged = decontaminate(
        documents(spark, ["a b", None]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(
        unchanged.select("text", "n_words", "kept"), [("a b", 2, True), (None, 0, True)]
    )
    assert_rows_equal(
        decontaminate(documents(spark, []), make_benchmark_df(spark, [(1, "a")])), []
    )
