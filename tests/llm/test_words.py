"""Tests for batched word splitting, hashing and shingling."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from feedlens.llm.arrays import from_binary, slices_by_weight, to_binary
from feedlens.llm.postings import most_frequent_tokens
from feedlens.llm.words import NOT_ALPHANUMERIC, Words
from feedlens.sources.tables import literal_table
from tests.llm import plain

TEXTS = st.lists(st.none() | st.text("ab É\n\t\x00.A") | st.text(), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    decoded_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [decoded_words[start:end] for start, end in pairwise(words.bounds)]


@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(["not in the slice", *texts], pa.string())[1:]
    assert to_word_lists(Words(column)) == list(map(plain.words, texts))
    assert to_word_lists(Words(column, NOT_ALPHANUMERIC, lower=True)) == list(
        map(plain.normalised, texts)
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    distinct_words = [
        "a" * n + char + "a" * m for n in range(45) for m in range(12) for char in "b\0"
    ]
    hashes = (
        Words(pa.array([" ".join(distinct_words), "\t".join(distinct_words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(distinct_words)


@given(st.lists(st.text("ab ", max_size=20), max_size=8))
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    word_lists = [words for words in map(plain.words, texts) if words]
    shingles = [
        window
        for words in word_lists
        for window in plain.windows(words, min(3, len(words)))
    ]
    hashes = Words(pa.array(texts, pa.string())).shingles(3)[0].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_slices_by_weight_are_bounded_and_cover_all_items():
    slices = slices_by_weight(np.array([3, 3, 20, 0, 4, 3]), 6)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_from_binary_decodes_sliced_array():
    packed = to_binary(np.arange(6), np.array([0, 2, 2, 5, 6]))
    values, offsets = from_binary(packed[1:3], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_most_frequent_tokens_respects_limit(spark):
    counts_df = literal_table(
        spark, [(1, 9), (2, 5), (3, 5), (4, 7)], "token long, count long"
    )
    actual = [
        most_frequent_tokens(counts_df, limit).index.tolist() for limit in (0, 3, 4)
    ]
    assert actual == [[], [4, 1], [2, 3, 4, 1]]
