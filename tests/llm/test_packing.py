"""Tests for length bucketing and sequence batching."""

from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlens.llm import packing
from feedlens.llm.packing import bucket_boundaries, pack_documents, padded_batches
from feedlens.llm.tokenizing import Vocabulary
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text, make_docs_df
from tests.llm.test_tokens import reference_token_ids

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=11
)


def total_padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b - size for b in boundaries if b >= size)
        for size, n in histogram.items()
    )


@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*b, max_length]) for b in candidates
    )


def test_batches_contain_each_token_once_and_respect_token_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "_SEQUENCES_PER_BAND", 30)
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(seed, seed) for seed in range(150))]
    rows = [*enumerate(texts), (40, texts[40]), (None, "no id")]
    docs_df = make_docs_df(spark, rows, "bucket", "n_tokens")
    packed_df = pack_documents(
        docs_df, Vocabulary.load(), 128, 5, token_budget=500, with_ids=True
    )
    sequences = packed_df.orderBy("batch_id", "slot").collect()

    tokenized_docs = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    chunks = [
        (i, start, *ids[start : start + 128])
        for i, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    ]
    assert Counter(
        (row.doc_id, row.token_start, *row.ids) for row in sequences
    ) == Counter(chunks)
    histogram = Counter(row.n_tokens for row in sequences)
    min_padding = total_padding(histogram, bucket_boundaries(histogram, 5))
    assert sum(row.padded_length - row.n_tokens for row in sequences) == min_padding

    batches = [list(batch) for _, batch in groupby(sequences, lambda row: row.batch_id)]
    matrices = padded_batches(packed_df, pad_id=-1).orderBy("batch_id").collect()
    for batch_id, (batch, matrix) in enumerate(zip(batches, matrices, strict=True)):
        [width] = {row.padded_length for row in batch}
        is_last_in_bucket = (
            batch_id + 1 == len(batches)
            or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert (
            len(batch) == 500 // width
            or is_last_in_bucket
            and len(batch) < 500 // width
        )
        assert matrix.batch_id == batch_id and [row.slot for row in batch] == list(
            range(len(batch))
        )
        assert matrix.input_ids == [
            row.ids + [-1] * (width - row.n_tokens) for row in batch
        ]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(pack_documents(documents(spark, []), Vocabulary.load()), [])


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_documents(
            documents(spark, []), Vocabulary.load(), max_length=9, token_budget=8
        )
