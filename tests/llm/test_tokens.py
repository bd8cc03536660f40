"""Tests for tokenization, directly addressable codes and the token store."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import tokenizing, words
from feedlens.llm.direct_codes import Segment, encode_segment
from feedlens.llm.files import created
from feedlens.llm.token_store import TokenStore, write_tokens
from feedlens.llm.tokenizing import DEFAULT_VOCABULARY, END_ID, Encoder, Vocabulary
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text, make_docs_df

FRAGMENTS = [*" \n\t 　\x85aé語1.'<😀", "  ", "\n\n", "'s", "the", "<|endoftext|>"]


@cache
def encoders(name: str = DEFAULT_VOCABULARY) -> tuple[Encoder, Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return Encoder(Vocabulary.load(path)), Tokenizer.from_file(path)


def reference_token_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids + [END_ID]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = encoders(name)[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_full_cache_evicts_most_recently_added_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 2)
    encoder = Encoder(Vocabulary.load())
    for text in ("one two three", "one four"):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)
    assert encoder.known.to_pylist() == [b"one", b" four"]


@pytest.mark.parametrize("n_symbols", [1, 256, 257, 70_000])
def test_segment_supports_random_access_with_small_reads(n_symbols):
    def read_at(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return content[offset : offset + size]

    rng, read_sizes = np.random.default_rng(0), []
    ids = rng.permutation([*range(n_symbols), *(rng.zipf(1.3, 5000) % n_symbols)]) * 3
    segment_bytes = encode_segment(
        pa.array([None, -4]), ids, np.array([0, 1, len(ids)])
    )
    content = b"before" + segment_bytes
    segment = Segment(read_at, len(b"before"))
    assert segment.n_bytes == len(segment_bytes) and (segment.tokens() == ids).all()
    assert [column.tolist() for column in segment.documents()] == [
        [None, -4],
        [0, 1, len(ids)],
    ]
    for position in [*range(1100), len(ids) - 1]:
        read_sizes.clear()
        assert segment.token_at(position) == ids[position] and sum(read_sizes) < 160
    with pytest.raises(IndexError):
        segment.token_at(len(ids))


def test_segment_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="no token segment"):
        Segment(lambda size, offset: bytes(size))


def test_token_store_round_trip_and_position_lookup(spark, output_dir, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 2**14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(30 * seed, seed) for seed in range(60)),
    ]
    rows = [(None, "no id"), *((3 * i - 20, text) for i, text in enumerate(texts))]
    rows.append(rows[-1])
    write_tokens(
        make_docs_df(spark, rows[::-1], "start"), Vocabulary.load(), output_dir, 5000
    )
    store, all_ids, expected = TokenStore(spark, output_dir), [], []
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        checksum = zlib.crc32(np.array(ids, "<u4"))
        expected.append((doc_id, len(all_ids), len(ids), checksum, ids[0], ids))
        all_ids += ids
    assert store.segments().count() > 10
    assert_rows_equal(store.documents(), expected)

    valid_lookups = [
        (pos, all_ids[pos])
        for pos in [0, 0, *range(7, len(all_ids), 97), len(all_ids) - 1]
    ]
    lookups = [*valid_lookups, (-1, None), (len(all_ids), None), (None, None)]
    assert_rows_equal(
        store.tokens_at(literal_table(spark, lookups, "position long, start long")),
        lookups,
    )


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    uri = f"file:{tmp_path}/tokens.dac"
    with pytest.raises(OSError, match="lost"), created(uri) as file:
        file.write(b"half")
        raise OSError("lost")
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with created(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_write_tokens_accepts_empty_input_and_rejects_existing_store(spark, output_dir):
    assert_rows_equal(
        write_tokens(documents(spark, []), Vocabulary.load(), output_dir).documents(),
        [],
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["a"]), Vocabulary.load(), output_dir)
