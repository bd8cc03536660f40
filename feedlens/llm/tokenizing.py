"""Tokenize texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm.arrays import counts_to_offsets, from_binary, concat_ranges, to_binary
from feedlens.llm.words import byte_membership_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

_CACHED_IDS = 2**21
_PIECES_PER_CALL = 256

# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
_LETTERS = string.ascii_letters.encode()
_CLOSING_PUNCTUATION = b".,:;!?)"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the EOS token id appended to every document."""

    definition: str
    end_id: int = END_ID

    @classmethod
    def load(cls, path: str | None = None, end_id: int = END_ID) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level BPE vocabulary in TOKENIZER_DIR.

        The definition is serialised with the tasks, so the executors do not need the file.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text("utf-8"), end_id)


def _word_start_bytes(config: dict) -> set[int]:
    """Return the bytes that make it safe to split a text before a preceding space or newline.

    A plain byte-level tokenizer never merges across such a boundary, or between a letter and
    closing punctuation. For other tokenizers the set is empty and texts are encoded unsplit.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not config["model"].get("dropout")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            set(token["content"].encode()) & {*b" \n", *_CLOSING_PUNCTUATION}
            for token in added_tokens
        )
    )
    return (
        _VISIBLE_LEAD_BYTES - {token["content"].encode()[0] for token in added_tokens}
        if is_plain_byte_level
        else set()
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word. Output matches encoding the full text."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.end_id = vocabulary.end_id
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.openers = _word_start_bytes(json.loads(vocabulary.definition))
        # Byte-level tokens use one character per byte, whereas added tokens are literal text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self.token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self.known = pa.array([], pa.binary())
        self.known_ids = np.zeros(0, np.uint32)
        self.known_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return EOS-terminated token ids and offsets for valid UTF-8 texts. Nulls count as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._by_piece(texts) if self.openers else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _opens_word(self, data: bytes) -> np.ndarray:
        padded = data + b"  "
        return (
            byte_membership_mask(padded, b" \n")[:-1]
            & byte_membership_mask(padded, self.openers)[1:]
        )

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts, np.uint8)
        data = content.tobytes()
        is_boundary = self._opens_word(data)
        is_boundary[1:-1] |= (
            byte_membership_mask(data, _LETTERS)[:-1]
            & byte_membership_mask(data, _CLOSING_PUNCTUATION)[1:]
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        cache_indices = self._numbers(to_binary(content, piece_offsets))
        counts = np.diff(self.known_bounds)[cache_indices]
        token_offsets = counts_to_offsets(counts)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return (
            self.known_ids[concat_ranges(self.known_bounds[cache_indices], counts)],
            token_offsets,
        )

    def _numbers(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return each piece's index in the ``known`` cache, encoding and adding any misses."""
        if len(self.known_ids) > _CACHED_IDS:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            n_retained = (
                np.searchsorted(self.known_bounds, _CACHED_IDS // 2, "right") - 1
            )
            self.known, self.known_bounds = (
                self.known[:n_retained],
                self.known_bounds[: n_retained + 1],
            )
            self.known_ids = self.known_ids[: self.known_bounds[-1]]
        n_cached = len(self.known)
        dict_encoded = pa.concat_arrays([self.known, pieces]).dictionary_encode()
        self.known = dict_encoded.dictionary
        ids, offsets = self._strung(self.known[n_cached:])
        self.known_bounds = np.append(
            self.known_bounds, offsets[1:] + len(self.known_ids)
        )
        self.known_ids = np.append(self.known_ids, ids)
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _strung(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in concatenated chunks for speed, then split the ids by byte length."""
        content, offsets = from_binary(pieces, np.uint8)
        data = content.tobytes()
        is_chunk_start = ~self._opens_word(data)[offsets] | (
            np.diff(offsets, append=0) == 1
        )
        is_chunk_start[::_PIECES_PER_CALL] = True
        chunk_offsets = offsets[is_chunk_start].tolist()
        ids = self._whole(
            [data[start:end].decode() for start, end in pairwise(chunk_offsets)]
        )[0]
        return ids, np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)
