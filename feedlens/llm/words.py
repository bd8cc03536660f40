"""Vectorised tokenisation and hashing of text batches, operating on UTF-8 bytes.

Operators compare words, lines and shingles by 64-bit hashes. The probability of a hash collision
between two texts of a thousand words each is about 1 in 10^13.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedlens.llm.arrays import (
    counts_to_offsets,
    from_binary,
    mix64,
    slices_by_weight,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text that a task processes at a time. A longer text is processed on its own.
SLICE_BYTES = 2**21

_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_texts: int = 2**14) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, keeping each text whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_weight(np.maximum(sizes, SLICE_BYTES // max_texts), SLICE_BYTES)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the number of bytes each holds in ``column``."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def byte_membership_mask(data: bytes, members: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    lookup_table = bytearray(256)
    for member in members:
        lookup_table[member] = 1
    return np.frombuffer(data.translate(lookup_table), bool)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. Short spans are vectorised, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes


class Words:
    """A batch of texts tokenised into words. A null text has no words.

    ``data`` holds the texts, each followed by a line feed, and ``text_bounds`` holds their offsets.
    Word i is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text.
    If ``lower`` is set, ASCII letters are converted to lower case.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        content, self.text_bounds = from_binary(terminated, np.uint8)
        self.data = content.tobytes().lower() if lower else content.tobytes()
        edges = np.flatnonzero(
            np.diff(byte_membership_mask(self.data, separators), prepend=True)
        )
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def line_bounds(self) -> np.ndarray:
        """Return the offsets of all lines in ``data``. Each line includes its line feed."""
        line_feeds = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return np.concatenate([[0], line_feeds + 1])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and their offsets by text.

        A text with at least one word but fewer than ``width`` yields one shingle of all its words.
        """
        counts = self.counts
        padded_bounds = counts_to_offsets(counts + width - 1)
        padded = np.zeros(padded_bounds[-1] + width - 1, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return rolling_hashes[
            concat_ranges(padded_bounds[:-1], shingle_counts)
        ], counts_to_offsets(shingle_counts)
