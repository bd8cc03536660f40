"""Directly addressable codes: a compact encoding of token ids that supports random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013).
Each id is replaced by its frequency rank, and the rank is split into bytes. Level 0 holds the
lowest byte of every token, level 1 the next byte of those that have one, and so on. A level's
bitmap flags the tokens that continue, and the number of set bits before a token is its index in
the next level. A rank directory stores that count for every 512th token.

A *segment* encodes a batch of complete documents in these little-endian sections::

    header      "DAC1", then as uint64 the document count, the symbol count and the chunk count of
                each of four levels
    doc_ids     int64 per document
    has_id      one byte per document, 0 if its id is null
    bounds      uint64 offset of each document's first token, then the total token count
    symbols     uint32 token id of each rank
    per level   chunks (one byte each) and, except for the last non-empty level, the bitmap (lowest
                bit first, padded to 512 bits) and the directory (uint64 per 512 bits)
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlens.llm.arrays import counts_to_offsets

_HEADER_FORMAT = "<4s6Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"DAC1"
_LEVELS = 4
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
) -> bytes:
    """Encode documents as one segment. ``bounds`` holds their offsets into ``token_ids``."""
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[symbols] = np.arange(len(symbols))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        bounds.astype("<u8"),
        symbols.astype("<u4"),
    ]
    remaining, level_sizes = ranks[token_ids], []
    for _ in range(_LEVELS):
        level_sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining[has_next_byte] >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _BLOCK_BYTES))
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            sections += [bitmap, counts_to_offsets(popcounts)[:-1].astype("<u8")]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(doc_ids), len(symbols), *level_sizes
    )
    return b"".join([header, *sections])


class _Level(NamedTuple):
    size: int
    chunks: int
    bitmap: int
    directory: int


class Segment:
    """Lazily reads the segment at ``offset`` through ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        header = read_at(_HEADER_BYTES, offset)
        magic, self.n_docs, self._n_symbols, *level_sizes = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError(f"There is no token segment at offset {offset}")
        self.n_tokens = level_sizes[0]
        self._doc_ids = offset + _HEADER_BYTES
        self._has_id = self._doc_ids + 8 * self.n_docs
        self._bounds = self._has_id + self.n_docs
        self._symbols = self._bounds + 8 * (self.n_docs + 1)
        self._levels = []
        start = end = self._symbols + 4 * self._n_symbols
        for size in filter(None, level_sizes):
            n_blocks = -(-size // _BLOCK_BITS)
            level = _Level(
                size, start, start + size, start + size + n_blocks * _BLOCK_BYTES
            )
            self._levels.append(level)
            start = level.directory + 8 * n_blocks
            end = level.bitmap
        self.n_bytes = end - offset

    def _array(self, dtype: str, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )

    def _number(self, size: int, offset: int) -> int:
        return int.from_bytes(self._read_at(size, offset), "little")

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        null_mask = ~self._array("?", self.n_docs, self._has_id)
        doc_ids = pa.array(
            self._array("<i8", self.n_docs, self._doc_ids), mask=null_mask
        )
        return doc_ids, self._array("<u8", self.n_docs + 1, self._bounds).astype(
            np.int64
        )

    def token_at(self, position: int) -> int:
        """Decode the token id at ``position`` with at most three small reads per level."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(
                f"A segment of {self.n_tokens} tokens has no position {position}"
            )
        rank = 0
        for depth, level in enumerate(self._levels):
            rank |= self._number(1, level.chunks + position) << 8 * depth
            if level is self._levels[-1]:
                break
            block, bit = divmod(position, _BLOCK_BITS)
            bitmap = self._number(_BLOCK_BYTES, level.bitmap + block * _BLOCK_BYTES)
            if not bitmap >> bit & 1:
                break
            position = (
                self._number(8, level.directory + 8 * block)
                + (bitmap % 2**bit).bit_count()
            )
        return self._number(4, self._symbols + 4 * rank)

    def tokens(self) -> np.ndarray:
        """Decode all token ids as little-endian uint32."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            high_bits = ranks
            ranks = self._array("u1", level.size, level.chunks).astype(np.uint32)
            if len(high_bits):
                bitmap = self._array("u1", level.directory - level.bitmap, level.bitmap)
                ranks[np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))] |= (
                    high_bits << 8
                )
        return self._array("<u4", self._n_symbols, self._symbols)[ranks]
