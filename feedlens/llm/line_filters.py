"""Prefix, length and positional filters for the line similarity join, applied per batch or bucket.

Lines of ordinary prose often share a rare word by chance. To prune such pairs before the next
shuffle, each posting also carries a *signature* of its line: a bitmap in which every word flips one
bit. The Hamming distance between two signatures is a lower bound on the number of differing words
(Sandes et al., "Bitmap Filter", 2017). Longer lines get more 64-bit blocks, and adjacent blocks
are XOR-folded for comparison with a shorter signature.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, shiftright

from feedlens.llm.arrays import (
    counts_to_offsets,
    from_binary,
    mix64,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    sort_and_flag_duplicates,
    segmented_sum,
    to_binary,
    to_list_array,
)
from feedlens.llm.postings import Jaccard, HashPartitioner
from feedlens.llm.words import split_batches_by_size

# Candidate limit per posting in the first pass. The search resumes if all of them fail verification.
FIRST_CANDIDATES = 3

_SIGN_BITS = np.int64(2**31 - 2**63)
_WORDS_PER_BLOCK = 48
_MAX_BLOCKS = 16
_PAIR_BATCH_SIZE = 2**18

# ``reach`` is the maximum size of a matching line if this posting's token is their first shared one.
_FIELDS = {
    "token": np.int64,
    "doc_id": np.int64,
    "line_no": np.int32,
    "size": np.int32,
    "reach": np.int32,
    "salted": np.bool_,
}
PACKED_SCHEMA = ", ".join(
    ["bucket int", *(f"{name} binary" for name in [*_FIELDS, "signature"])]
)

SEARCH_RESULT_SCHEMA = (
    "token long, doc_id long, line_no int, size long, reach long, "
    "earlier array<struct<doc_id: long, line_no: int>>, unfinished boolean"
)


def as_tokens(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Encode each word as its rank or, if that is -1, its hash with both 32-bit sign bits set."""
    return np.where(ranks < 0, hashes | _SIGN_BITS, ranks)


def pack_sets(tokens: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each token set as 32-bit values: one per rank and two per hashed token."""
    hashed_indices = np.flatnonzero(tokens < 0)
    halves = np.insert(
        tokens.astype(np.int32), hashed_indices + 1, tokens[hashed_indices] >> 32
    )
    return to_binary(halves, offsets + np.searchsorted(hashed_indices, offsets))


def unpack_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack_sets`` into tokens and offsets."""
    halves, offsets = from_binary(sets, np.int32)
    hashed_indices = np.flatnonzero(halves < 0)
    tokens = np.delete(halves, hashed_indices[1::2]).astype(np.int64)
    tokens[tokens < 0] = halves[hashed_indices].view(np.int64)
    return tokens, offsets - np.searchsorted(hashed_indices[1::2], offsets)


def _signature_block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of signature blocks for each line size, always a power of two."""
    target_blocks = np.clip(sizes / _WORDS_PER_BLOCK, 1, _MAX_BLOCKS)
    return 1 << np.ceil(np.log2(target_blocks)).astype(np.int64)


def _build_signatures(
    tokens: np.ndarray, sizes: np.ndarray, block_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(block_counts)
    hashes = mix64(tokens)
    block_indices = (hashes >> 32).view(np.int64) * np.repeat(block_counts, sizes) >> 32
    signatures = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        signatures, np.repeat(offsets[:-1], sizes) + block_indices, 1 << (hashes & 63)
    )
    return signatures, offsets


def _partition_hashes(
    tokens: np.ndarray, salts: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each posting's partition hash and whether its posting list is salted.

    A skewed token, one that exceeds a bucket's share of the batch, is salted across all buckets.
    One of its postings stays in the token's original bucket to mark that list as incomplete.
    """
    _, first_indices, inverse, counts = np.unique_all(tokens)
    salted = counts[inverse] > max(2, len(tokens) // buckets)
    salt_mask = salted.copy()
    salt_mask[first_indices] = False
    return mix64(tokens + salt_mask * salts), salted


def post(
    jaccard: Jaccard, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the prefix filter, yielding packed postings for only the rarest words of each line."""
    for batch in split_batches_by_size(batches, "tokens"):
        tokens, offsets = unpack_sets(batch["tokens"])
        sizes = np.diff(offsets)
        prefix_lengths = sizes - jaccard.least_overlap(sizes) + 1
        lines = parent_indices(counts_to_offsets(prefix_lengths))
        positions = concat_ranges(0, prefix_lengths)
        token = tokens[offsets[lines] + positions]
        size = sizes[lines]
        doc_id = batch["doc_id"].to_numpy()[lines]
        line_no = batch["line_no"].to_numpy()[lines]
        hashes, salted = _partition_hashes(
            token, mix64(doc_id).view(np.int64) + line_no, buckets
        )
        partitioner = HashPartitioner(hashes, buckets)
        rows = partitioner.rows(
            token=token,
            doc_id=doc_id,
            line_no=line_no,
            size=size.astype(np.int32),
            reach=jaccard.largest_partner(size, size - positions)
            .clip(0, 2**31 - 1)
            .astype("i4"),
            salted=salted,
        )
        signatures, signature_offsets = _build_signatures(
            tokens, sizes, _signature_block_counts(sizes)
        )
        sorted_lines = lines[partitioner.order]
        block_counts = np.diff(signature_offsets)[sorted_lines]
        blocks = signatures[
            concat_ranges(signature_offsets[sorted_lines], block_counts)
        ]
        yield rows.append_column(
            "signature",
            to_binary(blocks, counts_to_offsets(block_counts)[partitioner.bounds]),
        )


class _PostingLists:
    """The posting lists of one bucket, each sorted by line size."""

    def __init__(self, bucket: pa.Table, jaccard: Jaccard):
        fields = {
            name: from_binary(bucket[name], dtype)[0] for name, dtype in _FIELDS.items()
        }
        keys = np.unique(fields["token"], return_inverse=True)[1] << 32 | fields["size"]
        order = np.argsort(keys)
        self.jaccard, self.keys = jaccard, keys[order]
        self.token, self.doc_id, self.line_no, size, reach, self.salted = (
            values[order] for values in fields.values()
        )
        self.size = size.astype(np.int64)
        self.reach = reach.astype(np.int64)

        signatures = from_binary(bucket["signature"], np.uint64)[0]
        self.running_xor = np.bitwise_xor.accumulate(np.insert(signatures, 0, 0))
        block_counts = _signature_block_counts(fields["size"])
        self.blocks = block_counts[order]
        self.first_block = counts_to_offsets(block_counts)[order]
        self.folded = self._fold(self.first_block, self.blocks)

    def _fold(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.running_xor[starts + counts] ^ self.running_xor[starts]

    def partner_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's candidate range in its list, using length and positional filters."""
        list_keys = self.keys - self.size
        starts = np.searchsorted(
            self.keys, list_keys + self.jaccard.least_overlap(self.size)
        )
        return starts, np.searchsorted(self.keys, list_keys + self.reach, "right")

    def _within(
        self, left: np.ndarray, right: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        sizes = self.size[left], self.size[right]
        return self.jaccard.reached((sum(sizes) - distances) >> 1, *sizes)

    def _differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        widths = np.minimum(self.blocks[left], self.blocks[right])
        block_indices = concat_ranges(0, widths)
        xor_blocks = 0
        for side in (left, right):
            counts = np.repeat(self.blocks[side] // widths, widths)
            starts = np.repeat(self.first_block[side], widths) + block_indices * counts
            xor_blocks = xor_blocks ^ self._fold(starts, counts)
        return segmented_sum(np.bitwise_count(xor_blocks), counts_to_offsets(widths))

    def passing(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass every filter and in which ``right`` is the earlier line."""
        mask = self._within(
            left, right, np.bitwise_count(self.folded[left] ^ self.folded[right])
        )
        left, right = left[mask], right[mask]
        is_earlier = np.where(
            self.doc_id[right] == self.doc_id[left],
            self.line_no[right] < self.line_no[left],
            self.doc_id[right] < self.doc_id[left],
        )
        mask = is_earlier & (self.size[left] <= self.reach[right])
        left, right = left[mask], right[mask]
        mask = self._within(left, right, self._differing_bits(left, right))
        return left[mask], right[mask]

    def any_in_list(self, flags: np.ndarray) -> np.ndarray:
        list_ids = self.keys >> 32
        return np.bincount(list_ids, flags)[list_ids] > 0

    def in_range_of(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each posting is in the candidate range of any flagged posting."""
        starts, ends = (bounds[flags] for bounds in self.partner_ranges())
        max_ends = np.zeros(len(flags) + 1, np.int64)
        np.maximum.at(max_ends, starts, ends)
        return np.maximum.accumulate(max_ends)[:-1] > np.arange(len(flags))

    def lines(self, postings: np.ndarray) -> pa.StructArray:
        fields = [self.doc_id[postings], self.line_no[postings]]
        return pa.StructArray.from_arrays(fields, ["doc_id", "line_no"])


def _first_candidates(posting_lists: _PostingLists) -> tuple[np.ndarray, np.ndarray]:
    """Find up to ``FIRST_CANDIDATES`` per posting, scanning its range with a doubling step size."""
    cursors, ends = posting_lists.partner_ranges()
    n_found = np.zeros(len(ends), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    active, step = np.flatnonzero(cursors < ends), 16
    while len(active):
        counts = np.minimum(ends[active] - cursors[active], step)
        for chunk in slices_by_weight(counts, _PAIR_BATCH_SIZE):
            postings, n = active[chunk], counts[chunk]
            left, right = posting_lists.passing(
                np.repeat(postings, n), concat_ranges(cursors[postings], n)
            )
            within_limit = (
                n_found[left] + np.arange(len(left)) - np.searchsorted(left, left)
                < FIRST_CANDIDATES
            )
            pairs.append(np.stack([left[within_limit], right[within_limit]]))
            np.add.at(n_found, left[within_limit], 1)
        cursors[active] += counts
        still_active = (cursors[active] < ends[active]) & (
            n_found[active] < FIRST_CANDIDATES
        )
        active = active[still_active]
        step = min(2 * step, _PAIR_BATCH_SIZE)
    left, right = np.concatenate(pairs, axis=1)
    return right[np.argsort(left, kind="stable")], n_found


def search(jaccard: Jaccard, bucket: pa.Table) -> pa.Table:
    """Return the postings of a bucket that have candidates or are needed for a later search.

    ``earlier`` holds each posting's first candidates. A posting is ``unfinished`` if it may have
    more, because it hit the candidate limit or its list is salted. All postings in the candidate
    range of an unfinished posting are also returned, so that its search can resume.
    """
    # Sort so that candidates are deterministic: a retried task receives rows in a different order.
    posting_lists = _PostingLists(
        bucket.sort_by([(name, "ascending") for name in _FIELDS]), jaccard
    )
    candidates, n_found = _first_candidates(posting_lists)
    unfinished = (n_found == FIRST_CANDIDATES) | posting_lists.any_in_list(
        posting_lists.salted
    )
    selected = np.flatnonzero(
        (n_found > 0) | unfinished | posting_lists.in_range_of(unfinished)
    )
    return pa.table(
        {
            "token": posting_lists.token[selected],
            "doc_id": posting_lists.doc_id[selected],
            "line_no": posting_lists.line_no[selected],
            "size": posting_lists.size[selected],
            "reach": posting_lists.reach[selected],
            "earlier": to_list_array(
                posting_lists.lines(candidates), counts_to_offsets(n_found[selected])
            ),
            "unfinished": unfinished[selected],
        }
    )


def wide_signatures(sets: pa.Array) -> pa.Array:
    """Build a maximum-width signature for each set, so that Spark can compare them natively."""
    tokens, offsets = unpack_sets(sets)
    signatures, offsets = _build_signatures(
        tokens, np.diff(offsets), np.full(len(sets), _MAX_BLOCKS)
    )
    return to_list_array(signatures.view(np.int64), offsets)


def candidate_join_condition(left: str, right: str, jaccard: Jaccard) -> Column:
    """Express the filters as a join condition on two aliases of postings with ``wide`` signatures."""
    sizes = col(f"{left}.size"), col(f"{right}.size")
    blocks = range(_MAX_BLOCKS)
    hamming_distance = sum(
        expr(f"bit_count({left}.wide[{n}] ^ {right}.wide[{n}])") for n in blocks
    )
    return (
        (sizes[0] <= col(f"{right}.reach"))
        & (sizes[1] <= col(f"{left}.reach"))
        & jaccard.reached(shiftright(sizes[0] + sizes[1] - hamming_distance, 1), *sizes)
        & expr(f"({right}.doc_id, {right}.line_no) < ({left}.doc_id, {left}.line_no)")
    )


def intersection_sizes(
    tokens: np.ndarray,
    offsets: np.ndarray,
    other_tokens: np.ndarray,
    other_offsets: np.ndarray,
) -> np.ndarray:
    """Count the tokens shared by each pair of sets at the same index."""
    merged = np.empty(len(tokens) + len(other_tokens), np.int64)
    merged_offsets = offsets + other_offsets
    merged[concat_ranges(merged_offsets[:-1], np.diff(offsets))] = tokens
    merged[
        concat_ranges(merged_offsets[:-1] + np.diff(offsets), np.diff(other_offsets))
    ] = other_tokens
    return segmented_sum(
        sort_and_flag_duplicates(merged, merged_offsets), merged_offsets
    )
