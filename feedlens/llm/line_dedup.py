"""Remove exact and near duplicates of earlier lines using an exact set-similarity join.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each line is
represented by its set of words, rarest first. Similar lines share a word in their *prefixes*, have
similar *lengths*, and have enough words left after the *position* of their first shared word.
Pairs that pass these filters (see ``line_filters``) are verified against their full sets.

One earlier match is enough to remove a line, so the first pass checks only a few candidates per
posting, which resolves large near-duplicate clusters at linear cost. Only the lines that remain
unresolved are compared with all their other candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlens.llm import line_filters
from feedlens.llm.arrays import segmented_unique, from_binary, parent_indices
from feedlens.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    private_name,
    with_text,
)
from feedlens.llm.postings import (
    Jaccard,
    HashPartitioner,
    most_frequent_tokens,
    dealt_out,
    shuffle_partitions,
)
from feedlens.llm.stages import Store, scratch_tables, materialise
from feedlens.llm.words import Words, split_batches_by_size

# Number of most frequent words whose ranks are broadcast (at most 16 MB). Rarer words sort before
# them, by hash. Any consistent global ordering gives the same result.
RANKED_WORDS = 2**20

POSTINGS_PER_BUCKET = 300_000

_BATCHES_PER_MERGE = 16
_LINE = ["doc_id", "line_no"]
_EARLIER = ["earlier_doc_id", "earlier_line_no"]


def has_words(text: Column) -> Column:
    """Return true if the text contains anything other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def _merge_token_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (tokens, counts) arrays, summing the counts for each token."""
    tokens, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(tokens, kind="stable")
    tokens, starts = np.unique(tokens[order], return_index=True)
    return tokens, np.add.reduceat(counts[order], starts)


def _count_repeated_words(docs: DataFrame) -> DataFrame:
    """Return the ``token`` and ``count`` of every word that occurs more than once.

    The vocabulary is hashed across the shuffle partitions, so each task holds only its own part.
    """
    n_buckets = shuffle_partitions(docs)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            Words(batch["text"], lower=True).hashes()
            for batch in split_batches_by_size(batches)
        )
        while partial_counts := list(
            islice(map(np.unique_counts, hashes), _BATCHES_PER_MERGE)
        ):
            tokens, counts = _merge_token_counts(partial_counts)
            yield HashPartitioner(tokens, n_buckets).rows(token=tokens, count=counts)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            decoded = from_binary(batch["token"], np.uint64), from_binary(
                batch["count"], np.int64
            )
            tokens, counts = _merge_token_counts(
                [(tokens, counts), [values for values, _ in decoded]]
            )
        yield pa.record_batch({"token": tokens.view(np.int64), "count": counts}).filter(
            counts > 1
        )

    bucketed_counts = docs.select("text").mapInArrow(
        count_partition, "bucket int, token binary, count binary"
    )
    return dealt_out(bucketed_counts, n_buckets).mapInArrow(
        sum_counts, "token long, count long"
    )


def _distinct_sets(docs: DataFrame, word_ranks: Broadcast) -> DataFrame:
    """Return each distinct word set as ``tokens``, rarest first, with the first line that has it."""

    def tokenise_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = Words(batch["text"], lower=True)
            hashes = words.hashes().view(np.int64)
            line_bounds = words.line_bounds()
            tokens = line_filters.as_tokens(
                hashes, word_ranks.value.get_indexer(hashes)
            )
            tokens, bounds = segmented_unique(
                tokens, np.searchsorted(words.starts, line_bounds)
            )
            doc_line_offsets = np.searchsorted(line_bounds, words.text_bounds)
            rows = parent_indices(doc_line_offsets)
            lines = {
                "doc_id": batch["doc_id"].take(rows),
                "line_no": (np.arange(len(rows)) - doc_line_offsets[rows]).astype(
                    np.int32
                ),
                "tokens": line_filters.pack_sets(tokens, bounds),
                "size": np.diff(bounds),
            }
            yield pa.record_batch(lines).filter(lines["size"] > 0)

    return (
        docs.mapInArrow(
            tokenise_lines, "doc_id long, line_no int, tokens binary, size long"
        )
        .groupBy(xxhash64("tokens"), "tokens", "size")
        .agg(F.min(struct(*_LINE)).alias("line"))
        .select("line.*", "tokens", "size")
    )


def _verified(pairs: DataFrame, sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the later line of each pair that meets the threshold. May contain duplicates."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "tokens"):
            left, right = (
                line_filters.unpack_sets(batch[name]) for name in ("tokens", "others")
            )
            overlaps = line_filters.intersection_sizes(*left, *right)
            is_similar = jaccard.reached(overlaps, np.diff(left[1]), np.diff(right[1]))
            yield batch.select(_LINE).filter(is_similar)

    sets = sets.select(*_LINE, "tokens")
    joined = pairs.join(sets, _LINE).join(sets.toDF(*_EARLIER, "others"), _EARLIER)
    return joined.drop(*_EARLIER).mapInArrow(verify_pairs, "doc_id long, line_no int")


def _remaining_candidates(
    unresolved: DataFrame,
    postings: DataFrame,
    sets: DataFrame,
    jaccard: Jaccard,
    store: Store,
) -> DataFrame:
    """Return all candidate pairs between ``unresolved`` and ``postings`` with the same token."""
    signature_udf = arrow_udf(line_filters.wide_signatures, "array<long>")
    signatures = sets.select(*_LINE, signature_udf("tokens").alias("wide"))
    candidate_postings = store(
        postings.join(unresolved, "token", "semi").join(signatures, _LINE)
    )
    probes = candidate_postings.join(unresolved, ["token", *_LINE], "semi")
    pairs = probes.alias("one").join(candidate_postings.alias("other"), "token")
    key_cols = (f"{side}.{name}" for side in ("one", "other") for name in _LINE)
    candidates = pairs.filter(
        line_filters.candidate_join_condition("one", "other", jaccard)
    )
    return candidates.select(*key_cols).toDF(*_LINE, *_EARLIER).distinct()


def _find_near_duplicate_lines(
    sets: DataFrame, jaccard: Jaccard, store: Store
) -> DataFrame:
    """Return the lines whose word set is similar to that of an earlier line."""
    prefix_length = col("size") * (1 - jaccard.part / jaccard.whole) + 1
    n_buckets = ceil(
        (sets.agg(F.sum(prefix_length)).first()[0] or 1) / POSTINGS_PER_BUCKET
    )
    postings = store(
        sets.mapInArrow(
            partial(line_filters.post, jaccard, n_buckets), line_filters.PACKED_SCHEMA
        )
        .transform(dealt_out, n_buckets)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: line_filters.search(jaccard, bucket),
            line_filters.SEARCH_RESULT_SCHEMA,
        )
    )
    initial_pairs = store(
        postings.select(*_LINE, inline("earlier").alias(*_EARLIER)).distinct()
    )
    candidate_lines = (
        postings.select(_LINE).union(initial_pairs.select(_EARLIER)).distinct()
    )
    candidate_sets = store(
        sets.join(candidate_lines.hint("shuffle_hash"), _LINE, "semi")
    )
    matched = store(_verified(initial_pairs, candidate_sets, jaccard))
    unresolved = store(postings.filter("unfinished").join(matched, _LINE, "anti"))
    if unresolved.isEmpty():
        return matched
    remaining_pairs = store(
        _remaining_candidates(unresolved, postings, candidate_sets, jaccard, store)
    )
    return matched.union(_verified(remaining_pairs, candidate_sets, jaccard))


def find_first_occurrences(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of every non-blank line with no similar earlier line.

    ``docs`` must have unique ids. See ``remove_repeated_lines`` for the matching rules.
    """
    jaccard = Jaccard(threshold)
    spark = docs.sparkSession
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with scratch_tables(spark) as store:
        word_counts = store(_count_repeated_words(docs))
        word_ranks = spark.sparkContext.broadcast(
            most_frequent_tokens(word_counts, RANKED_WORDS).index
        )
        sets = store(_distinct_sets(docs, word_ranks))
        duplicates = _find_near_duplicate_lines(sets, jaccard, store)
        return materialise(sets.select(_LINE).join(duplicates, _LINE, "anti"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that is similar to an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Two lines are
    similar if the Jaccard similarity of their word sets (split on ASCII whitespace, A to Z
    lower-cased) is at least ``threshold``. The earlier line counts even if it is itself removed.
    The result adds ``n_lines`` and ``removed_lines`` (zero-based line numbers), overwriting any
    columns with those names. ``n_chars`` is updated, and other columns pass through.

    Blank lines are kept, so null, empty and blank texts are unchanged; a null text has no lines.
    Texts and lines are never truncated. Rows are deduplicated by id, keeping the text that sorts
    last. Rows with a null id are unchanged and excluded from matching. Empty input returns an
    empty result.
    """
    docs = deduplicate_by_id(docs)
    key_col, retained_col, lines_col, text_col = map(
        private_name, ("key", "kept", "lines", "text")
    )
    first_occurrences = find_first_occurrences(docs, threshold).groupBy(
        col("doc_id").alias(key_col)
    )
    first_occurrences = first_occurrences.agg(
        collect_list("line_no").alias(retained_col)
    )

    def line_no_if_exempt(line: Column, line_no: Column) -> Column:
        return when(col("doc_id").isNull() | ~has_words(line), line_no)

    exempt_line_nos = array_compact(transform(lines_col, line_no_if_exempt))
    cleaned_text = array_join(
        transform(retained_col, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    annotated = (
        docs.join(first_occurrences, col("doc_id") == col(key_col), "left")
        .withColumn(lines_col, coalesce(split("text", "\n"), array()))
        .withColumn(
            retained_col,
            sort_array(concat(coalesce(retained_col, array()), exempt_line_nos)),
        )
        .withColumns(
            {
                text_col: when(size(retained_col) < size(lines_col), cleaned_text),
                "n_lines": size(lines_col).cast("bigint"),
                "removed_lines": array_except(
                    transform(lines_col, lambda _, line_no: line_no), retained_col
                ),
            }
        )
    )
    return with_text(annotated, col(text_col)).drop(
        key_col, retained_col, lines_col, text_col
    )
