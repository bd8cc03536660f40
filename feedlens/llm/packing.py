"""Pack documents into length-bucketed training batches that minimise padding."""

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from feedlens.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from feedlens.llm.documents import select_id_and_text
from feedlens.llm.stages import materialise
from feedlens.llm.tokenizing import Encoder, Vocabulary
from feedlens.llm.words import split_batches_by_size
from feedlens.operators.ordering import with_running_aggregate
from feedlens.sources.tables import literal_table

# Each bucket is numbered in hash-partitioned bands, limiting a task to about this many sequences.
_SEQUENCES_PER_BAND = 20_000


def bucket_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` ascending padded lengths that minimise total padding.

    ``histogram`` maps each length to its sequence count. The optimal last split never moves left
    as lengths are added, so each row of the DP table is filled by divide and conquer.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = counts_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.insert(lengths, 0, 0)
    split_table = [np.zeros_like(cum_counts)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        prev_cost, cost, splits = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low > high:
                continue
            end = (low + high) // 2
            candidates = np.arange(min_split, min(max_split, end - 1) + 1)
            totals = (
                prev_cost[candidates]
                + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
            )
            cost[end], splits[end] = totals.min(), candidates[totals.argmin()]
            stack += [
                (low, end - 1, min_split, splits[end]),
                (end + 1, high, splits[end], max_split),
            ]
        split_table.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = split_table.pop()[end]
    return boundaries[::-1]


def token_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int, with_ids: bool = False
) -> DataFrame:
    """Split each document's tokens, including the end token, into sequences of up to ``max_length``.

    Each row has ``doc_id``, ``token_start`` (the offset in the document) and ``n_tokens``, plus
    ``ids`` if ``with_ids`` is set.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_size(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(doc_offsets) // max_length)
            rows = parent_indices(counts_to_offsets(counts))
            starts = concat_ranges(0, counts) * max_length
            sequence_offsets = np.append(doc_offsets[rows] + starts, len(ids))
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "token_start": starts,
                "n_tokens": np.diff(sequence_offsets),
            }
            if with_ids:
                columns["ids"] = to_list_array(ids.view(np.int32), sequence_offsets)
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, token_start long, n_tokens long" + ", ids array<int>" * with_ids
    )
    return (
        select_id_and_text(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_and_split, schema)
    )


def _bucket_layout(
    histogram: Mapping[int, int], max_buckets: int, token_budget: int
) -> Iterator[tuple]:
    """Yield ``(length, bucket, padded_length, batch_size, first_batch)`` for each length."""
    first_batch, min_length = 0, 1
    for bucket, padded_length in enumerate(bucket_boundaries(histogram, max_buckets)):
        lengths = [
            length
            for length in range(min_length, padded_length + 1)
            if length in histogram
        ]
        batch_size = token_budget // padded_length
        yield from (
            (length, bucket, padded_length, batch_size, first_batch)
            for length in lengths
        )
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
        min_length = padded_length + 1


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    max_buckets: int = 16,
    token_budget: int = 65_536,
    with_ids: bool = False,
) -> DataFrame:
    """Return ``token_sequences`` with ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    Bucket boundaries minimise padding over the whole corpus. Each batch holds as many padded
    sequences from one bucket as fit in ``token_budget``, so only a bucket's last batch can be
    partial. Batches are numbered from 0 and filled in a deterministic pseudo-random order.

    Nothing is truncated: a long document yields several sequences, and a null or empty one yields
    only the end token. Duplicate rows and rows with a null id are packed like any other. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 1 <= max_length <= token_budget or max_buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a budget that holds the longest sequence"
        )
    sequences = materialise(token_sequences(docs, vocabulary, max_length, with_ids))
    # Both the histogram and the layout have at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = literal_table(
        docs.sparkSession,
        list(_bucket_layout(histogram, max_buckets, token_budget)),
        "n_tokens long, bucket int, padded_length long, batch_size long, first_batch long",
    )
    sequence_hash = xxhash64("doc_id", "token_start", "n_tokens")
    n_bands = max(ceil(sum(histogram.values()) / _SEQUENCES_PER_BAND), 1)
    numbered = with_running_aggregate(
        sequences.join(broadcast(layout), "n_tokens"),
        "number",
        lit(1),
        order=[sequence_hash, *sequences.columns],
        band=pmod(sequence_hash, lit(n_bands)),
        by=["bucket"],
    )
    return numbered.selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + (number - 1) DIV batch_size AS batch_id",
        "(number - 1) % batch_size AS slot",
    )


def padded_batches(packed: DataFrame, pad_id: int = 0) -> DataFrame:
    """Collate the output of ``pack_documents(with_ids=True)`` into one row per training batch.

    ``input_ids`` has one padded sequence per slot. ``doc_ids`` and ``lengths`` give each
    sequence's source document and unpadded length.
    """
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    row = struct("slot", "doc_id", "n_tokens", concat("ids", padding).alias("ids"))
    batches = packed.groupBy("batch_id").agg(
        sort_array(collect_list(row)).alias("slots")
    )
    return batches.selectExpr(
        "batch_id",
        "slots.doc_id AS doc_ids",
        "slots.n_tokens AS lengths",
        "slots.ids AS input_ids",
    )
