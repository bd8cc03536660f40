"""Compute the document frequency of each shingle and regroup the results by document.

Shingles are hash-partitioned into buckets and counted there. Most occur once and are dropped. Only
shared shingles are shuffled again, with their frequency, to their document's bucket.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens.llm.arrays import segmented_unique, from_binary, mix64
from feedlens.llm.postings import HashPartitioner, most_frequent_tokens, dealt_out
from feedlens.llm.stages import Store
from feedlens.llm.words import Words, split_batches_by_size

POSTINGS_PER_BUCKET = 1_500_000

# Shingles in at least this many documents are salted across all buckets (broadcast: at most 16 MB).
HOT_FREQUENCY = 10_000
MAX_HOT_SHINGLES = 2**20

# Callback that takes a table of documents (doc_id, n_shingles), followed by the doc_id, token and
# frequency arrays of their shared shingles.
Summary = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = segmented_unique(*Words(texts, lower=True).shingles(width))
    return tokens.view(np.int64), np.diff(offsets)


def _count_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return a set-size row per document and a count row per shingle repeated within a batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens, sizes = _shingle_sets(batch["text"], width)
            tokens, counts = np.unique(tokens, return_counts=True)
            id_hashes = (mix64(batch["doc_id"].fill_null(0).to_numpy()) >> 32).view(
                np.int64
            )
            tables = [
                pa.table(
                    {
                        "doc_id": batch["doc_id"],
                        "id_hash": id_hashes,
                        "n_shingles": sizes,
                    }
                ),
                pa.table({"token": tokens[counts > 1], "count": counts[counts > 1]}),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    schema = "doc_id long, id_hash long, n_shingles long, token long, count long"
    return docs.mapInArrow(count_partition, schema)


class ShingleCounts:
    """Shingle set sizes and document frequencies for ``docs``. Non-null ids must be unique."""

    def __init__(self, docs: DataFrame, width: int, store: Store):
        self.docs, self.width = docs, width
        batch_counts = store(_count_shingles(docs, width))
        self.sizes = batch_counts.filter("n_shingles IS NOT NULL").drop(
            "token", "count"
        )
        n_postings = self.sizes.agg(F.sum("n_shingles")).first()[0] or 1
        self.buckets = ceil(n_postings / POSTINGS_PER_BUCKET)
        estimated_counts = batch_counts.groupBy("token").agg(
            F.sum("count").alias("count")
        )
        hot_shingles = store(estimated_counts.filter(col("count") >= HOT_FREQUENCY))
        self.hot = docs.sparkSession.sparkContext.broadcast(
            most_frequent_tokens(hot_shingles, MAX_HOT_SHINGLES)
        )

    def summarise(self, summary_fn: Summary, columns: str) -> DataFrame:
        """Apply ``summary_fn`` to each bucket of documents on the executors.

        Hot shingles are salted, so no bucket sees all their postings. They use the first-pass
        frequency estimate: a lower bound shared by all buckets, which keeps ordering consistent.
        """
        width = self.width
        n_buckets = self.buckets
        hot_shingles = self.hot

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches):
                tokens, sizes = _shingle_sets(batch["text"], width)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
                is_hot = hot_shingles.value.index.get_indexer(tokens) >= 0
                partition_keys = tokens.astype(np.uint64)
                partition_keys[is_hot] = mix64(tokens[is_hot] + doc_ids[is_hot])
                yield HashPartitioner(partition_keys, n_buckets).rows(
                    doc_id=doc_ids, token=tokens
                )

        def count_shared_shingles(bucket: pa.Table) -> pa.Table:
            doc_ids, tokens = (
                from_binary(bucket[name], np.int64)[0] for name in ("doc_id", "token")
            )
            unique_tokens, inverse, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            hot_indices = hot_shingles.value.index.get_indexer(unique_tokens)
            counts[hot_indices >= 0] = hot_shingles.value.to_numpy()[
                hot_indices[hot_indices >= 0]
            ]
            shared_indices = np.flatnonzero(counts[inverse] > 1)
            doc_ids = doc_ids[shared_indices]
            tokens = tokens[shared_indices]
            counts = counts[inverse[shared_indices]]
            return pa.table(
                HashPartitioner(mix64(doc_ids), n_buckets).rows(
                    doc_id=doc_ids, token=tokens, count=counts
                )
            )

        def summarise_bucket(sizes: pa.Table, shared_postings: pa.Table) -> pa.Table:
            names = ("doc_id", "token", "count")
            return summary_fn(
                sizes,
                *(from_binary(shared_postings[name], np.int64)[0] for name in names),
            )

        shared_postings = (
            self.docs.filter("doc_id IS NOT NULL")
            .mapInArrow(emit_postings, "bucket int, doc_id binary, token binary")
            .transform(dealt_out, n_buckets)
            .groupBy("bucket")
            .applyInArrow(
                count_shared_shingles,
                "bucket int, doc_id binary, token binary, count binary",
            )
        )
        sizes = self.sizes.filter("doc_id IS NOT NULL AND n_shingles > 0")
        bucketed_sizes = sizes.withColumn(
            "bucket", (col("id_hash") % n_buckets).cast("int")
        )
        bucketed_sizes, shared_postings = (
            dealt_out(df, n_buckets).groupBy("bucket")
            for df in (bucketed_sizes, shared_postings)
        )
        return bucketed_sizes.cogroup(shared_postings).applyInArrow(
            summarise_bucket, columns
        )
