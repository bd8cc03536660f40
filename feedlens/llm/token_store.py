"""Store a corpus as a single sequence of token ids, in files that support random access.

Each task writes one file of segments (see ``direct_codes``). An index table records each segment's
file, its byte offset in that file, and its ``start`` position in the global token sequence.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    xxhash64,
)

from feedlens.llm.arrays import counts_to_offsets, to_list_array
from feedlens.llm.direct_codes import Segment, encode_segment
from feedlens.llm.documents import select_id_and_text
from feedlens.llm.files import (
    INDEX_FILENAME,
    created,
    create_output_folder,
    open_input_file,
)
from feedlens.llm.stages import scratch_tables, materialise
from feedlens.llm.tokenizing import Encoder, Vocabulary
from feedlens.llm.words import split_batches_by_size
from feedlens.operators.ordering import with_running_aggregate
from feedlens.storage.folders import Folder

SEGMENT_TOKENS = 2**21

# Bin positions into bands of 2^20 tokens so that the segment lookup can use an equi-join.
_BAND_BITS = 20


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, segment_tokens: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each segment's token count and bytes, rolling over once it has ``segment_tokens``."""
    batches = split_batches_by_size(batches)
    for first_batch in batches:
        doc_ids = []
        token_arrays = []
        counts = []
        n_tokens = 0
        for batch in chain([first_batch], batches):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            token_arrays.append(token_ids)
            counts.append(np.diff(offsets))
            n_tokens += len(token_ids)
            if n_tokens >= segment_tokens:
                break
        offsets = counts_to_offsets(np.concatenate(counts))
        yield n_tokens, encode_segment(
            pa.array(doc_ids, pa.int64()), np.concatenate(token_arrays), offsets
        )


class TokenStore:
    """Reader for the token files that ``write_tokens`` wrote to the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def segments(self) -> DataFrame:
        """Return the segment index: ``uri``, ``offset``, ``start`` and ``n_tokens``."""
        uri = concat(lit(f"{self.folder.uri}/"), "file").alias("uri")
        return (
            (self.folder / INDEX_FILENAME)
            .read()
            .select(uri, "offset", "start", "n_tokens")
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and, optionally, token ``ids``.

        ``ids_crc32`` is the checksum of the ids as little-endian uint32, and ``first_id`` is read
        by random access.
        """

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_input_file(entry["uri"]) as file:
                    n_bytes = Segment(file.read_at, entry["offset"]).n_bytes
                    segment = Segment(
                        pa.BufferReader(file.read_at(n_bytes, entry["offset"])).read_at
                    )
                (doc_ids, offsets), token_ids = segment.documents(), segment.tokens()
                spans = list(pairwise(offsets.tolist()))
                columns = {
                    "doc_id": doc_ids,
                    "start": offsets[:-1] + entry["start"],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:end]) for start, end in spans
                    ],
                    "first_id": [segment.token_at(start) for start, _ in spans],
                }
                if with_ids:
                    columns["ids"] = to_list_array(token_ids.view(np.int32), offsets)
                yield pa.record_batch(columns)

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long, first_id long"
        # Repartition explicitly: the index is too small for Spark to split, but each row is costly.
        segments = self.segments()
        n_partitions = max(segments.select("uri").distinct().count(), 1)
        partitioned_segments = segments.repartitionByRange(n_partitions, "start")
        return partitioned_segments.mapInArrow(
            read_documents, schema + ", ids array<int>" * with_ids
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``, returning null if it is out of range.

        Only the requested tokens are decoded.
        """

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = []
                for (uri, offset), rows in groupby(
                    batch.to_pylist(), itemgetter("uri", "offset")
                ):
                    if uri is None:
                        token_ids += [None for _ in rows]
                        continue
                    with open_input_file(uri) as file:
                        segment = Segment(file.read_at, offset)
                        token_ids += [
                            segment.token_at(row["position"] - row["start"])
                            for row in rows
                        ]
                yield batch.select(["position"]).append_column(
                    "token_id", pa.array(token_ids, "int64")
                )

        position = col("position")
        start = col("start")
        last = start + col("n_tokens") - 1
        bands = sequence(shiftright(start, _BAND_BITS), shiftright(last, _BAND_BITS))
        same_band = shiftright(position, _BAND_BITS) == col("band")
        segments = self.segments().withColumn("band", explode(bands))
        return (
            positions.select(position.cast("bigint"))
            .join(segments, same_band & position.between(start, last), "left")
            .sortWithinPartitions(position)
            .mapInArrow(read_tokens, "position long, token_id long")
        )


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str | None = None,
    segment_tokens: int = SEGMENT_TOKENS,
) -> TokenStore:
    """Tokenize each text, append the EOS token, and write the ids in ascending ``doc_id`` order.

    ``output_dir`` must be new or empty, and on a file system that PyArrow can open.

    Null and empty texts produce only the EOS token. Texts are never truncated or split across
    segments. Every row is written: null ids sort first, and duplicate ids are ordered by a hash
    of their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, output_dir)
    folder_uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        entries = []
        filename = f"tokens-{partition_id:07d}.dac"
        segments = _encode_segments(
            chain([first_batch], batches), Encoder(vocabulary), segment_tokens
        )
        with created(f"{folder_uri}/{filename}") as file:
            for n_tokens, content in segments:
                entries.append(
                    dict(
                        part=partition_id,
                        file=filename,
                        offset=file.tell(),
                        n_tokens=n_tokens,
                    )
                )
                file.write(content)
        yield pa.RecordBatch.from_pylist(entries)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = sorted_docs.withColumn("text", make_valid_utf8("text"))
    segment_index = texts.mapInArrow(
        write_partition, "part long, file string, offset long, n_tokens long"
    )
    n_tokens = col("n_tokens")
    band = shiftright("part", 10)
    with scratch_tables(spark) as store:
        index_with_ends = with_running_aggregate(
            store(segment_index), "end", n_tokens, order=["part", "offset"], band=band
        )
        start = (col("end") - n_tokens).alias("start")
        materialise(
            index_with_ends.select("file", "offset", start, n_tokens),
            folder / INDEX_FILENAME,
        )
    return TokenStore(spark, folder.path)
