"""Write web pages to Zstandard-compressed WARC archives and read them into a DataFrame."""

import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.files import (
    INDEX_FILENAME,
    created,
    create_output_folder,
    open_input_file,
)
from feedlens.llm.stages import Store, scratch_tables, materialise
from feedlens.llm.warc_format import Record, format_record, read_records, start_archive
from feedlens.llm.words import text_slices

SUFFIX = ".warc.zst"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# The WARC 1.1 profile for revisit records with a duplicate payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")

_SAMPLE_BYTES = 2**20
_BUFFER_BYTES = 2**22


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or b"about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if not is_revisit:
        return format_record(headers, http_head + page["payload"])
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
    headers["Refers-To-Page-ID"] = page["refers_to"]
    return format_record(headers, http_head)


def _take_by_size(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    chunk = []
    while remaining_bytes > 0 and (record := next(records, None)):
        chunk.append(record)
        remaining_bytes -= len(record)
    return chunk


def _find_revisits(pages: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return duplicate pages, with ``refers_to`` set to the lowest ``page_id`` per ``digest``."""
    digests = store(
        pages.where(length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals = store(
        digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    )
    return store(
        digests.join(originals, "digest").where("page_id > refers_to").distinct()
    )


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    crawled_at: datetime | None = None,
) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) and return the output folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the rest as revisit records. Archives roll over on reaching
    ``archive_bytes``, and each has its own compression dictionary. ``output_dir`` must be new or
    empty, and on a file system that PyArrow can open.

    Null html becomes an empty payload, and payloads are never truncated. A null URL is written
    as about:blank, and characters not allowed in URIs are percent-encoded. Rows with a null id
    are always responses, and duplicate rows produce identical records. Other columns are ignored,
    and empty input produces no archives.
    """
    folder = create_output_folder(pages.sparkSession, output_dir)
    folder_uri = folder.uri
    date = f"{(crawled_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["payload"])
        )
        records = (
            _format_page_record(page, date)
            for sub_batch in sub_batches
            for page in sub_batch.to_pylist()
        )
        file_counter = count()
        while chunk := _take_by_size(records, _SAMPLE_BYTES):
            filename = f"pages-{TaskContext.get().partitionId():07d}-{next(file_counter):04d}{SUFFIX}"
            with created(f"{folder_uri}/{filename}") as file:
                compressor, n_records = start_archive(file, chunk), 0
                while chunk:
                    file.write(b"".join(map(compressor.compress, chunk)))
                    n_records += len(chunk)
                    chunk = _take_by_size(
                        records, min(_SAMPLE_BYTES, archive_bytes - file.tell())
                    )
            yield pa.record_batch({"file": [filename], "n_records": [n_records]})

    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    with scratch_tables(pages.sparkSession) as store:
        revisits = _find_revisits(payloads, min_revisit_bytes, store)
        pages_with_refs = payloads.join(revisits, ["page_id", "digest"], "left")
        sorted_pages = pages_with_refs.sortWithinPartitions("page_id", "digest", "url")
        materialise(
            sorted_pages.mapInArrow(write_partition, "file string, n_records long"),
            folder / INDEX_FILENAME,
        )
    return folder.path


def _try_parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    row = {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "page_id": _try_parse_int(headers.get("page-id")),
        "refers_to": _try_parse_int(headers.get("refers-to-page-id")),
    }
    if row["record_type"] != "revisit":
        digest = hashlib.sha256(record.payload).hexdigest()
        return row | {"payload_bytes": len(record.payload), "payload_digest": digest}
    length_match = _CONTENT_LENGTH_PATTERN.search(record.http_head)
    digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "").lower()
    )
    return row | {
        "payload_bytes": length_match and _try_parse_int(length_match[1].decode()),
        "payload_digest": digest and digest[1],
    }


def _read_archive_batches(uri: str, with_payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with io.BufferedReader(open_input_file(uri), _BUFFER_BYTES) as file:
        for offset, record in read_records(file):
            row = (
                _record_to_row(record)
                if isinstance(record, Record)
                else {"error": record}
            )
            if with_payloads and row.get("record_type") not in (None, "revisit"):
                row["payload"] = record.payload
            rows.append(row | {"archive": uri, "offset": offset})
            buffered_bytes += len(row.get("payload", b"")) + 1000
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read all ``.warc.zst`` files under ``path``, returning one ``RECORD_SCHEMA`` row per frame.

    Each archive is streamed by a single task. ``payload_bytes`` and ``payload_digest`` (hex
    SHA-256) describe the full payload: they are computed for responses and taken from the headers
    for revisits, whose ``payload`` is null. A frame that cannot be decoded, or has invalid headers,
    length or digests, produces a row with only ``archive``, ``offset`` and ``error``, and reading
    resumes at the next frame. Empty files and folders produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _read_archive_batches(uri, with_payloads)

    # With the content column pruned, Spark only lists the files and assigns them to tasks by size.
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    files = reader.load(path, "binaryFile").select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
