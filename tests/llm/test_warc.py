"""Tests for reading and writing WARC archives. The pages and archive corruption are synthetic."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from feedlens.llm.warc import read_archives, write_archives
from feedlens.llm.warc_format import DICTIONARY_MAGIC, Record, read_records
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHA1 = base64.b32encode(hashlib.sha1(b"hello").digest())
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n  http://a.example/\r\n"
    b"WARC-Block-Digest: sha1:" + SHA1 + b"\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def outcomes(archive: bytes) -> list[bytes | str]:
    records = (record for _, record in read_records(io.BytesIO(archive)))
    return [
        record.payload if isinstance(record, Record) else record for record in records
    ]


def make_skippable_frame(content: bytes, magic: int = DICTIONARY_MAGIC) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_pages_round_trip_with_duplicates_as_revisits_of_lowest_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        RECORD.decode(),
        make_random_text(700_000, 0),
    ]
    texts += [
        f"<html><body>{make_random_text(300, seed)}</body></html>"
        for seed in range(300)
    ]
    rows = [(i - 5, f"http://a.example/{i}", text) for i, text in enumerate(texts * 2)]
    archive_dir = str(tmp_path / "with space and %20")
    write_archives(
        literal_table(spark, rows[::-1], PAGES_SCHEMA),
        archive_dir,
        archive_bytes=40_000,
    )

    expected = []
    for page_id, url, text in rows:
        payload = (text or "").encode()
        original_id = texts.index(text) - 5
        is_revisit = len(payload) >= 100 and original_id < page_id
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert_rows_equal(read_archives(spark, archive_dir).select(columns), expected)
    magic_bytes = [
        file.read_bytes()[:4] for file in Path(archive_dir).glob("*.warc.zst")
    ]
    assert magic_bytes.count(struct.pack("<I", DICTIONARY_MAGIC)) > 1


def test_handles_edge_case_ids_and_urls(spark):
    html = "y" * 100
    rows = [
        (None, None, html),
        *[(1, "é \r\nPage-ID: 9", html)] * 2,
        (2, "", html),
        (2, "", "z"),
    ]
    pages_df = literal_table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "1 AS refers_to"
    )
    assert_rows_equal(
        read_archives(spark, write_archives(pages_df)).select(
            "page_id", "url", "refers_to"
        ),
        [
            (None, "about:blank", None),
            *[(1, "%C3%A9%20%0D%0APage-ID:%209", None)] * 2,
            (2, "about:blank", 1),
            (2, "about:blank", None),
        ],
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_uncompressed_or_compressed_dictionary(pack):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + b"%d" % i for i in range(200)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    records = frame + make_skippable_frame(b"extension", 0x184D2A50) + frame
    assert (
        outcomes(make_skippable_frame(pack(dictionary.as_bytes())) + records)
        == [b"hello"] * 2
    )
    assert all("Dictionary mismatch" in error for error in outcomes(records))


@pytest.mark.parametrize(
    "right, wrong, error",
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"WARC-Type: resource\r\n", b"", "warc-type is missing"),
        (b"WARC-Type:", b"WARC Type", "no field"),
        (b"2024-01-02T", b"2 Jan 2024 ", "warc-date"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: +5", "content-length"),
        (b"hello\r\n\r\n", b"hello\n\n\n\n", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_malformed_record_does_not_affect_adjacent_records(right, wrong, error):
    frames = map(zstandard.compress, [RECORD, RECORD.replace(right, wrong), RECORD])
    before, error_message, after = outcomes(b"".join(frames))
    assert before == after == b"hello" and error in error_message


def test_reader_resumes_after_corrupt_frames(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    (tmp_path / "a.warc.zst").write_bytes(
        corrupt_frame + frame + b"junk" * 9000 + frame + frame[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.error is None for row in rows] == [False, True, False, True, False]
    assert rows[1].offset == len(frame) and "cut off" in rows[-1].error


def test_empty_input_returns_no_records(spark):
    assert_rows_equal(
        read_archives(spark, write_archives(literal_table(spark, [], PAGES_SCHEMA))), []
    )
