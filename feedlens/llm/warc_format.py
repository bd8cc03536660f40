"""Read and write WARC records following the IIPC's "Zstandard Compression for WARC Files".

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is a single frame that can be decompressed independently using that dictionary.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
COMPRESSION_LEVEL = 3

# Frames that decompress to more than this are treated as corrupt.
MAX_RECORD_BYTES = 2**30

_DICTIONARY_BYTES = 2**16
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed record with lowercase ``headers`` keys. ``http_head`` is empty for non-HTTP blocks."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and adding the block's length and digest."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (_VERSIONS[-1] + "".join(lines)).encode() + _BLANK_LINE + block + _BLANK_LINE


def start_archive(file: BinaryIO, samples: Sequence[bytes]) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, and return the compressor for the records.

    If there are too few samples to train on, the archive is written without a dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=512, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        content = zstandard.compress(dictionary.as_bytes())
        file.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(content))
            + content
        )
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary, write_checksum=True)


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        is_hex = len(expected) == 2 * len(digest) and "=" not in expected
        actual = digest.hex() if is_hex else base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") != actual.rstrip("="):
            raise ArchiveError(f"{name} does not match")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError("the record does not start with a WARC version")
    fields = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(fields):
        raise ArchiveError("a header line is no field")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise ArchiveError(f"{name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("warc-date is no UTC time")
    return headers


def parse_record(frame: bytes) -> Record:
    """Parse the single record in ``frame``, validating its headers, length and digests."""
    raw_headers, _, rest = frame.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest[: -len(_BLANK_LINE)]
    expected_length = headers["content-length"].lstrip("0") or "0"
    if expected_length != str(len(block)) or not rest.endswith(_BLANK_LINE):
        raise ArchiveError("content-length does not match the frame")
    _check_digest(headers, "warc-block-digest", block)
    http_head, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_head, payload)


def _decode_frame(file: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    """Decompress the frame at the current file position and advance to the end of that frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise ArchiveError("the frame is cut off")
        content += decoder.decompress(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise ArchiveError("the frame is too large")
    file.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_skippable_frame(file: BinaryIO) -> tuple[int, bytes] | None:
    """Return the next frame's magic number and content, or None if it is not a skippable frame."""
    header = file.read(_SKIPPABLE_HEADER_BYTES)
    magic, size = (
        struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)
        if len(header) == _SKIPPABLE_HEADER_BYTES
        else (0, 0)
    )
    if magic >> 4 != DICTIONARY_MAGIC >> 4:
        file.seek(-len(header), io.SEEK_CUR)
        return None
    if size > MAX_RECORD_BYTES or len(content := file.read(size)) < size:
        raise ArchiveError("the skippable frame is cut off")
    return magic, content


def _dictionary_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decode_frame(io.BytesIO(content), zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _seek_frame(file: BinaryIO, position: int) -> None:
    """Seek to the first frame header at or after ``position``, or to EOF if there is none."""
    while True:
        file.seek(position)
        chunk = file.read(_READ_BYTES)
        if (header_offset := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            file.seek(position + header_offset)
        if header_offset >= 0 or len(chunk) < _READ_BYTES:
            return
        position += _READ_BYTES - len(zstandard.FRAME_HEADER)


def read_records(file: BinaryIO) -> Iterator[tuple[int, Record | str]]:
    """Yield each frame's offset with its record or error message, continuing past corrupt frames."""
    decompressor = zstandard.ZstdDecompressor()
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while (offset := file.tell()) < file_size:
        try:
            if skippable := _read_skippable_frame(file):
                if offset == 0 and skippable[0] == DICTIONARY_MAGIC:
                    decompressor = _dictionary_decompressor(skippable[1])
                continue
            frame = _decode_frame(file, decompressor)
        except (ArchiveError, zstandard.ZstdError) as decode_error:
            yield offset, str(decode_error)
            _seek_frame(file, offset + 1)
            continue
        try:
            yield offset, parse_record(frame)
        except ArchiveError as parse_error:
            yield offset, str(parse_error)
