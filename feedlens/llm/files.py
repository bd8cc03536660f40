"""Direct file I/O from tasks, for formats that Spark has no writer for."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from feedlens.sources.fetchers import resolve_uri
from feedlens.storage.folders import Folder, resolve_output_folder

# Parquet manifest of a folder's files. Spark commits it after all of them have been written.
INDEX_FILENAME = "index.parquet"


def create_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Create the folder ``path``, or else one under ``spark.checkpoint.dir``. It must be empty."""
    folder = resolve_output_folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and move it to ``uri`` on success.

    A failed task leaves no partial file at ``uri``. A retry overwrites the file and must write
    the same content.
    """
    fs, path = resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open ``uri`` for random-access reads."""
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)
