"""Folder operations on any file system that Spark is configured for."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.checkpoints import get_checkpoint_dir


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that Spark's readers and writers do not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @cached_property
    def _handle(self):
        return _get_hadoop_class(self.spark, "fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")))

    @property
    def uri(self) -> str:
        """The fully qualified URI, valid in any process and working directory."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def glob(self, pattern: str) -> list["Folder"]:
        """List the entries under this folder that match ``pattern``, sorted by path."""
        matches = self._files.globStatus((self / pattern)._handle)
        if not matches:
            return []
        # Fetch the paths from the JVM as one string to avoid a Py4J call per entry.
        paths = _get_hadoop_class(self.spark, "fs.FileUtil").stat2Paths(matches)
        joined = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [Folder(self.spark, path) for path in sorted(joined.split("\0"))]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read this folder as Parquet. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to this folder, which must not exist, and read it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    def move_to(self, target: "Folder") -> None:
        """Move this path with a single rename. The target must not exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not create {target.path}; is another writer at work?")

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with self.staged() as staging_file:
            stream = self._files.create(staging_file._handle)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a hidden staging path that is renamed to this path if the block succeeds.

        Readers never see a partial write, and existing data is never overwritten.
        If the block fails, only its own staging path is deleted.
        """
        staging_path = self.parent / "_drafts" / uuid4().hex
        try:
            yield staging_path
            staging_path.move_to(self)
        except Exception:
            self._files.delete(staging_path._handle, True)
            raise


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """The folder at ``path``, or else a new one under ``spark.checkpoint.dir``."""
    if path:
        return Folder(spark, path)
    return Folder(spark, get_checkpoint_dir(spark)) / f"output-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the block ends."""
    folder = resolve_output_folder(spark)
    try:
        yield folder
    finally:
        folder._files.delete(folder._handle, True)
