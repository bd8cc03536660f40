"""Results that are kept as plain Parquet folders, which any tool can read by their path alone.

New content is written aside and swapped in by renames. What it replaces is moved to ``_retired``
beside the table, for the storage's lifecycle rules to expire. A table has one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from feedlens.checkpoints import truncate_lineage
from feedlens.operators.grouping import reduce_by_key
from feedlens.operators.latest import latest
from feedlens.schemas import Schema, to_ddl
from feedlens.storage.folders import Folder, resolve_output_folder


class PublishedTable:
    """A table at ``<root>/<name>`` that is fully overwritten on each write."""

    def __init__(self, root: Folder, name: str):
        self.folder = root / name
        self._ready = root / f"_ready-{name}"
        self._retired = root / "_retired" / name

    def retire(self, folder: Folder) -> Folder:
        """Move a table folder to ``_retired``, hiding it from readers, and return its new path."""
        self._retired.create()
        folder.move_to(retired := self._retired / f"{uuid4().hex}-{folder.name}")
        return retired

    def _swap_in(self, source: Folder, target: Folder) -> None:
        backup = self.retire(target) if target.exists() else None
        try:
            source.move_to(target)
        finally:
            if backup and not target.exists():
                backup.move_to(target)

    def _finish(self) -> None:
        """Commit any pending version, including one left by an interrupted job."""
        if self._ready.exists():
            self._swap_in(self._ready, self.folder)

    def exists(self) -> bool:
        if not self.folder.exists():
            self._finish()
        return self.folder.exists()

    def current(self) -> Folder:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        return self.folder

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield a staging folder to write and validate, and commit it if the block succeeds."""
        self._finish()
        with self._ready.staged() as staging_dir:
            yield staging_dir
        self._finish()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        with self.new_version() as staging_dir:
            df.write.parquet(staging_dir.path)
        return self.folder.read(df.schema)

    def read(self) -> DataFrame:
        return self.current().read()


class KeyedTable(PublishedTable):
    """A table with one row per key, whose ``part=<number>`` partitions are replaced individually.

    ``part`` is an integer expression derived from the keys and must never change for a table. It
    should co-locate rows that are updated together and produce at most a few thousand partitions.
    """

    def __init__(
        self, root: Folder, name: str, schema: Schema, keys: Sequence[str], part: Column
    ):
        super().__init__(root, name)
        self.schema = schema
        self.keys = list(keys)
        self.part = part

    def _finish(self) -> None:
        if self._ready.exists() and not self.folder.exists():
            self._ready.move_to(self.folder)
        elif self._ready.exists():
            for partition in self._ready.glob("part=*"):
                self._swap_in(partition, self.folder / partition.name)
            self.retire(self._ready)

    def exists(self) -> bool:
        self._finish()
        return self.folder.exists()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions of the keys in ``near``."""
        folders = [self.folder] if self.exists() else []
        if near is not None and folders:
            partitions = {
                f"part={n}" for (n,) in near.select(self.part).distinct().collect()
            }
            folders = [
                folder
                for folder in self.folder.glob("part=*")
                if folder.name in partitions
            ]
        reader = self.folder.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(*(folder.path for folder in folders)).select(*self.schema)

    def upsert(
        self,
        updates: DataFrame,
        order: Sequence[str] = (),
        together: Sequence[str] = (),
    ) -> None:
        """Insert or update rows by key. Key columns in ``updates`` must not be null.

        Without ``order``, keys in ``updates`` must be unique. With it, the latest existing or new
        row by ``order`` is kept for each key, in a single shuffle. ``updates`` is then evaluated
        several times, and rows are clustered by ``together``, a subset of the keys.
        """
        df = updates.select(*self.schema)
        if order:
            value_columns = [name for name in self.schema if name not in self.keys]
            keep_latest = partial(
                latest, keys=self.keys, order=order, columns=value_columns
            )
            if self.exists():
                df = df.unionByName(self.read(near=df))
            df = reduce_by_key(df, together or self.keys, keep_latest).select(
                *self.schema
            )
            output_df = df.withColumn("part", self.part)
        else:
            if self.exists():
                df = truncate_lineage(df)
                df = df.unionByName(self.read(near=df).join(df, self.keys, "left_anti"))
            output_df = df.withColumn("part", self.part).hint("rebalance", "part")
        with self.new_version() as staging_dir:
            output_df.write.partitionBy("part").parquet(staging_dir.path)
            if not (staging_dir.glob("part=*") or self.folder.exists()):
                # Write an empty file so that other tools can infer the schema of an empty table.
                (staging_dir / "part=0").store(df.limit(0))


def publish_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    return PublishedTable(
        resolve_output_folder(df.sparkSession, output_dir), name
    ).replace(df)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table that a job published to ``output_dir``."""
    return PublishedTable(Folder(spark, output_dir), name).read()
