"""Append-only tables built from incremental loads of immutable files.

Each load commits one folder with a single rename, so an interrupted job leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedlens.schemas import Schema, to_ddl
from feedlens.storage.folders import Folder
from feedlens.storage.tables import PublishedTable

_REWRITTEN = "rewritten"


class AppendTable:
    """An append-only table that stores each load in a ``load=<number>-<label>`` partition.

    A plain Parquet file or folder can also be read through this class.
    """

    def __init__(self, root: Folder, name: str, schema: Schema):
        self.name = name
        self.schema = schema
        self._whole = PublishedTable(root, f"{name}.parquet")
        self.folder = self._whole.folder
        self._history_link = self.folder / "_history"

    def exists(self) -> bool:
        return self._whole.exists()

    def create(self, history_dir: Folder | None = None) -> None:
        """Create the table if it does not exist.

        The table of the same name in ``history_dir`` provides the initial rows. It is linked
        rather than copied, so it must not be moved or appended to.
        """
        if self.exists() and self._is_plain():
            raise ValueError(
                f"{self.folder.path} is plain Parquet; continue it as a history"
            )
        history_path = history_dir and history_dir / self.folder.name
        can_link = (
            history_path
            and history_path.exists()
            and history_path.uri != self.folder.uri
        )
        if (
            can_link
            and not self._history_link.exists()
            and _REWRITTEN not in self.loads()
        ):
            if self.loads():
                raise ValueError(
                    f"{self.folder.path} has ids of its own and cannot take a history"
                )
            self._history_link.write_text(history_dir.uri)
        self.folder.create()

    def loads(self) -> dict[str, Folder]:
        """Return the load folders keyed by label, oldest first."""
        return {
            load.name.partition("-")[2]: load for load in self.folder.glob("load=*")
        }

    def is_new(self) -> bool:
        """Return whether the table has no loads and no linked history."""
        return not (self.loads() or self._history_link.exists())

    def append(
        self,
        df: DataFrame,
        label: str,
        replaced_runs: DataFrame | None = None,
        **options,
    ) -> None:
        """Append ``df`` as one load, unless a load with this label already exists.

        Earlier rows matching ``replaced_runs`` (feed_name, run_id) are logically deleted in the
        same commit. ``options`` are passed to Spark's Parquet writer.
        """
        loads = self.loads()
        if label in loads:
            return
        last_seq = max(
            (int(load.name[5:].partition("-")[0]) for load in loads.values()), default=0
        )
        load = f"{last_seq + 1:08d}-{label}"
        with (self.folder / f"load={load}").staged() as staging_dir:
            df.select(*self.schema).write.options(**options).parquet(staging_dir.path)
            if replaced_runs is not None:
                tombstones = replaced_runs.select(
                    "feed_name", "run_id", lit(load).alias("load")
                )
                tombstones.write.parquet((staging_dir / "_replaces/runs").path)

    def withdraw(self, load: Folder) -> None:
        """Roll back a load, restoring any rows it replaced."""
        self._whole.retire(load)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as a single load, dropping any history link."""
        with self._whole.new_version() as staging_dir:
            df.select(*self.schema).write.parquet(
                (staging_dir / f"load={0:08d}-{_REWRITTEN}").path
            )

    def read(self, *metadata_columns: Column) -> DataFrame:
        """Read the table's current rows, plus any columns derived from Spark's ``_metadata``."""
        return self._current(metadata_columns).drop(
            *({"run_id", "load"} - set(self.schema))
        )

    def _current(self, metadata_columns: Sequence[Column]) -> DataFrame:
        df = self._scan([self._whole.current()]).select("*", *metadata_columns)
        if history := self._history():
            df = df.unionByName(
                history._current(metadata_columns).withColumn("load", lit(""))
            )
        if tombstone_dirs := self.folder.glob("load=*/_replaces/runs"):
            tombstones = self._scan(tombstone_dirs)
            keys = ["run_id", "feed_name"] if "feed_name" in self.schema else ["run_id"]
            is_replaced = [
                df["load"] < tombstones["load"],
                *(df[c] == tombstones[c] for c in keys),
            ]
            df = df.join(tombstones, is_replaced, "left_anti")
        return df

    def read_loads(self, loads: Sequence[Folder]) -> DataFrame:
        """Read the given loads as written, including rows that were later replaced."""
        return self._scan(loads).select(*self.schema)

    def last_id(self) -> int:
        """Return the maximum id. Ids increase with each load, so only the latest rows are read."""
        for load in reversed(self.loads().values()):
            if (max_id := self._max_id(load)) is not None:
                return max_id
        if history := self._history():
            return history.last_id()
        return (self._max_id(self.folder) or 0) if self._is_plain() else 0

    def _max_id(self, folder: Folder) -> int | None:
        return self._scan([folder]).agg(F.max("id")).first()[0]

    def _is_plain(self) -> bool:
        return self.folder.is_file() or any(
            not entry.name.startswith("load=") for entry in self.folder.glob("[!_.]*")
        )

    def _history(self) -> "AppendTable | None":
        link = self._history_link
        if not link.exists():
            return None
        return AppendTable(Folder(link.spark, link.read_text()), self.name, self.schema)

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        schema = to_ddl({**self.schema, "run_id": "bigint", "load": "string"})
        return self.folder.spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )
