"""A lake of tables whose changes become visible together.

Every write and append goes to a folder of its own, and a table is the list of
its folders.  `publish` puts the lists of all tables into one new release; until
then other readers see the release before, and a job that fails leaves only
folders that nothing refers to.  Opening a lake reads the newest release alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetide.schemas import conform, empty
from pricetide.sources.history import HistoryStore
from pricetide.sources.tables import TableStore, small_frame

RELEASES = "_releases"
_RELEASE = "name string, folders array<string>"


class Lake:
    """The tables under one root folder, as of its newest release and the changes made through this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number, self.tables = self._newest()

    def _newest(self) -> tuple[int, dict[str, tuple[str, ...]]]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{RELEASES}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        for name in sorted(names, reverse=True):
            release = jvm.org.apache.hadoop.fs.Path(folder, name)
            if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(release, "_SUCCESS")):
                rows = self.spark.read.schema(_RELEASE).parquet(release.toString()).collect()
                return int(name), {r["name"]: tuple(r["folders"]) for r in rows}
        return 0, {}

    def layer(self, name: str) -> LakeLayer:
        """The tables of one layer, read and written like those of a `TableStore`."""
        return LakeLayer(self, name)

    def history(self, name: str) -> HistoryStore:
        """The type-2 history published under a name; empty before the first."""
        return HistoryStore(self.spark, self.tables[name][0]) if name in self.tables else self.new_history(name)

    def new_history(self, name: str) -> HistoryStore:
        """A place for the next state of a history; `use_history` makes it part of the next release."""
        return HistoryStore(self.spark, self.new_folder(name))

    def use_history(self, name: str, history: HistoryStore) -> None:
        self.tables[name] = (history.root,)

    def use_tables(self, layer: str, store: TableStore, names: Iterable[str]) -> None:
        """Take over tables that lie elsewhere, without copying them."""
        self.tables |= {f"{layer}/{name}": (store.path(name),) for name in names}

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{self.number + 1:09}-{uuid.uuid4().hex[:8]}"

    def publish(self) -> int:
        """Make all changes visible at once; returns the number of the release.

        Two jobs that started from one release can't both publish: the folder of the next one exists only once.
        """
        number = self.number + 1
        rows = [(name, list(folders)) for name, folders in sorted(self.tables.items())]
        small_frame(self.spark, rows, _RELEASE).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/{RELEASES}/{number:09}")
        self.number = number
        return number


class LakeLayer(TableStore):
    """One layer of a lake; nothing that it writes touches what was there."""

    def __init__(self, lake: Lake, name: str):
        super().__init__(lake.spark, f"{lake.root}/{name}")
        self.lake, self.name = lake, name

    def _folders(self, name: str) -> tuple[str, ...]:
        return self.lake.tables.get(f"{self.name}/{name}", ())

    def exists(self, name: str) -> bool:
        return f"{self.name}/{name}" in self.lake.tables

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        folders = self._folders(name)
        if not folders:
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return empty(self.spark, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def _written(self, df: DataFrame, name: str, schema: StructType | None, partition_by: list[str] | None) -> str:
        folder = self.lake.new_folder(f"{self.name}/{name}")
        rows = (df if schema is None else conform(df, schema)).write
        (rows.partitionBy(*partition_by) if partition_by else rows).parquet(folder)
        return folder

    def write(self, df: DataFrame, name: str, schema: StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table from the next release on; returns a frame reading what was written."""
        self.lake.tables[f"{self.name}/{name}"] = (self._written(df, name, schema, partition_by),)
        return self.read(name, schema)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Add rows from the next release on."""
        self.lake.tables[f"{self.name}/{name}"] = (*self._folders(name), self._written(df, name, schema, None))
