"""Parquet tables in a folder: read by name, replace, append.

A table that was never written reads as an empty frame of its declared
schema, so a first run and a later run go through the same code.  A table
whose last write did not finish is an error, not an empty table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.schemas import conform, empty


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class TableStore:
    """A layer of named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return _fs_exists(self.spark, self.path(name) + "/_SUCCESS")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            if _fs_exists(self.spark, self.path(name)):
                raise RuntimeError(f"{self.path(name)} has no _SUCCESS file: its last write did not finish")
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return empty(self.spark, schema)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        # The declared schema saves reading file footers to infer one.
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(self, df: DataFrame, name: str, schema: StructType | None = None,
              partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
        """Replace the table with `df`; returns a frame reading what was written."""
        if schema is not None:
            df = conform(df, schema)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if compression:
            w = w.option("compression", compression)
        w.parquet(self.path(name))
        return self.read(name, schema)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Add rows without touching stored ones (new files beside the old)."""
        if schema is not None:
            df = conform(df, schema)
        df.write.mode("append").parquet(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0


def small_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A few result rows as a frame; passed as one Arrow table, so no Python worker starts for them."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrow = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow), schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class FrameStore:
    """Named frames read like a `TableStore` (a snapshot that is never written)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        df = self.frames[name]
        return conform(df, schema) if schema is not None else df
