"""Type-2 history stored in parts: one for the open versions, one for each run that closed any.

A load writes the open versions anew and, beside them, the versions it closed.
Parts of earlier runs are never written again, and a table that a load leaves
as it was keeps its parts, also when the load writes to another folder.  What
belongs to the history is listed in a log with one entry per load, written
last: until then readers see the history before the load.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.schemas import conform, empty
from pricetide.sources.tables import TableStore, small_frame

PART = "closed_by_run"  # 0: the open versions
LOADS = "loads"
_LOADS_SCHEMA = ("load_no int, last_run int, table_name string, parts array<string>, total_rows bigint, "
                 "open_rows bigint, closed_rows bigint, inserted_rows bigint, max_key bigint")


@dataclass(frozen=True)
class TableParts:
    """Folders of a table's parts, its row counts and what the last load closed and inserted."""

    parts: tuple[str, ...] = ()
    total_rows: int = 0
    open_rows: int = 0
    closed_rows: int = 0
    inserted_rows: int = 0
    max_key: int = 0

    def unchanged(self) -> TableParts:
        return replace(self, closed_rows=0, inserted_rows=0)


class HistoryStore:
    """The versioned tables under one root folder, as of its last finished load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = TableStore(spark, self.root)
        self._loaded: tuple[int, int, dict[str, TableParts]] | None = None

    def _state(self) -> tuple[int, int, dict[str, TableParts]]:
        if self._loaded is None:
            log = self._log.read(LOADS, StructType.fromDDL(_LOADS_SCHEMA))
            newest = log.agg(F.max("load_no").alias("load_no"))
            rows = log.join(newest, "load_no").collect() if self._log.exists(LOADS) else []
            self._loaded = (rows[0].load_no if rows else 0, rows[0].last_run if rows else 0,
                            {r.table_name: TableParts(tuple(r.parts), *r[4:]) for r in rows})
        return self._loaded

    @property
    def last_run(self) -> int:
        """The last run that changed anything; 0 before the first."""
        return self._state()[1]

    def table(self, name: str) -> TableParts:
        return self._state()[2].get(name, TableParts())

    def read(self, name: str, schema: StructType) -> DataFrame:
        """All versions of a table."""
        return self.read_parts(self.table(name), schema)

    def read_open(self, name: str, schema: StructType) -> DataFrame:
        """Open versions only, without touching the closed ones."""
        return self.read_parts(self.table(name), schema, open_only=True)

    def read_parts(self, table: TableParts, schema: StructType, open_only: bool = False) -> DataFrame:
        folders = [p for p in table.parts if not open_only or p.endswith(f"/{PART}=0")]
        return self.spark.read.schema(schema).parquet(*folders) if folders else empty(self.spark, schema)

    def write(self, rows: DataFrame, name: str, schema: StructType, run_id: int) -> str:
        """Write rows of one run, split into parts; returns the folder that holds the parts."""
        folder = f"{self.root}/{name}/run={run_id}"
        part = F.coalesce(F.col("update_id"), F.lit(0)).alias(PART)
        conform(rows, schema).select("*", part).write.mode("overwrite").partitionBy(PART).parquet(folder)
        return folder

    def finish(self, run_id: int, tables: dict[str, TableParts]) -> None:
        """Log a load: from now on the history consists of `tables`."""
        load_no = self._state()[0] + 1
        rows = [(load_no, run_id, name, list(t.parts), *astuple(t)[1:]) for name, t in tables.items()]
        self._log.append(small_frame(self.spark, rows, _LOADS_SCHEMA).coalesce(1), LOADS)
        self._loaded = (load_no, run_id, dict(tables))


def part_rows(history: HistoryStore, schemas: dict[str, StructType]) -> DataFrame:
    """Per table and stored part: table_name, closed_by_run, end_date and row_count."""
    out = None
    for name, schema in schemas.items():
        part = F.regexp_extract("_metadata.file_path", f"/{PART}=([0-9]+)/", 1).cast("int")
        if not history.table(name).parts:
            continue
        rows = (history.read(name, schema).select(F.lit(name).alias("table_name"), part.alias(PART), "end_date")
                .groupBy("table_name", PART, "end_date").agg(F.count(F.lit(1)).alias("row_count")))
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else history.spark.createDataFrame(
        [], f"table_name string, {PART} int, end_date timestamp_ntz, row_count bigint")
