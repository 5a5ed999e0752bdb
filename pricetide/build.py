"""The standard build of one input folder, layer by layer.

    S1  source tables        load_catalog over catalog_rows
    R   staged rates         every payload of rate_payloads
    H1  warehouse            full load at T1 (rates fetched before T1)
    X1  star                 full load over H1
    S2  source tables        S1 with the change log before T2 applied
    H2  warehouse            incremental load at T2 on H1 with S2
    X2  star                 X1 with the incremental append from H2

Each layer is written once per Spark application and input folder under
the session's checkpoint folder, and later layers read what earlier ones
wrote.  Queries that report on a layer read it from there.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.plans import catalog, edits, rates, star, warehouse
from pricetide.session import new_work_dir
from pricetide.sources.history import HistoryStore
from pricetide.sources.tables import TableStore, read_table

T1 = dt.datetime(2024, 3, 2, 1, 0, 0)
T2 = dt.datetime(2024, 4, 1, 1, 0, 0)
T3 = dt.datetime(2024, 4, 2, 1, 0, 0)
T4 = dt.datetime(2024, 5, 1, 1, 0, 0)
REPORT_DAY = dt.date(2024, 5, 30)
LAST_DAY = dt.date(2024, 5, 31)  # the first run after the change log ends

_LOCK = threading.RLock()
_BUILDS: dict[tuple[str, str], "Build"] = {}


def staged_before(staged: DataFrame, t: dt.datetime) -> DataFrame:
    return staged.filter(F.col("fetched_at") < F.lit(t))


def copy_store(src: TableStore, dst: TableStore, tables: dict) -> None:
    for name, schema in tables.items():
        dst.write(src.read(name, schema), name, schema)


class Build:
    """Lazily written layers of the standard build of one input folder."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        self.spark = spark
        self.sf_dir = sf_dir.rstrip("/")
        self.root = new_work_dir(spark, "build")
        self._done: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.sf_dir, name)

    def store(self, layer: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{layer}")

    def _once(self, layer: str, fn):
        with _LOCK:
            if layer not in self._done:
                self._done[layer] = fn()
            return self._done[layer]

    # ---- layers --------------------------------------------------------------
    def s1(self) -> TableStore:
        def run():
            counts = catalog.load_catalog(self.table("catalog_rows"), self.store("s1"))
            self._done["s1_counts"] = [tuple(r) for r in counts.collect()]
            return self.store("s1")
        return self._once("s1", run)

    def staged(self) -> DataFrame:
        def run():
            st = self.store("staging")
            rates.append_staged(self.table("rate_payloads"), st)
            return st
        return self._once("staged", run).read("exchange_rates_raw", S.STAGED_RATES)

    def h1(self) -> HistoryStore:
        def run():
            out = HistoryStore(self.spark, f"{self.root}/h1")
            summary = warehouse.warehouse_full_load(self.s1(), staged_before(self.staged(), T1), T1,
                                                    None, out)
            self._done["h1_summary"] = [tuple(r) for r in summary.collect()]
            return out
        return self._once("h1", run)

    def x1(self) -> TableStore:
        def run():
            out = self.store("x1")
            counts = star.star_full_load(self.h1(), out)
            self._done["x1_counts"] = [tuple(r) for r in counts.collect()]
            return out
        return self._once("x1", run)

    def s2(self) -> TableStore:
        def run():
            out = self.store("s2")
            counts = edits.apply_catalog_edits(self.s1(), self.table("catalog_edits"), T2, out)
            self._done["s2_counts"] = [tuple(r) for r in counts.collect()]
            return out
        return self._once("s2", run)

    def h2(self) -> HistoryStore:
        def run():
            out = HistoryStore(self.spark, f"{self.root}/h2")
            summary = warehouse.warehouse_incremental_load(
                self.h1(), self.s2(), staged_before(self.staged(), T2), T2, out)
            self._done["h2_summary"] = [tuple(r) for r in summary.collect()]
            return out
        return self._once("h2", run)

    def x2(self) -> TableStore:
        def run():
            out = self.store("x2")
            copy_store(self.x1(), out, S.STAR_TABLES)
            summary = star.star_incremental_load(self.h2(), out)
            self._done["x2_summary"] = [tuple(r) for r in summary.collect()]
            return out
        return self._once("x2", run)

    def result(self, name: str) -> list[tuple]:
        rows = self._done[name]
        assert isinstance(rows, list)
        return rows

    def view(self) -> DataFrame:
        from pricetide.plans.reports import pricing_view
        return pricing_view(self.x2())


def build_for(spark: SparkSession, sf_dir: str) -> Build:
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"))
    with _LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = Build(spark, sf_dir)
        return _BUILDS[key]
