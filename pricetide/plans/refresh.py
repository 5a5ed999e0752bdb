"""The first build from raw files, and the scheduled daily refresh: warehouse merge, then star append, as one job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricetide.plans.catalog import load_catalog
from pricetide.plans.rates import append_staged
from pricetide.plans.star import star_full_load, star_incremental_load
from pricetide.plans.warehouse import warehouse_full_load, warehouse_incremental_load
from pricetide.schemas import STAGED_RATES
from pricetide.sources.history import HistoryStore
from pricetide.sources.tables import TableStore


@dataclass
class RefreshResult:
    run_id: int
    warehouse: list[tuple] = field(default_factory=list)
    star: list[tuple] = field(default_factory=list)

    @property
    def warehouse_changed(self) -> int:
        return sum(int(c) + int(i) for _t, _tot, _o, c, i, _r in self.warehouse)

    @property
    def open_rows(self) -> dict[str, int]:
        return {t: int(o) for t, _tot, o, *_ in self.warehouse}

    @property
    def star_appended(self) -> dict[str, int]:
        return {t: int(a) for t, a, _n in self.star}

    @property
    def star_rows(self) -> dict[str, int]:
        return {t: int(n) for t, _a, n in self.star}

    def rows(self) -> list[tuple]:
        """(layer, table_name, row_count, changed_rows) of every written table."""
        out = [("warehouse", t, int(tot), int(c) + int(i)) for t, tot, _o, c, i, _r in self.warehouse]
        out += [("star", t, int(n), int(a)) for t, a, n in self.star]
        return out


_DIM_SOURCE = {"dim_category": "categories", "dim_product": "products", "dim_location": "locations"}


def merge_warehouse(history: HistoryStore, source: TableStore, staged: DataFrame, load_ts: dt.datetime,
                    warehouse_out: HistoryStore, unchanged_sources: frozenset[str] = frozenset()) -> list[tuple]:
    """First step of the refresh: table_name, total, open, closed and inserted rows, run_id."""
    return [tuple(r) for r in warehouse_incremental_load(
        history, source, staged, load_ts, warehouse_out, unchanged_sources).collect()]


def append_star(summary: list[tuple], warehouse_out: HistoryStore, star_store: TableStore,
                in_step: bool, after_run: int | None = None) -> RefreshResult:
    """Second step: append what the merged warehouse adds to the star.

    `in_step` says that the star has every dimension row of the warehouse
    before this merge, so tables that gained no versions are not searched;
    `after_run` that it has all facts up to that run.
    """
    moved = {t: int(c) + int(i) for t, _tot, _o, c, i, _r in summary}
    quiet = frozenset(d for d, t in _DIM_SOURCE.items() if in_step and moved[t] == 0)
    star_summary = [tuple(r) for r in star_incremental_load(warehouse_out, star_store, quiet, after_run).collect()]
    return RefreshResult(run_id=int(summary[0][5]), warehouse=summary, star=star_summary)


def daily_refresh(history: HistoryStore, source: TableStore, staged: DataFrame, load_ts: dt.datetime,
                  warehouse_out: HistoryStore, star_store: TableStore) -> RefreshResult:
    """Merge the warehouse into `warehouse_out`, then append the star in place.

    The star step only runs when the warehouse step returned; an error in
    the merge propagates before anything is appended to the star.
    """
    summary = merge_warehouse(history, source, staged, load_ts, warehouse_out)
    return append_star(summary, warehouse_out, star_store, in_step=False)


def initial_build(catalog_rows: DataFrame, payloads: DataFrame, load_ts: dt.datetime, source: TableStore,
                  staging: TableStore, warehouse_out: HistoryStore, star_store: TableStore) -> list[tuple]:
    """Writes every layer from the raw catalog and the rate payloads fetched before `load_ts`.

    Each step reads what the one before it wrote.  Returns (layer, table_name,
    row_count) of every written table.
    """
    rows = [("source", *r) for r in load_catalog(catalog_rows, source).collect()]
    append_staged(payloads.filter(payloads["fetched_at"] < load_ts), staging)
    staged = staging.read("exchange_rates_raw", STAGED_RATES)
    rows.append(("staging", "exchange_rates_raw", staged.count()))
    loaded = warehouse_full_load(source, staged, load_ts, None, warehouse_out).collect()
    rows += [("warehouse", r[0], int(r[1])) for r in loaded]
    return rows + [("star", r[0], int(r[1])) for r in star_full_load(warehouse_out, star_store).collect()]
