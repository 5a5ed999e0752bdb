"""Named queries over an input folder: one function of (spark, folder) each.

Every function reads the folder's tables (directly or through the layers
of the standard build in `pricetide.build`) and returns a DataFrame.  The
folder holds `catalog_rows`, `catalog_edits`, `rate_payloads` and
`report_requests` as Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.build import LAST_DAY, REPORT_DAY, T1, T2, T3, T4, Build, build_for, copy_store, staged_before
from pricetide.plans import (
    catalog, changes, edits, listings, price_history, quality, rate_runs, rates, recovery, refresh, related,
     scheduled, star, star_history, timeline, warehouse,
)
from pricetide.session import new_work_dir
from pricetide.sources import csv_files
from pricetide.sources.history import HistoryStore, part_rows
from pricetide.sources.lake import Lake
from pricetide.sources.tables import TableStore


RESTORED_AT = dt.datetime(2024, 3, 31)


def _b(spark: SparkSession, sf_dir: str) -> Build:
    return build_for(spark, sf_dir)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---- catalog ------------------------------------------------------------------------

def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog lines written as CSV files and read back with a standard reader."""
    b = _b(spark, sf_dir)
    path = new_work_dir(spark, "csv-sink")
    csv_files.write_catalog_csv(b.table("catalog_rows"), path, S.CATALOG_ROWS.fieldNames())
    return csv_files.read_catalog_csv(spark, path)


def clean_catalog_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.clean_catalog_rows(_b(spark, sf_dir).table("catalog_rows"))


def catalog_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("rejects", S.REJECTS)


def extract_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("categories", S.CATEGORIES)


def extract_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("products", S.PRODUCTS)


def extract_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("users", S.USERS)


def extract_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("reviews", S.REVIEWS)


def extract_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).s1().read("locations", S.LOCATIONS)


def load_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs the catalog load into a fresh folder and returns its table counts."""
    b = _b(spark, sf_dir)
    out = TableStore(spark, new_work_dir(spark, "load-catalog"))
    return catalog.load_catalog(b.table("catalog_rows"), out)


def related_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten products per product with the most similar reviewers."""
    b = _b(spark, sf_dir)
    return related.related_products(
        related.product_reviewers(b.table("catalog_rows"), b.s1().read("products", S.PRODUCTS)))


def duplicate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products listed under several ids, by their titles."""
    return listings.duplicate_listings(_b(spark, sf_dir).s1().read("products", S.PRODUCTS))


# ---- change log ---------------------------------------------------------------------

def _s1_tables(b: Build) -> dict[str, DataFrame]:
    s1 = b.s1()
    return {t: s1.read(t, sch) for t, sch in S.SOURCE_TABLES.items()}


def _ordered_edits(b: Build, before: dt.datetime | None = T2) -> DataFrame:
    return edits.ordered_edits(b.table("catalog_edits"), before)


def apply_catalog_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    b.s2()
    return _rows(spark, b.result("s2_counts"), "table_name string, row_count bigint")


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    t = _s1_tables(b)
    return changes.insert_if_absent(t["products"], t["categories"], _ordered_edits(b))


def append_locations_if_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    t = _s1_tables(b)
    return changes.append_locations_if_parent(t["locations"], t["products"], _ordered_edits(b))


def update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    return changes.update_by_key(_s1_tables(b)["products"], _ordered_edits(b))


def delete_products_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    before = _s1_tables(b)
    after = changes.delete_products_cascade(before, _ordered_edits(b))
    return _rows(spark, changes.cascade_counts(before, after),
                 "table_name string, removed_rows bigint, remaining_rows bigint")


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source constraints after appending every insert edit unchecked."""
    b = _b(spark, sf_dir)
    return quality.source_constraint_violations(
        changes.append_inserts_unchecked(_s1_tables(b), b.table("catalog_edits")))


# ---- rates --------------------------------------------------------------------------

def stage_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).staged()


def rate_payload_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rates.rate_payload_rejects(_b(spark, sf_dir).table("rate_payloads"))


def latest_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rates.latest_rates(_b(spark, sf_dir).staged())


def rates_to_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    fanned = rates.rates_to_products(b.s1().read("products", S.PRODUCTS), rates.usd_rates(b.staged()))
    return fanned.select("product_id", "fetched_at", "rate")


# ---- warehouse ----------------------------------------------------------------------

_SUMMARY_FULL = "table_name string, total_rows bigint, open_rows bigint, run_id int"
_SUMMARY_INC = ("table_name string, total_rows bigint, open_rows bigint, closed_rows bigint, "
                "inserted_rows bigint, run_id int")


def warehouse_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    b.h1()
    rows = [(t, tot, op, rid) for t, tot, op, _c, _i, rid in b.result("h1_summary")]
    return _rows(spark, rows, _SUMMARY_FULL)


def warehouse_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    b.h2()
    return _rows(spark, b.result("h2_summary"), _SUMMARY_INC)


def _history(store: HistoryStore) -> dict[str, DataFrame]:
    return warehouse.read_history(store)


def wh_full_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h1())["categories"]


def wh_full_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h1())["users"]


def wh_full_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h1())["products"]


def wh_full_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h1())["reviews"]


def wh_full_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h1())["locations"]


def _rates_out(h: dict[str, DataFrame]) -> DataFrame:
    r = warehouse.rates_with_product_id(h["exchange_rates"], h["products"])
    return r.select("exchange_rates_sk", "product_sk", "product_id", "fetched_at", "rate_to_base",
                    "start_date", "end_date", "source_id", "insert_id", "update_id")


def wh_full_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rates_out(_history(_b(spark, sf_dir).h1()))


def scd2_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h2())["categories"]


def scd2_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h2())["users"]


def scd2_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h2())["products"]


def scd2_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h2())["reviews"]


def scd2_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(_b(spark, sf_dir).h2())["locations"]


def scd2_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rates_out(_history(_b(spark, sf_dir).h2()))


def next_run_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    rid = warehouse.run_id_of(_history(_b(spark, sf_dir).h2()))
    return _rows(spark, [(rid,)], "run_id int")


def history_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.history_integrity(_history(_b(spark, sf_dir).h2()))


def catalog_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    h1 = _history(b.h1())
    return warehouse.snapshot_diff(b.s2().read("products", S.PRODUCTS), h1["products"],
                                   _history(b.h2())["categories"])


def warehouse_full_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A second full load at T3 over H2 with S2: run id and keys continue."""
    b = _b(spark, sf_dir)
    prior = b.h2()
    prior_max = {t: prior.table(t).max_key for t in warehouse.TABLE_ORDER}
    out = HistoryStore(spark, new_work_dir(spark, "reload"))
    summary = warehouse.warehouse_full_load(b.s2(), staged_before(b.staged(), T3), T3, prior, out)
    new_hist = _history(out)
    mins = {e.table: new_hist[e.table].agg(F.min(e.sk)).first()[0] for e in warehouse.ENTITIES}
    rows = [(t, tot, rid, mins[t], prior_max[t]) for t, tot, _o, _c, _i, rid in
            [tuple(r) for r in summary.collect()]]
    return _rows(spark, rows, "table_name string, total_rows bigint, run_id int, min_key bigint, "
                              "prior_max_key bigint")


def warehouse_history_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The parts of a compacted history after one more incremental load on it."""
    b, root = _b(spark, sf_dir), new_work_dir(spark, "compaction")
    source, history = TableStore(spark, f"{root}/source"), HistoryStore(spark, f"{root}/warehouse")
    edits.apply_catalog_edits(b.s1(), b.table("catalog_edits"), T4, source)
    warehouse.compact_history(b.h2(), history)
    warehouse.warehouse_incremental_load(history, source, staged_before(b.staged(), T4), T4, history)
    return part_rows(history, S.WAREHOUSE_TABLES)


def restore_source_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source tables as they stood before the day of the incremental load."""
    return recovery.restore_source_tables(_history(_b(spark, sf_dir).h2()), RESTORED_AT,
                                          TableStore(spark, new_work_dir(spark, "restored")))


# ---- star ---------------------------------------------------------------------------

def star_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    b.x1()
    return _rows(spark, b.result("x1_counts"), "table_name string, row_count bigint")


def star_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _b(spark, sf_dir)
    b.x2()
    return _rows(spark, b.result("x2_summary"),
                 "table_name string, appended_rows bigint, row_count bigint")


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).x1().read("dim_date", S.DIM_DATE)


def dim_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).x1().read("dim_category", S.DIM_CATEGORY)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).x1().read("dim_product", S.DIM_PRODUCT)


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).x1().read("dim_location", S.DIM_LOCATION)


def fact_pricing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored facts of X1 with the rows that identify them (rate, product, location)."""
    b = _b(spark, sf_dir)
    return star.facts_with_identity(b.x1(), _history(b.h1()))


def _appends(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    b = _b(spark, sf_dir)
    return star.dimension_appends(star.read_star(b.x1()), _history(b.h2()))


def dim_date_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _appends(spark, sf_dir)["dim_date"]


def dim_category_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _appends(spark, sf_dir)["dim_category"]


def dim_product_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _appends(spark, sf_dir)["dim_product"]


def dim_location_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _appends(spark, sf_dir)["dim_location"]


def fact_pricing_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The facts the incremental star load appended to X1, with their identity."""
    b = _b(spark, sf_dir)
    x2 = b.x2()
    dims = {t: x2.read(t, S.STAR_TABLES[t]) for t in star.DIMENSIONS}
    return star.fact_output(star.fact_appends(star.read_star(b.x1()), _history(b.h2()), dims))


def star_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.star_constraint_violations(star.read_star(_b(spark, sf_dir).x2()))


def star_history_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts of the whole warehouse history, earlier days included."""
    return star_history.rebuild_star(_history(_b(spark, sf_dir).h2()),
                                     TableStore(spark, new_work_dir(spark, "star-history")))


# ---- jobs ---------------------------------------------------------------------------

def initial_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    b, root = _b(spark, sf_dir), new_work_dir(spark, "initial-build")
    source, staging, star_store = (TableStore(spark, f"{root}/{layer}") for layer in ("source", "staging", "star"))
    rows = refresh.initial_build(b.table("catalog_rows"), b.table("rate_payloads"), T1, source, staging,
                                 HistoryStore(spark, f"{root}/warehouse"), star_store)
    return _rows(spark, rows, "layer string, table_name string, row_count bigint")


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    b, root = _b(spark, sf_dir), new_work_dir(spark, "daily-refresh")
    star_store = TableStore(spark, f"{root}/star")
    copy_store(b.x1(), star_store, S.STAR_TABLES)
    result = refresh.daily_refresh(b.h1(), b.s2(), staged_before(b.staged(), T2), T2,
                                   HistoryStore(spark, f"{root}/warehouse"), star_store)
    return _rows(spark, result.rows(), "layer string, table_name string, row_count bigint, changed_rows bigint")


def refresh_from_new_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four monthly refreshes of a lake, each from the payloads and edits that arrived since the one before."""
    b, lake = _b(spark, sf_dir), Lake(spark, new_work_dir(spark, "lake"))
    for layer, store, tables in (("source", b.s1(), S.SOURCE_TABLES), ("star", b.x1(), S.STAR_TABLES)):
        lake.use_tables(layer, store, tables)
    lake.use_history(scheduled.WAREHOUSE, b.h1())
    lake.layer("staging").write(staged_before(b.staged(), T1), scheduled.STAGED, S.STAGED_RATES)
    scheduled.start(lake, T1)
    for month in (4, 5, 6, 7):
        scheduled.run(lake, b.table("rate_payloads"), b.table("catalog_edits"), dt.datetime(2024, month, 1, 1))
    return scheduled.run_log(lake)


# ---- reports ------------------------------------------------------------------------

def _requests(b: Build) -> DataFrame:
    return b.table("report_requests")


def pricing_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _b(spark, sf_dir).view()
