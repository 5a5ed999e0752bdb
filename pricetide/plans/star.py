"""Star schema: four dimensions and the pricing fact, from open versions.

A fact is one open rate row R of an open product version P whose category
version is open, times each open location of P.  Its date is the day R's
version was loaded (not when the rate was fetched).  The full load
replaces the star; the incremental load only appends: unseen dates,
categories, products and locations, and facts whose (date, product,
location) is not stored yet.  Renames and deletions never reach stored
rows.  Dimensions are joined first and the fan-out by location comes last.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.functions.cleaning import calendar_parts
from pricetide.operators.keys import assign_keys, max_value
from pricetide.operators.scd2 import current
from pricetide.session import together
from pricetide.sources.history import HistoryStore
from pricetide.sources.tables import TableStore, small_frame

DIMENSIONS = ("dim_date", "dim_category", "dim_product", "dim_location")
STAR_ORDER = DIMENSIONS + ("fact_pricing",)


def read_star(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(t, S.STAR_TABLES[t]) for t in STAR_ORDER}


def table_sizes(star: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Largest surrogate key (0 when empty) and row count of each star table, in one aggregation."""
    keys = [star[t].select(F.lit(t).alias("t"), F.col(S.STAR_TABLES[t].fieldNames()[0]).alias("sk"))
            for t in STAR_ORDER]
    found = {r.t: (int(r.sk or 0), r.n) for r in reduce(DataFrame.unionByName, keys).groupBy("t")
             .agg(F.max("sk").alias("sk"), F.count(F.lit(1)).alias("n")).collect()}
    return {t: found.get(t, (0, 0)) for t in STAR_ORDER}


def key_maxima(star: dict[str, DataFrame]) -> dict[str, int]:
    return {t: top for t, (top, _rows) in table_sizes(star).items()}


def _warehouse(store: HistoryStore) -> dict[str, DataFrame]:
    from pricetide.plans.warehouse import read_open
    return read_open(store)


# ---- dimension rows (natural keys, no surrogate yet) ---------------------------

def date_rows(rates_hist: DataFrame) -> DataFrame:
    """Distinct load days of open rate rows (not a gap-free calendar)."""
    return current(rates_hist).select(F.to_date("start_date").alias("full_date")).distinct()


def category_rows(categories_hist: DataFrame) -> DataFrame:
    return current(categories_hist).select("category_id", "category_name").distinct()


def product_rows(products_hist: DataFrame) -> DataFrame:
    return current(products_hist).select("product_id", "product_name").distinct()


def location_rows(locations_hist: DataFrame) -> DataFrame:
    return current(locations_hist).select("location_id", "country", "city").distinct()


def key_dates(rows: DataFrame, base: int) -> DataFrame:
    keyed = assign_keys(rows, "date_sk", ["full_date"], base=base)
    return S.conform(keyed.withColumns(calendar_parts(F.col("full_date"))), S.DIM_DATE)


def key_dimension(name: str, rows: DataFrame, base: int) -> DataFrame:
    """Surrogate keys above `base`, in natural-key order."""
    if name == "dim_date":
        return key_dates(rows, base)
    sk, order = {"dim_category": ("category_sk", "category_id"),
                 "dim_product": ("product_sk", "product_id"),
                 "dim_location": ("location_sk", "location_id")}[name]
    return S.conform(assign_keys(rows, sk, [order], base=base), S.STAR_TABLES[name])


def dimension_rows(warehouse: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_date": date_rows(warehouse["exchange_rates"]),
        "dim_category": category_rows(warehouse["categories"]),
        "dim_product": product_rows(warehouse["products"]),
        "dim_location": location_rows(warehouse["locations"]),
    }


# ---- fact rows ------------------------------------------------------------------

def fact_candidates(warehouse: dict[str, DataFrame], dims: dict[str, DataFrame],
                    after_run: int | None = None) -> DataFrame:
    """One row per open rate x open location of its open product with an open category.

    With `after_run`, only those whose rate or location version a later run
    inserted.  Identifying columns product_id, location_id, fetched_at and
    full_date ride along; the stored fact drops them.
    """
    rates = current(warehouse["exchange_rates"]).select(
        "insert_id",
        "exchange_rates_sk", F.col("product_sk").alias("products_sk"), "fetched_at",
        "rate_to_base", F.to_date("start_date").alias("full_date"))
    products = current(warehouse["products"]).select(
        "products_sk", "product_id", F.col("category_sk").alias("categories_sk"),
        "actual_price", "discounted_price", "discount_percentage", "currency")
    cats = current(warehouse["categories"]).select("categories_sk", "category_id")
    locs = current(warehouse["locations"]).select(
        F.col("product_sk").alias("products_sk"), "location_id", F.col("insert_id").alias("location_insert_id"))
    d_date = dims["dim_date"].select("date_sk", "full_date")
    d_cat = dims["dim_category"].select("category_sk", "category_id")
    d_prod = dims["dim_product"].select("product_sk", "product_id")
    d_loc = dims["dim_location"].select("location_sk", "location_id")

    def priced(some: DataFrame) -> DataFrame:
        return (some.join(products, "products_sk")
                .join(cats, "categories_sk")
                .join(d_date, "full_date")
                .join(d_prod, "product_id")
                .join(d_cat, "category_id"))

    if after_run is None:
        pairs = priced(rates).join(locs, "products_sk")
    else:
        new_locs = locs.filter(F.col("location_insert_id") > after_run)
        known = rates.filter(F.col("insert_id") <= after_run).join(new_locs.select("products_sk").distinct(),
                                                                    "products_sk", "left_semi")
        pairs = (priced(rates.filter(F.col("insert_id") > after_run)).join(locs, "products_sk")
                 .unionByName(priced(known).join(new_locs, "products_sk")))
    return (pairs.join(d_loc, "location_id")
            .select("date_sk", "product_sk", "category_sk", "location_sk", "actual_price",
                    "discounted_price", "discount_percentage", "currency", "rate_to_base",
                    "product_id", "location_id", "fetched_at", "full_date", "exchange_rates_sk"))


FACT_ORDER = ["product_id", "location_id", "fetched_at", "exchange_rates_sk"]


def key_facts(candidates: DataFrame, base: int) -> DataFrame:
    return assign_keys(candidates, "pricing_sk", FACT_ORDER, base=base)


def fact_output(keyed: DataFrame) -> DataFrame:
    """Fact columns plus the identifying columns, as the fact queries return them."""
    return keyed.select(*S.FACT_PRICING.fieldNames(), "product_id", "location_id",
                        "fetched_at", "full_date")


# ---- jobs -----------------------------------------------------------------------

def star_full_load(warehouse_store: HistoryStore, out: TableStore,
                   prior: TableStore | None = None) -> DataFrame:
    """Job: replace the five star tables from the open warehouse versions.

    Surrogate keys continue above the maxima of the star being replaced.
    Dimensions are written before the fact looks up their keys.
    """
    spark = out.spark
    old = read_star(prior or out)
    bases = key_maxima(old)
    wh = _warehouse(warehouse_store)
    rows = dimension_rows(wh)
    dims = {t: out.write(key_dimension(t, rows[t], bases[t]), t, S.STAR_TABLES[t]) for t in DIMENSIONS}
    out.write(key_facts(fact_candidates(wh, dims), bases["fact_pricing"]), "fact_pricing",
              S.FACT_PRICING)
    return star_counts(spark, out)


def star_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    parts = [store.read(t, S.STAR_TABLES[t]).agg(F.lit(t).alias("table_name"),
                                                  F.count(F.lit(1)).alias("row_count"))
             for t in STAR_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_appends(star: dict[str, DataFrame], warehouse: dict[str, DataFrame],
                      skip: frozenset[str] = frozenset(),
                      maxima: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """New dimension rows: natural keys the stored dimension does not hold."""
    rows = dimension_rows(warehouse)
    maxima = maxima if maxima is not None else key_maxima(star)
    natural = {"dim_date": "full_date", "dim_category": "category_id",
               "dim_product": "product_id", "dim_location": "location_id"}

    def unseen(t: str) -> DataFrame:
        new = rows[t].join(star[t].select(natural[t]), natural[t], "left_anti")
        return key_dimension(t, new, maxima[t])

    searched = [t for t in DIMENSIONS if t not in skip]
    return dict(zip(searched, together([partial(unseen, t) for t in searched])))


def fact_appends(star: dict[str, DataFrame], warehouse: dict[str, DataFrame],
                 dims: dict[str, DataFrame], fact_max: int | None = None) -> DataFrame:
    """Candidate facts whose (date, product, location) is not stored yet.

    Several new candidates with one triple all go in.
    """
    cands = fact_candidates(warehouse, dims)
    stored = star["fact_pricing"].select("date_sk", "product_sk", "location_sk")
    new = cands.join(stored, ["date_sk", "product_sk", "location_sk"], "left_anti")
    base = fact_max if fact_max is not None else max_value(star["fact_pricing"], "pricing_sk")
    return key_facts(new, base)


def star_incremental_load(warehouse_store: HistoryStore, star_store: TableStore,
                          unchanged: frozenset[str] = frozenset(), after_run: int | None = None) -> DataFrame:
    """Job: append unseen dimension rows, then new facts; never change stored rows.

    New rows are computed and materialized (the key assignment checkpoints
    them) before they are appended to the tables they were computed from.
    A rerun on the same inputs appends nothing.  `unchanged` names
    dimensions whose warehouse table gained no versions since the last
    append, so they cannot have unseen rows.  `after_run` says that the star
    holds all facts up to that run: then only versions of later runs can give
    new ones, and stored facts are not read.  Returns
    (table_name, appended_rows, row_count).
    """
    spark = star_store.spark
    wh = _warehouse(warehouse_store)
    star = read_star(star_store)
    sizes = table_sizes(star)
    maxima = {t: top for t, (top, _rows) in sizes.items()}

    def append(t: str, rows: DataFrame) -> int:
        n = rows.count()
        if n:
            star_store.append(rows, t, S.STAR_TABLES[t])
        elif not star_store.exists(t):
            star_store.write(rows, t, S.STAR_TABLES[t])
        return n

    dim_new = dimension_appends(star, wh, skip=unchanged, maxima=maxima)
    appended = dict.fromkeys(DIMENSIONS, 0)
    appended |= zip(dim_new, together([partial(append, t, rows) for t, rows in dim_new.items()]))
    dims_now = {t: star_store.read(t, S.STAR_TABLES[t]) for t in DIMENSIONS}
    facts = (fact_appends(star, wh, dims_now, maxima["fact_pricing"]) if after_run is None
             else key_facts(fact_candidates(wh, dims_now, after_run), maxima["fact_pricing"]))
    appended["fact_pricing"] = append("fact_pricing", facts)
    return small_frame(
        spark, [(t, appended[t], sizes[t][1] + appended[t]) for t in STAR_ORDER],
        "table_name string, appended_rows bigint, row_count bigint")


def facts_with_identity(star_store: TableStore, warehouse: dict[str, DataFrame]) -> DataFrame:
    """The stored full-load facts of a star, with the rows that identify them.

    The fact table does not store the rate, product id, location id or
    date; keys are dense in a total order, so re-deriving the keyed
    candidates from the same warehouse gives the stored rows back with
    their identity.
    """
    stored = star_store.read("fact_pricing", S.FACT_PRICING)
    low = stored.agg(F.min("pricing_sk")).first()[0]
    base = int(low) - 1 if low is not None else 0
    dims = {t: star_store.read(t, S.STAR_TABLES[t]) for t in DIMENSIONS}
    return fact_output(key_facts(fact_candidates(warehouse, dims), base))
