"""Warehouse layer: type-2 history of the catalog and exchange rates.

Full load (`warehouse_full_load`) discards history and writes first
versions of all six entities under one run id; the run id and surrogate
keys continue above what the discarded history held.  The incremental
load (`warehouse_incremental_load`) merges a new source snapshot and the
newest rates into the open versions and writes only tables that change; a
failed run leaves the old history intact (see `sources.history`).
Parents are written before their children resolve keys against them, so a
renamed category re-versions its products, their reviews and locations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.keys import assign_keys, next_run_id
from pricetide.operators.scd2 import Entity, current, digest, first_versions, merge, stamp, with_closed
from pricetide.plans.rates import latest_rates, usd_rates
from pricetide.session import together, written
from pricetide.sources.history import PART, HistoryStore, TableParts
from pricetide.sources.tables import TableStore, small_frame

CATEGORIES = Entity("categories", "categories_sk", "category_id", S.WH_CATEGORIES)
USERS = Entity("users", "users_sk", "user_id", S.WH_USERS)
PRODUCTS = Entity("products", "products_sk", "product_id", S.WH_PRODUCTS)
REVIEWS = Entity("reviews", "reviews_sk", "review_id", S.WH_REVIEWS)
LOCATIONS = Entity("locations", "locations_sk", "location_id", S.WH_LOCATIONS)
RATES = Entity("exchange_rates", "exchange_rates_sk", "product_sk", S.WH_RATES, source_id=2)

ENTITIES = (CATEGORIES, USERS, PRODUCTS, REVIEWS, LOCATIONS, RATES)
TABLE_ORDER = tuple(e.table for e in ENTITIES)


def read_history(store: HistoryStore) -> dict[str, DataFrame]:
    return {e.table: store.read(e.table, e.schema) for e in ENTITIES}


def read_open(store: HistoryStore) -> dict[str, DataFrame]:
    """Open versions of every table."""
    return {e.table: store.read_open(e.table, e.schema) for e in ENTITIES}


def run_id_of(history: dict[str, DataFrame]) -> int:
    return next_run_id(list(history.values()))


def own_values(entity: Entity, source: DataFrame) -> DataFrame:
    """Natural key and those tracked columns that come straight from the source.

    The parents of products and reviews are looked up without these columns, which hold long texts.
    """
    return source.select(entity.key, *[c for c in entity.tracked if c in source.columns])


def without_values(entity: Entity, source: DataFrame) -> DataFrame:
    """Natural key, parent ids and the digest of the columns in `own_values`."""
    own = own_values(entity, source).columns[1:]
    return source.select(*[c for c in source.columns if c not in own], digest(own))


# ---- parent resolution ---------------------------------------------------------

def _category_keys(categories_hist: DataFrame) -> DataFrame:
    return current(categories_hist).select("category_id", F.col("categories_sk").alias("category_sk"))


def _product_keys(products_hist: DataFrame) -> DataFrame:
    return current(products_hist).select("product_id", F.col("products_sk").alias("product_sk"))


def _user_keys(users_hist: DataFrame) -> DataFrame:
    return current(users_hist).select("user_id", F.col("users_sk").alias("user_sk"))


def resolve_products(products: DataFrame, categories_hist: DataFrame) -> DataFrame:
    """Source products with the open category version's key (NULL if none)."""
    return (products.join(_category_keys(categories_hist), "category_id", "left")
            .withColumn("resolved", F.col("category_sk").isNotNull()))


def resolve_reviews(reviews: DataFrame, products_hist: DataFrame, users_hist: DataFrame) -> DataFrame:
    return (reviews.join(_product_keys(products_hist), "product_id", "left")
            .join(_user_keys(users_hist), "user_id", "left")
            .withColumn("resolved", F.col("product_sk").isNotNull() & F.col("user_sk").isNotNull()))


def resolve_locations(locations: DataFrame, products_hist: DataFrame) -> DataFrame:
    return (locations.join(_product_keys(products_hist), "product_id", "left")
            .withColumn("resolved", F.col("product_sk").isNotNull()))


def product_rates(products_hist: DataFrame, staged: DataFrame) -> DataFrame:
    """Every staged USD pull of each open product's currency (k pulls -> k rows)."""
    rates = usd_rates(staged).select(F.col("target_currency").alias("currency"),
                                     "fetched_at", F.col("rate").alias("rate_to_base"))
    return (current(products_hist).select(F.col("products_sk").alias("product_sk"),
                                          "product_id", "currency")
            .join(rates, "currency"))


# ---- full load -----------------------------------------------------------------

def warehouse_full_load(source: TableStore, staged: DataFrame, load_ts: dt.datetime,
                        prior: HistoryStore | None, out: HistoryStore) -> DataFrame:
    """Job: discard history and load first versions of the six entities.

    `staged` holds the staged rates to load (already cut to those fetched
    before the load).  Run id and keys continue above those of `prior`, or of
    what `out` held.  Returns the counts of `history_summary`.
    """
    old = prior if prior is not None else out
    run_id, tables = old.last_run + 1, {}

    def load(entity: Entity, rows: DataFrame, order: list[str] | None = None,
             values: DataFrame | None = None) -> DataFrame:
        base = old.table(entity.table).max_key
        folder = out.write(first_versions(entity, rows, load_ts, run_id, base, order, values),
                           entity.table, entity.schema, run_id)
        n = out.spark.read.schema(entity.schema).parquet(folder).count()
        tables[entity.table] = TableParts((f"{folder}/{PART}=0",) if n else (), n, n, 0, n, base + n)
        return out.read_parts(tables[entity.table], entity.schema)

    cats = load(CATEGORIES, source.read("categories", S.CATEGORIES))
    users = load(USERS, source.read("users", S.USERS))
    products, reviews = source.read("products", S.PRODUCTS), source.read("reviews", S.REVIEWS)
    prods = load(PRODUCTS, resolve_products(products.select("product_id", "category_id"), cats).filter("resolved")
                 .select("product_id", "category_sk"), values=own_values(PRODUCTS, products))
    load(REVIEWS, resolve_reviews(reviews.select("review_id", "product_id", "user_id"), prods, users)
         .filter("resolved").select("review_id", "product_sk", "user_sk"), values=own_values(REVIEWS, reviews))
    load(LOCATIONS, resolve_locations(source.read("locations", S.LOCATIONS), prods).filter("resolved"))
    load(RATES, product_rates(prods, staged), ["product_id", "fetched_at"])
    out.finish(run_id, tables)
    return history_summary(out, run_id)


def history_summary(store: HistoryStore, run_id: int) -> DataFrame:
    """Per table: total, open, closed-by-run and inserted-by-run row counts."""
    rows = [(e.table, t.total_rows, t.open_rows, t.closed_rows, t.inserted_rows, run_id)
            for e in ENTITIES for t in [store.table(e.table)]]
    return small_frame(store.spark, rows, "table_name string, total_rows bigint, open_rows bigint, "
                                          "closed_rows bigint, inserted_rows bigint, run_id int")


# ---- incremental load ---------------------------------------------------------

def merge_rates(open_rates: DataFrame, open_products: DataFrame, product_versions: DataFrame,
                source_products: DataFrame, staged: DataFrame, load_ts, run_id: int,
                key_base: int) -> tuple[DataFrame, int, int]:
    """Open exchange rates after one incremental run, with how many it closed and inserted.

    The newest USD rate per currency (L) is matched to every source product
    priced in it that has an open version P.  W is the open rate row of P's
    key with the greatest fetched_at (then highest key): missing -> insert,
    different fetched_at or rate -> close W and insert.  The W of every
    product key whose product id is no longer such a product is closed.
    Other open rows stay open: a full load leaves one per staged pull.
    """
    sk = RATES.sk
    latest = latest_rates(staged).select(F.col("target_currency").alias("currency"),
                                         F.col("fetched_at").alias("new_fetched"), F.col("rate").alias("new_rate"))
    wanted = (source_products.select("product_id", "currency").join(latest, "currency")
              .join(_product_keys(open_products), "product_id")
              .select("product_sk", "product_id", "new_fetched", "new_rate"))
    owners = product_versions.select(F.col("products_sk").alias("product_sk"), F.col("product_id").alias("owner"))
    newest = (open_rates.groupBy("product_sk").agg(F.max(F.struct("fetched_at", sk, "rate_to_base")).alias("w"))
              .join(owners, "product_sk")
              .join(wanted.select(F.col("product_id").alias("owner"), F.lit(True).alias("owner_wanted")),
                    "owner", "left"))
    same = F.col("w.fetched_at").eqNullSafe(F.col("new_fetched")) & F.col("w.rate_to_base").eqNullSafe(F.col("new_rate"))
    is_wanted, stored = F.col("product_id").isNotNull(), F.col("w").isNotNull()
    changes = (wanted.join(newest, "product_sk", "full_outer")
               .select("product_sk", F.col("new_fetched").alias("fetched_at"), F.col("new_rate").alias("rate_to_base"),
                       F.col(f"w.{sk}").alias(sk),
                       (stored & F.when(is_wanted, ~same).otherwise(F.col("owner_wanted").isNull())).alias("_close"),
                       (is_wanted & (~stored | ~same)).alias("_insert"))
               .filter("_close OR _insert"))
    changes = written(changes, "changes")
    fresh = changes.filter("_insert").select("product_sk", "fetched_at", "rate_to_base")
    (closed, inserted), keyed = together([
        changes.agg(F.count_if("_close"), F.count_if("_insert")).first,
        partial(assign_keys, fresh, sk, ["product_sk", "fetched_at"], base=key_base)])
    rows = S.conform(with_closed(open_rates, sk, changes.filter("_close"), load_ts, run_id), S.WH_RATES)
    if inserted:
        rows = rows.unionByName(S.conform(stamp(keyed, load_ts, run_id, RATES.source_id), S.WH_RATES))
    return rows, closed, inserted


# Source tables whose rows each kind of change-log edit can alter.
TOUCHED_BY = {
    "categories": {("category", "insert")},
    "users": {("user", "insert"), ("user", "update")},
    "products": {("product", "insert"), ("product", "update"), ("product", "delete")},
    "reviews": {("review", "insert"), ("product", "delete")},
    "locations": {("location", "insert"), ("product", "delete")},
}
PARENTS = {"categories": (), "users": (), "products": ("categories",),
           "reviews": ("products", "users"), "locations": ("products",)}


def _stored(out: HistoryStore, entity: Entity, before: TableParts, run_id: int,
            merged: tuple[DataFrame, int, int]) -> TableParts:
    """Write what a merge gave; a table without changes keeps its parts."""
    rows, closed, inserted = merged
    if not closed and not inserted:
        return before.unchanged()
    folder = out.write(rows, entity.table, entity.schema, run_id)
    still_open = before.open_rows - closed + inserted
    parts = [p for p in before.parts if not p.endswith(f"/{PART}=0")]
    parts += [f"{folder}/{PART}={run_id}"] * bool(closed) + [f"{folder}/{PART}=0"] * bool(still_open)
    return TableParts(tuple(parts), before.total_rows + inserted, still_open, closed, inserted,
                      before.max_key + inserted)


def warehouse_incremental_load(history_in: HistoryStore, source: TableStore, staged: DataFrame,
                               load_ts: dt.datetime, out: HistoryStore,
                               unchanged_sources: frozenset[str] = frozenset()) -> DataFrame:
    """Job: merge the source snapshot and newest rates into the history.

    Reads the open versions of `history_in` and writes changed tables to
    `out`, which may be the same history.  One load time and one run id for
    the whole run; a run that changes nothing stores no id, so the next run
    gets the same one.  `unchanged_sources` names source tables known to
    equal the snapshot `history_in` was last merged with; such a table is not
    compared when its parents did not change either.  Returns the counts of
    `history_summary`.
    """
    run_id = history_in.last_run + 1
    tables: dict[str, TableParts] = {}
    opened: dict[str, DataFrame] = {}

    def snapshot(entity: Entity) -> DataFrame:
        src = source.read(entity.table, S.SOURCE_TABLES[entity.table])
        if entity is CATEGORIES or entity is USERS:
            return src.withColumn("resolved", F.lit(True))
        if entity is PRODUCTS:
            return resolve_products(without_values(entity, src), opened["categories"])
        if entity is REVIEWS:
            return resolve_reviews(without_values(entity, src), opened["products"], opened["users"])
        return resolve_locations(src, opened["products"])

    def changed(table: str) -> bool:
        return tables[table].closed_rows + tables[table].inserted_rows > 0

    def load(entity: Entity) -> None:
        t, before = entity.table, history_in.table(entity.table)
        if t in unchanged_sources and not any(changed(p) for p in PARENTS[t]):
            tables[t] = before.unchanged()
        elif entity is RATES:
            tables[t] = _stored(out, entity, before, run_id, merge_rates(
                history_in.read_open(t, entity.schema), opened["products"],
                out.read_parts(tables["products"], PRODUCTS.schema), source.read("products", S.PRODUCTS), staged,
                load_ts, run_id, before.max_key))
        else:
            values = own_values(entity, source.read(t, S.SOURCE_TABLES[t])) if entity in (PRODUCTS, REVIEWS) else None
            tables[t] = _stored(out, entity, before, run_id, merge(
                entity, history_in.read_open(t, entity.schema), snapshot(entity), load_ts, run_id, before.max_key,
                values))
        opened[t] = out.read_parts(tables[t], entity.schema, open_only=True)

    for independent in ((CATEGORIES, USERS), (PRODUCTS,), (REVIEWS, LOCATIONS, RATES)):
        together([partial(load, entity) for entity in independent])
    out.finish(run_id if any(map(changed, tables)) else history_in.last_run, {t: tables[t] for t in TABLE_ORDER})
    return history_summary(out, run_id)


def compact_history(history: HistoryStore, out: HistoryStore) -> None:
    """Job: rewrite the history to `out` with one folder per part, whatever loads wrote it."""
    tables = {}
    for e in ENTITIES:
        before = history.table(e.table)
        folder = out.write(history.read(e.table, e.schema), e.table, e.schema, history.last_run)
        parts = {p.rsplit("/", 1)[1] for p in before.parts}
        tables[e.table] = replace(before, parts=tuple(f"{folder}/{p}" for p in sorted(parts)))
    out.finish(history.last_run, tables)


def rates_with_product_id(rates_hist: DataFrame, products_hist: DataFrame) -> DataFrame:
    """Rate history with the product id of its product key (from any version)."""
    ids = products_hist.select(F.col("products_sk").alias("product_sk"), "product_id")
    return rates_hist.join(ids, "product_sk", "left")


def snapshot_diff(source_products: DataFrame, products_hist: DataFrame,
                  categories_hist: DataFrame) -> DataFrame:
    """Status of every product id between the open versions and a new snapshot.

    unresolved (in the snapshot, category without an open version), new,
    deleted (open but gone), changed (a tracked column differs, NULL-safe)
    or unchanged.
    """
    snap = resolve_products(source_products, categories_hist)
    tracked = PRODUCTS.tracked
    s = snap.select(F.col("product_id").alias("_k"), F.col("resolved").alias("_resolved"),
                    *[F.col(c).alias(f"_n_{c}") for c in tracked])
    o = current(products_hist).select("product_id", *tracked)
    j = o.join(s, o["product_id"] == s["_k"], "full_outer")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    status = (F.when(F.col("_k").isNotNull() & ~F.col("_resolved"), "unresolved")
              .when(F.col("product_id").isNull(), "new")
              .when(F.col("_k").isNull(), "deleted")
              .when(~same, "changed")
              .otherwise("unchanged"))
    return j.select(F.coalesce("_k", "product_id").alias("product_id"), status.alias("status"))
