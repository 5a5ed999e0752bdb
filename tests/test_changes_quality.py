"""Bulk change operators, the snapshot diff, the reload and the quality queries."""

from __future__ import annotations


import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import PRODUCT_FIELDS, _v
from compare import assert_same, rows_of
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.build import T2, build_for
from pricetide.operators.scd2 import is_open
from pricetide.plans import quality, warehouse
from pricetide.plans.star import read_star


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    b = build_for(spark, sf001)
    s1 = {t: b.s1().read(t, sch).toPandas() for t, sch in S.SOURCE_TABLES.items()}
    log = spark.read.parquet(f"{sf001}/catalog_edits.parquet").toPandas()
    log = log[log["edited_at"] < T2].drop_duplicates("edit_id").sort_values(["edited_at", "edit_id"])
    return b, s1, [{k: _v(v) for k, v in r.items()} for r in log.to_dict("records")]


def _got(df):
    return rows_of([tuple(r) for r in df.collect()])


def test_insert_if_absent(spark, sf001, ctx):
    _b, s1, log = ctx
    stored = set(s1["products"]["product_id"])
    cats = dict(zip(s1["categories"]["category_name"], s1["categories"]["category_id"]))
    want, seen = [], set()
    for e in log:
        if (e["entity"], e["action"]) == ("product", "insert") and e["product_id"] not in stored \
                and e["product_id"] not in seen and e["product_id"] is not None:
            seen.add(e["product_id"])
            want.append((e["product_id"], e["product_name"], cats.get(e["category_name"]),
                         *[e[f] for f in PRODUCT_FIELDS[1:]]))
    got = Q.insert_if_absent(spark, sf001).select(
        "product_id", "product_name", "category_id", *PRODUCT_FIELDS[1:])
    assert_same(_got(got), rows_of(want), "insert_if_absent")


def test_append_locations(spark, sf001, ctx):
    _b, s1, log = ctx
    stored = set(s1["products"]["product_id"])
    nxt = int(s1["locations"]["location_id"].max())
    want = []
    for e in log:
        if (e["entity"], e["action"]) == ("location", "insert") and e["product_id"] in stored:
            nxt += 1
            want.append((nxt, e["product_id"], e["country"], e["city"]))
    assert_same(_got(Q.append_locations_if_parent(spark, sf001)), rows_of(want), "append_locations")


def test_update_by_key(spark, sf001, ctx):
    _b, s1, log = ctx
    cur = dict(zip(s1["products"]["product_id"], s1["products"]["currency"]))
    changed = set()
    for e in log:
        if (e["entity"], e["action"]) == ("product", "update") and e["currency"] is not None \
                and e["product_id"] in cur:
            cur[e["product_id"]] = e["currency"]
            changed.add(e["product_id"])
    want = [(k, _v(v), k in changed) for k, v in cur.items()]
    assert_same(_got(Q.update_by_key(spark, sf001)), rows_of(want), "update_by_key")


def test_delete_cascade(spark, sf001, ctx):
    _b, s1, log = ctx
    doomed = {e["product_id"] for e in log if (e["entity"], e["action"]) == ("product", "delete")}
    want = []
    for t in ("products", "reviews", "locations", "users", "categories"):
        df = s1[t]
        gone = df["product_id"].isin(doomed).sum() if t in ("products", "reviews", "locations") else 0
        want.append((t, int(gone), len(df) - int(gone)))
    assert_same(_got(Q.delete_products_cascade(spark, sf001)), rows_of(want), "delete_cascade")


def test_snapshot_diff(spark, sf001, ctx):
    b, _s1, _log = ctx
    s2 = b.s2().read("products", S.PRODUCTS).toPandas()
    tracked = warehouse.PRODUCTS.tracked
    # The open end lies outside pandas' timestamp range: leave the audit columns behind.
    h1 = b.h1().read("products", S.WH_PRODUCTS).filter(is_open()) \
        .select("product_id", *tracked).toPandas()
    cats = b.h2().read("categories", S.WH_CATEGORIES).filter(is_open()) \
        .select("category_id", "categories_sk").toPandas()
    cat_sk = dict(zip(cats["category_id"], cats["categories_sk"]))
    old = {r["product_id"]: r for r in h1.to_dict("records")}
    want = []
    for r in s2.to_dict("records"):
        r = {k: _v(v) for k, v in r.items()}
        sk = cat_sk.get(r["category_id"]) if r["category_id"] is not None else None
        o = old.get(r["product_id"])
        if sk is None:
            st = "unresolved"
        elif o is None:
            st = "new"
        else:
            new = dict(r, category_sk=sk)
            st = "changed" if any(_v(o[c]) != _v(new[c]) for c in tracked) else "unchanged"
        want.append((r["product_id"], st))
    ids = set(s2["product_id"])
    want += [(k, "deleted") for k in old if k not in ids]
    assert_same(_got(Q.catalog_snapshot_diff(spark, sf001)), rows_of(want), "snapshot_diff")


def test_reload_continues_keys(spark, sf001):
    out = {r.table_name: r for r in Q.warehouse_full_reload(spark, sf001).collect()}
    h2 = {r.table_name: r for r in Q.warehouse_incremental_load(spark, sf001).collect()}
    assert {r.run_id for r in out.values()} == {max(r.run_id for r in h2.values()) + 1}
    for t, r in out.items():
        assert r.min_key is None or r.min_key > r.prior_max_key
    assert Q.next_run_id(spark, sf001).first().run_id == 3


def test_clean_history_has_no_problems(spark, sf001):
    assert Q.history_integrity(spark, sf001).count() == 0
    assert Q.star_constraint_violations(spark, sf001).count() == 0


def test_planted_history_problems(spark, sf001):
    b = build_for(spark, sf001)
    hist = warehouse.read_history(b.h2())
    cats = hist["categories"]
    first = cats.orderBy("categories_sk").limit(1)
    # A second open copy of one category, overlapping its open version, with a bad update id.
    dup = first.withColumn("categories_sk", F.col("categories_sk") + 100000) \
        .withColumn("update_id", F.lit(9))
    broken = dict(hist, categories=cats.unionByName(dup))
    probs = {(r.table_name, r.problem) for r in quality.history_integrity(broken).collect()}
    assert {("categories", "many_open"), ("categories", "overlap"),
            ("categories", "bad_update_id")} <= probs


def test_planted_intervals_and_references(spark, sf001):
    hist = warehouse.read_history(build_for(spark, sf001).h2())
    first = hist["products"].orderBy("products_sk").limit(1)
    lost = first.withColumns({"product_id": F.lit("planted"), "products_sk": F.lit(-1).cast("long"),
                              "category_sk": F.lit(-2).cast("long"), "end_date": F.col("start_date"),
                              "update_id": F.lit(2)})
    found = quality.history_integrity(dict(hist, products=hist["products"].unionByName(lost)))
    assert {tuple(r) for r in found.collect()} == {("products", "planted", "bad_interval"),
                                                   ("products", "planted", "dangling")}


def test_planted_star_violations(spark, sf001):
    star = read_star(build_for(spark, sf001).x1())
    country = star["dim_location"].orderBy("location_sk").limit(1)
    fact = star["fact_pricing"].orderBy("pricing_sk").limit(1)
    broken = dict(
        star,
        dim_location=star["dim_location"].unionByName(country),
        dim_category=star["dim_category"].unionByName(
            star["dim_category"].limit(1).withColumns({"category_sk": F.lit(-1).cast("long"),
                                                       "category_id": F.lit(-1).cast("int"),
                                                       "category_name": F.lit(None).cast("string")})),
        fact_pricing=star["fact_pricing"].unionByName(fact.withColumns(
            {"pricing_sk": F.lit(-1).cast("long"), "date_sk": F.lit(-1).cast(fact.schema["date_sk"].dataType)})))
    found = {tuple(r) for r in quality.star_constraint_violations(broken).collect()}
    assert found == {("dim_location", "primary_key", "location_sk", 2), ("dim_location", "unique", "location_id", 2),
                     ("dim_category", "not_null", "category_name", 1), ("fact_pricing", "foreign_key", "date_sk", 1)}


def test_constraint_violations_counts(spark, sf001, ctx):
    _b, s1, _log = ctx
    got = {(r.table_name, r.check_kind, r.column_name): r.violations
           for r in Q.constraint_violations(spark, sf001).collect()}
    edits = spark.read.parquet(f"{sf001}/catalog_edits.parquet").toPandas()
    ins = edits[edits["action"] == "insert"]
    users = pd.concat([s1["users"], ins[ins["entity"] == "user"][["user_id", "user_name"]]])
    dup_users = users["user_id"].value_counts()
    want_pk_users = int(dup_users[dup_users > 1].sum())
    assert got.get(("users", "primary_key", "user_id"), 0) == want_pk_users
    reviews = pd.concat([s1["reviews"], ins[ins["entity"] == "review"][["review_id", "product_id", "user_id"]]])
    products = pd.concat([s1["products"], ins[ins["entity"] == "product"][["product_id"]]])
    fk = reviews["product_id"].notna() & ~reviews["product_id"].isin(set(products["product_id"]))
    assert got.get(("reviews", "foreign_key", "product_id"), 0) == int(fk.sum())
    assert all(v > 0 for v in got.values())


@pytest.mark.parametrize("name", ["insert_if_absent", "append_locations_if_parent", "update_by_key",
                                  "delete_products_cascade", "constraint_violations"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    from compare import duck, spark_rows, sql_rows
    from pricetide.plans.changes_sql import REFERENCE_SQL

    folder = request.getfixturevalue(which)
    df = getattr(Q, name)(spark, folder)
    cols = df.columns
    assert_same(spark_rows(df, cols), sql_rows(duck(folder), REFERENCE_SQL[name], cols), f"{name} {which}")
