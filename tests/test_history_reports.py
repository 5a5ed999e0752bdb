"""Coverage audit, related products, price history, staging runs and the rebuilt star against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import brute
from compare import assert_same, rows_of
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.build import  build_for
from pricetide.functions.cleaning import NULL_TOKENS
from pricetide.plans import rate_runs, related, star_history
from pricetide.plans.warehouse import read_history
from pricetide.session import new_work_dir
from pricetide.sources.tables import TableStore


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("several", [6, 1])
@pytest.mark.parametrize("frequent", [1, 3, 10**6])
def test_related_products(spark, folder, frequent, several):
    products = build_for(spark, folder).s1().read("products", S.PRODUCTS)
    raw = spark.read.parquet(f"{folder}/catalog_rows.parquet")
    known = {r.product_id for r in products.collect()}
    people = collections.defaultdict(set)
    for r in raw.select("product_id", "user_id").collect():
        if r.product_id is not None and r.product_id[:S.ID_LEN] in known and r.user_id not in (None, *NULL_TOKENS):
            people[r.product_id[:S.ID_LEN]] |= set(r.user_id.split(",")) - {""}
    want = []
    for a, mine in people.items():
        scores = [(-len(mine & theirs) / len(mine | theirs), b.encode(), len(mine & theirs))
                  for b, theirs in people.items() if b != a and mine & theirs]
        want += [(a, i, b.decode(), n, -s) for i, (s, b, n) in enumerate(sorted(scores)[:10], 1)]
    got = related.related_products(related.product_reviewers(raw, products), frequent=frequent, several=several)
    assert_same(rows_of(got.collect()), rows_of(want), "related products")


def test_products_of_a_frequent_reviewer_are_not_all_paired(spark):
    links = spark.createDataFrame([(f"p{i:03}", r) for i in range(120) for r in ["all", *(f"{i}-{k}" for k in range(i))]],
                                  "product_id string, reviewer string")
    sizes = links.groupBy("product_id").count().withColumnRenamed("count", "size")
    assert related.compared_pairs(links, sizes, top=10, frequent=50, several=6).count() <= 120 * 11


def test_staging_runs(spark, odd):
    payloads = spark.read.parquet(f"{odd}/rate_payloads.parquet")
    payloads = payloads.filter(payloads.landed_at < dt.datetime(2024, 3, 9))
    staging = TableStore(spark, new_work_dir(spark, "test-staging-runs"))
    log = sorted(map(tuple, rate_runs.stage_daily(payloads, staging, dt.time(1)).collect()))
    landed = {r.payload_id: r.landed_at for r in payloads.collect()}
    assert sum(r[1] for r in log) == len(landed)
    before = dt.datetime.min
    for at, taken, *_ in log:
        assert taken == sum(before <= t < at for t in landed.values())
        before = at
    want = Q.rates.stage_rates(payloads).collect()
    assert log[-1][4] == sum(r[3] for r in log) == len(want)
    assert_same(rows_of(rate_runs.staged_table(staging).collect()), rows_of(want), "staged")
    assert rate_runs.stage_landed(payloads, staging, log[-1][0]) == 0


def test_star_history(spark, folder):
    b = build_for(spark, folder)
    h = {t: [r.asDict() for r in df.collect()] for t, df in read_history(b.h2()).items()}

    def newest(rows, key):
        return {r[key]: r for r in sorted(rows, key=lambda r: r["start_date"])}

    names, titles = newest(h["categories"], "category_id"), newest(h["products"], "product_id")
    places = newest(h["locations"], "location_id")
    categories = {c["categories_sk"]: c["category_id"] for c in h["categories"]}
    products = {p["products_sk"]: p for p in h["products"]}
    at = collections.defaultdict(list)
    for loc in h["locations"]:
        at[loc["product_sk"]].append(loc)
    want = []
    for r in h["exchange_rates"]:
        p = products[r["product_sk"]]
        for loc in at[r["product_sk"]]:
            start = max(x["start_date"] for x in (r, p, loc))
            if start < min(x["end_date"] for x in (r, p, loc)):
                place = places[loc["location_id"]]
                want.append((start.date(), p["product_id"], loc["location_id"], r["fetched_at"],
                             names[categories[p["category_sk"]]]["category_name"],
                             titles[p["product_id"]]["product_name"], place["country"], place["city"],
                             p["actual_price"], p["discounted_price"], p["discount_percentage"], p["currency"],
                             r["rate_to_base"]))
    assert_same(rows_of(Q.star_history_rebuild(spark, folder).collect()), rows_of(want), "star history")


def test_star_history_of_a_full_load_equals_the_full_star(spark, odd):
    b = build_for(spark, odd)
    out = TableStore(spark, new_work_dir(spark, "test-star-history"))
    cols = ["full_date", "product_id", "location_id", "fetched_at", "actual_price", "rate_to_base"]
    assert_same(rows_of(star_history.rebuild_star(read_history(b.h1()), out).select(*cols).collect()),
                rows_of(Q.fact_pricing(spark, odd).select(*cols).collect()), "facts")
