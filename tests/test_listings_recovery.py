"""Duplicate listings against a comparison of all pairs, and restored source tables; titles are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.build import T1, build_for
from pricetide.operators.groups import connected
from pricetide.plans import listings, recovery, warehouse
from pricetide.session import new_work_dir
from pricetide.sources.tables import TableStore


def grouped(titles: dict[str, str | None]) -> list[tuple]:
    words = {p: {w.lower() for w in re.findall(r"[^\W_]+", t or "")} for p, t in titles.items()}
    group = {p: p for p in titles}
    ids = sorted(titles)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            union = words[a] | words[b]
            if union and 5 * len(words[a] & words[b]) >= 4 * len(union) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    members = list(group.values())
    return [(p, g, members.count(g)) for p, g in group.items() if members.count(g) > 1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_listings(spark, folder, request):
    b = build_for(spark, request.getfixturevalue(folder))
    titles = {r["product_id"]: r["product_name"] for r in b.s1().read("products", S.PRODUCTS).collect()}
    assert_same(rows_of(Q.duplicate_listings(spark, b.sf_dir).collect()), rows_of(grouped(titles)), "listings")


def test_listings_with_odd_titles(spark):
    rng = random.Random(4)
    words = "usb cable fast charging 2m black white für Öl 65w type c the a of with pack".split()
    titles = {f"P{i:03}": " ".join(rng.sample(words, rng.randint(1, 12))) for i in range(250)}
    titles |= {"Q1": None, "Q2": "", "Q3": "--- !!", "Q4": "USB, usb; Cable", "Q5": "cable_usb", "Q6": "one two three four",
               "Q7": "one two three four five", "Q8": "two three four five SIX"}
    products = spark.createDataFrame(list(titles.items()), "product_id string, product_name string")
    assert_same(rows_of(listings.duplicate_listings(products).collect()), rows_of(grouped(titles)), "titles")
    assert listings.duplicate_listings(products.limit(0)).isEmpty()


def test_long_chains_are_one_group(spark):
    order = random.Random(1).sample(range(300), 300)
    pairs = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "a long, b long")
    groups = {r["node"]: r["group_id"] for r in connected(pairs).collect()}
    assert groups == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500}


def test_restored_tables(spark, sf001):
    """Before the incremental load, the warehouse held exactly what the first load had read."""
    b = build_for(spark, sf001)
    restored = TableStore(spark, new_work_dir(spark, "test-restored"))
    rows = recovery.restore_source_tables(warehouse.read_history(b.h2()), Q.RESTORED_AT, restored).collect()
    assert len(rows) == sum(restored.read(t).count() for t in S.SOURCE_TABLES)
    h1 = recovery.source_at(warehouse.read_history(b.h1()), T1)
    for t, schema in S.SOURCE_TABLES.items():
        got = rows_of(restored.read(t, schema).collect())
        assert_same(got, rows_of(h1[t].collect()), t)
        assert set(map(repr, got)) <= set(map(repr, rows_of(b.s1().read(t, schema).collect())))
    assert all((r["parent_key"] is None) == (r["table_name"] in ("categories", "users")) for r in rows)


def test_long_titles_and_other_limits(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    titles = {}
    for i in range(150):
        size = rng.randint(1, 40)
        some = titles[f"P{i - 1:03}"].split() if i % 3 else rng.sample(words, size)
        for _ in range(rng.randint(0, 4) if i % 3 else 0):
            some[rng.randrange(len(some))] = rng.choice(words)
        titles[f"P{i:03}"] = " ".join(some)
    sets = {p: set(t.split()) for p, t in titles.items()}
    rows = spark.createDataFrame([(p, sorted(w)) for p, w in sets.items()], "title string, words array<string>")
    for alike in (45, 80, 95):
        expected = {(a, b) for a in sets for b in sets
                    if a < b and 100 * len(sets[a] & sets[b]) >= alike * len(sets[a] | sets[b])}
        assert {tuple(r) for r in listings.alike_pairs(rows, alike).collect()} == expected and expected


def test_titles_of_common_words_seldom_meet(spark):
    titles = [(f"b{b}", f"i{i}", f"l{line}", f"n{(b + i + line) % 12}") for b in range(12) for i in range(12) for line in range(12)]
    places = (spark.createDataFrame([(list(t),) for t in titles], "words array<string>")
              .select(F.explode(listings.meeting_places(F.col("words"), F.size("words"), 80)).alias("place")))
    assert places.groupBy("place").count().agg(F.max("count")).first()[0] == 1
