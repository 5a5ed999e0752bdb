"""Inserts that the source tables cannot hold, and texts longer than their columns (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricetide import schemas as S
from pricetide.plans.edits import apply_catalog_edits
from pricetide.session import new_work_dir
from pricetide.sources.tables import TableStore

COLUMNS = ("edit_id long, edited_at timestamp_ntz, entity string, action string, product_id string, "
           "category_name string, product_name string, discounted_price decimal(10,2), actual_price decimal(10,2), "
           "discount_percentage decimal(5,2), rating decimal(3,2), rating_count int, currency string, "
           "user_id string, user_name string, review_id string, review_title string, review_content string, "
           "country string, city string")


def test_edits_are_cut_and_incomplete_inserts_skipped(spark):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    long_name, price = "n" * 300, Decimal("5.00")
    edits = [
        dict(entity="category", category_name="c" * 300),
        dict(entity="category"),
        dict(entity="product", product_id="p1", product_name=long_name),  # no price
        dict(entity="product", product_id="p1", product_name="first complete", actual_price=price,
             category_name="c" * 260, currency="USD and more"),
        dict(entity="product", product_id="p2", actual_price=price),  # no name
        dict(entity="user", user_id="u1"),  # no name
        dict(entity="review", review_id="r1", product_id="p1", user_id="u1"),  # its user is not stored yet
        dict(entity="user", user_id="u1", user_name=long_name),
        dict(entity="review", review_id="r1", product_id="p1", user_id="u1", review_title=long_name,
             review_content="t" * 400),
        dict(entity="location", product_id="p1", country="x" * 101, city=None),
        dict(entity="location", product_id="p2", country="x", city="y"),  # its product is not stored
    ]
    rows = [tuple({"edit_id": i, "edited_at": dt.datetime(2024, 3, 3), "action": "insert", **e}.get(n) for n in names)
            for i, e in enumerate(edits)]
    out = TableStore(spark, new_work_dir(spark, "test-storable"))
    base = TableStore(spark, new_work_dir(spark, "test-storable-base"))
    apply_catalog_edits(base, spark.createDataFrame(rows, COLUMNS), dt.datetime(2024, 3, 4), out)
    got = {t: [r.asDict() for r in out.read(t, schema).collect()] for t, schema in S.SOURCE_TABLES.items()}
    assert got["categories"] == [{"category_id": 1, "category_name": "c" * 255}]
    assert [(p["product_id"], p["product_name"], p["category_id"], p["currency"]) for p in got["products"]] == [
        ("p1", "first complete", 1, "USD and mo")]
    assert got["users"] == [{"user_id": "u1", "user_name": "n" * 255}]
    assert [(r["review_id"], len(r["review_title"]), len(r["review_content"])) for r in got["reviews"]] == [
        ("r1", 255, 400)]
    assert [(loc["location_id"], loc["product_id"], len(loc["country"])) for loc in got["locations"]] == [
        (1, "p1", 100)]
