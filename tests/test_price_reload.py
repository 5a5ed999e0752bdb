"""Price changes against edits applied one at a time, and reloads that keep ids; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from brute import TEXT_WIDTHS, changes_one_by_one
from compare import assert_same, rows_of
from pricetide import schemas as S
from pricetide.plans import reload
from pricetide.plans.price_changes import PRICE_CHANGES
from pricetide.session import new_work_dir
from pricetide.sources.lake import Lake
from pricetide.streaming import price_stream

EDITS = ("edit_id long, edited_at timestamp_ntz, entity string, action string, actual_price decimal(10,2), "
         "discounted_price decimal(10,2), " + ", ".join(f"{c} string" for c in TEXT_WIDTHS))


def test_price_log_corrects_itself(spark, monkeypatch):
    monkeypatch.setattr(price_stream, "BATCHES_APART", 2)
    rng, columns = random.Random(3), [c.split()[0] for c in EDITS.split(", ")]
    products = {f"P{i}": (Decimal(i), None, "USD") for i in range(4)}
    edits = []
    for i in range(400):
        e = dict.fromkeys(columns)
        e.update(edit_id=i, edited_at=dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randint(0, 150)),
                 entity=rng.choice(["product"] * 9 + ["location"]), product_id=rng.choice([*"ab", *products, None]),
                 action=rng.choice(["update"] * 6 + ["insert", "delete"]), product_name=rng.choice(["n", "n", None]),
                 actual_price=rng.choice([None, Decimal(5), Decimal(6)]), currency=rng.choice([None, None, "usd", "EUR"]),
                 discounted_price=rng.choice([None, None, Decimal(2)]))
        edits.append(e)
    base = spark.createDataFrame([(p, *v) for p, v in products.items()],
                                 "product_id string, actual_price decimal(10,2), discounted_price decimal(10,2), currency string")
    root, seen = new_work_dir(spark, "test-prices"), []
    rng.shuffle(edits)
    for part in (edits[:150], edits[100:250], [], edits[250:]):
        seen += part
        price_stream.add_edits(Lake(spark, root), base, spark.createDataFrame([tuple(e.values()) for e in part], EDITS))
        log = price_stream.price_log(Lake(spark, root))
        assert log.columns == PRICE_CHANGES.fieldNames()
        assert_same(rows_of(log.collect()), rows_of(changes_one_by_one(products, seen)), f"{len(seen)} edits")


def test_reload_keeps_ids(spark):
    def raw(*lines):
        rows = [dict.fromkeys(S.CATALOG_ROWS.fieldNames())
                | dict(line_no=i, product_id=p, product_name=p, category=c, actual_price="5", city=city)
                for i, (p, c, city) in enumerate(lines)]
        return spark.createDataFrame([tuple(r.values()) for r in rows], S.CATALOG_ROWS)

    lake = Lake(spark, new_work_dir(spark, "test-reload"))
    first = reload.reload_catalog(lake, raw(("A", "toys", "Rome"), ("B", "books", None), ("C", "food", "Oslo")))
    assert {r["status"] for r in first.collect()} == {"new"}
    found = reload.reload_catalog(lake, raw(("D", "tools", "Bern"), ("B", "books", None), ("A", "books", "Rome")), 7)
    assert {(r["table_name"], r["row_key"]): (r["row_value"], r["status"]) for r in found.collect()} == {
        ("categories", "1"): ("toys", "removed"), ("categories", "2"): ("books", "same"),
        ("categories", "3"): ("food", "removed"), ("categories", "4"): ("tools", "new"),
        ("products", "A"): ("A", "changed"), ("products", "B"): ("B", "same"), ("products", "C"): ("C", "removed"),
        ("products", "D"): ("D", "new"), ("locations", "1"): ("Rome", "same"), ("locations", "2"): (None, "same"),
        ("locations", "3"): ("Oslo", "removed"), ("locations", "8"): ("Bern", "new")}
    again = Lake(spark, lake.root).layer("source").read("products", S.PRODUCTS)
    assert dict(again.select("product_id", "category_id").collect()) == {"A": 2, "B": 2, "D": 4}


def test_reload_writes_reviews_once(spark):
    line = dict.fromkeys(S.CATALOG_ROWS.fieldNames()) | dict(
        line_no=1, product_id="A", product_name="A", actual_price="5", user_id="U", user_name="U", review_id="R",
        review_content="made up for the test")
    lake = Lake(spark, new_work_dir(spark, "test-reload-once"))
    found = reload.reload_catalog(lake, spark.createDataFrame([tuple(line.values())], S.CATALOG_ROWS))
    assert ("reviews", "R", None, "new") in {tuple(r) for r in found.collect()}
    again = Lake(spark, lake.root)
    assert again.layer("source").read("reviews", S.REVIEWS).first()["review_content"] == line["review_content"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(lake.root)
    folders = {r["path"].rsplit("/", 1)[0] for r in files.select("path").collect()}
    assert len([f for f in folders if f.endswith("/reviews") or "/reviews/" in f]) == 1
    assert again.tables["source/reviews"][0].endswith("/reviews")
