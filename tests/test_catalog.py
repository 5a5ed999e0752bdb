"""Catalog cleaning and normalization against reference SQL and hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows, sql_rows
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.plans import catalog
from pricetide.plans.catalog_sql import REFERENCE_SQL

COLUMNS = {
    "clean_catalog_rows": S.CLEAN_CATALOG.fieldNames(),
    "extract_categories": S.CATEGORIES.fieldNames(),
    "extract_products": S.PRODUCTS.fieldNames(),
    "extract_users": S.USERS.fieldNames(),
    "extract_reviews": S.REVIEWS.fieldNames(),
    "extract_locations": S.LOCATIONS.fieldNames(),
    "catalog_rejects": S.REJECTS.fieldNames(),
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    cols = COLUMNS[name]
    got = spark_rows(getattr(Q, name)(spark, folder), cols)
    want = sql_rows(duck(folder), REFERENCE_SQL[name], cols)
    assert_same(got, want, f"{name} on {which}")


def _raw(spark, rows):
    """Catalog lines made up for the test; every text field may be set per row."""
    base = {c: None for c in S.CATALOG_ROWS.fieldNames()}
    data = []
    for i, r in enumerate(rows):
        d = dict(base, line_no=i, **r)
        data.append(tuple(d[c] for c in S.CATALOG_ROWS.fieldNames()))
    return spark.createDataFrame(data, S.CATALOG_ROWS)


def test_dirty_values(spark):
    rows = [
        dict(product_id="P1", product_name="A", category="Home |Kitchen", actual_price="₹1,099",
             discounted_price="2.675", discount_percentage="64%", rating="4.2", rating_count="24,269"),
        dict(product_id="P2", product_name="B", category="|Kitchen", actual_price=" 1939 ",
             discounted_price="₹", discount_percentage="%", rating="n.a.", rating_count="-5"),
        dict(product_id="P3", product_name="C", category="\tToys ", actual_price="abc",
             rating="10", rating_count="10.0"),
        dict(product_id="P4", product_name="D", category="Toys", actual_price="NA",
             discount_percentage="half"),
        dict(product_id="P5", product_name="x" * 300, category="Toys", actual_price="5",
             discount_percentage="1000%"),
    ]
    clean = catalog.clean_lines(_raw(spark, rows)).orderBy("line_no").collect()
    p1, p2, p3, p4, p5 = clean
    assert (str(p1.actual_price), str(p1.discounted_price), str(p1.discount_percentage)) == \
        ("1099.00", "2.68", "64.00")
    assert (str(p1.rating), p1.rating_count, p1.main_category) == ("4.20", 24269, "Home")
    assert p1.product_reject is None
    assert (str(p2.actual_price), p2.discounted_price, p2.discount_percentage) == ("1939.00", None, None)
    assert (p2.rating, p2.rating_count, p2.main_category) == (None, None, "")
    assert p2.product_reject is None
    assert p3.main_category == "Toys" and p3.rating is None and p3.rating_count is None
    assert p3.product_reject is not None
    assert p4.has_price is False and p4.product_reject is None
    assert len(p5.product_name) == 255 and p5.product_reject is not None


def test_first_priced_line_wins(spark):
    rows = [dict(product_id="P", product_name="first", category="C", actual_price=None),
            dict(product_id="P", product_name="second", category="C", actual_price="10"),
            dict(product_id="P", product_name="third", category="C", actual_price="20")]
    clean = catalog.clean_lines(_raw(spark, rows))
    cats = catalog.extract_categories(clean)
    prods = catalog.extract_products(clean, cats).collect()
    assert [(p.product_name, str(p.actual_price)) for p in prods] == [("second", "10.00")]


def test_review_of_unloaded_product_is_rejected(spark):
    rows = [dict(product_id="P", product_name="n", actual_price="abc", user_id="U", user_name="u",
                 review_id="R")]
    clean = catalog.clean_lines(_raw(spark, rows))
    cats = catalog.extract_categories(clean)
    prods = catalog.extract_products(clean, cats)
    users = catalog.extract_users(clean)
    assert catalog.extract_reviews(clean, prods, users).count() == 0
    rej = {(r.line_no, r.target) for r in catalog.catalog_rejects(clean, prods, users).collect()}
    assert rej == {(0, "products"), (0, "reviews")}


def test_enrich_is_deterministic_and_uniform(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/catalog_rows.parquet")
    a = catalog.enrich(raw, 7).select("line_no", "country", "city")
    b = catalog.enrich(raw.repartition(5), 7).select("line_no", "country", "city")
    assert sorted(a.collect()) == sorted(b.collect())
    shares = [r["count"] for r in a.groupBy("country").count().collect()]
    assert len(shares) == 10 and min(shares) > 0.05 * raw.count()
    pairs = {(c, city) for c, cities in catalog.COUNTRY_CITIES for city in cities}
    assert {(r.country, r.city) for r in a.select("country", "city").distinct().collect()} <= pairs
    assert a.filter(F.col("country").isNull()).count() == 0
