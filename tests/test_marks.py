"""Rows picked out by packed numbers, and loads whose long texts stay out of joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.first_wins import first_per_key
from pricetide.operators.marks import flag_marked, join_few, keep_marked, marks
from pricetide.operators.scd2 import Entity, digest, merge


def test_marks_find_exactly_the_numbers(spark):
    numbers = [-65, -64, -1, 0, 1, 63, 64, 127, 128, 10**12]
    wanted = marks(spark.createDataFrame([(n,) for n in (*numbers[::2], None)], "n long"), "n")
    rows = spark.createDataFrame([(n, f"row {n}") for n in (*numbers, None)], "n long, text string")
    assert sorted(r.n for r in keep_marked(rows, "n", wanted).collect()) == numbers[::2]
    flags = {r.n: r.found for r in flag_marked(rows, "n", wanted, "found").collect()}
    assert flags == {n: n in numbers[::2] for n in (*numbers, None)}


def test_join_few_equals_a_join(spark):
    rows = spark.range(3000).select(F.concat(F.lit("k"), F.col("id")).alias("k"), "id")
    few = rows.filter("id % 100 = 7").select("k", (F.col("id") * 2).alias("twice"))
    assert sorted(map(tuple, join_few(rows, few, "k", 30).collect())) == sorted(map(tuple, rows.join(few, "k").collect()))


def test_first_rows_are_not_shuffled(spark, tmp_path):
    # Larger than what Spark would broadcast by itself.
    spark.range(200_000).select((F.col("id") % 50_000).alias("k"), F.col("id").alias("line"),
                                F.sha2(F.col("id").cast("string"), 512).alias("text")).write.parquet(f"{tmp_path}/rows")
    first = first_per_key(spark.read.parquet(f"{tmp_path}/rows"), ["k"], "line")
    assert "Exchange hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    assert first.agg(F.count("k"), F.max("line")).first()[:] == (50_000, 49_999)


def test_merge_with_values_apart(spark):
    """Nulls, empty texts and texts that run into each other are told apart by the digest."""
    entity = Entity("reviews", "reviews_sk", "review_id", S.WH_REVIEWS)
    old = {"a": ("x", "y"), "b": (None, "y"), "c": ("", "y"), "d": ("xy", ""), "e": ("gone", "y"), "f": ("x", "y")}
    new = {"a": ("x", "y"), "b": ("", "y"), "c": ("", "y"), "d": ("x", "y"), "f": ("x", "y"), "g": ("new", None)}
    moved = {"f": 2}  # its product has a new version
    start = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(
        [(i, k, 1, 1, *texts, start, S.OPEN_END, 1, 1, None) for i, (k, texts) in enumerate(old.items(), 1)], S.WH_REVIEWS)
    source = spark.createDataFrame([(k, *texts) for k, texts in new.items()],
                                   "review_id string, review_title string, review_content string")
    parents = spark.createDataFrame([(k, moved.get(k, 1), 1, True) for k in new],
                                    "review_id string, product_sk long, user_sk long, resolved boolean")
    snapshot = parents.join(source.select("review_id", digest(["review_title", "review_content"])), "review_id")
    rows, closed, inserted = merge(entity, stored, snapshot, start + dt.timedelta(days=1), 2, 6, source)
    got = [r.asDict() for r in rows.collect()]
    assert {r["review_id"] for r in got if r["update_id"] == 2} == {"b", "d", "e", "f"} and closed == 4
    fresh = {r["review_id"]: (r["product_sk"], r["review_title"], r["review_content"]) for r in got if r["insert_id"] == 2}
    assert fresh == {k: (moved.get(k, 1), *new[k]) for k in "bdfg"} and inserted == 4
    assert sorted(r["reviews_sk"] for r in got) == list(range(1, 11))
