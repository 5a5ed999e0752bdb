"""Apply the catalog change log to the source tables, in time order.

Edits are ordered by (edited_at, edit_id); a late edit takes its
edited_at place.  Applying them one at a time is a sequential process,
but every entity's state only depends on its own key's events plus a few
"did X exist at that moment" questions, so the log is applied as set
operations:

* categories and users are never deleted: a key exists from its first
  insert (or from the base snapshot) onwards;
* a product's existence is a series of intervals between effective
  inserts and deletes, found with a window over that product's
  insert/delete events only (updates do not change existence);
* a product row is its incarnation's base row with every later update's
  non-null fields applied, last one winning;
* a location insert applies when its product is alive at that moment and
  lasts as long as that product interval;
* a review insert applies when its product and user exist and the review
  id is absent at that moment; a stored review disappears with its
  product.  Whether a re-inserted review id is stored depends on the chain
  of its own inserts, which is folded per review id inside the JVM.

This module holds the ordering and the existence questions; `timeline`
turns them into source rows valid over ranges of the log, and the job
below writes the rows valid after the last edit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.functions.cleaning import cut
from pricetide.operators.keys import assign_keys, max_value
from pricetide.session import ensure_checkpoint_dir
from pricetide.sources.tables import TableStore

SEQ = "seq"
NEVER = 2**62  # an interval that is still open


def ordered_edits(edits: DataFrame, before: dt.datetime | Column | None) -> DataFrame:
    """Edits before `before`, one per edit id, numbered 1, 2, ... in apply order."""
    df = edits
    if before is not None:
        df = df.filter(F.col("edited_at") < (before if isinstance(before, Column) else F.lit(before)))
    df = df.dropDuplicates(["edit_id"])
    return assign_keys(df, SEQ, ["edited_at", "edit_id"])


def edit_is(entity: str, action: str) -> Column:
    return (F.col("entity") == entity) & (F.col("action") == action)


TEXT_WIDTHS = {
    "category_name": S.NAME_LEN, "product_id": S.ID_LEN, "product_name": S.NAME_LEN, "currency": S.CURRENCY_LEN,
    "user_id": S.ID_LEN, "user_name": S.NAME_LEN, "review_id": S.ID_LEN, "review_title": S.NAME_LEN,
    "country": S.PLACE_LEN, "city": S.PLACE_LEN,
}
# What an inserted row of each entity must have.
REQUIRED = {
    "category": ("category_name",), "product": ("product_id", "product_name", "actual_price"),
    "user": ("user_id", "user_name"), "review": ("review_id",),
}


def storable(edits: DataFrame) -> DataFrame:
    """Edits as the source tables can hold them: texts cut to their column's width, inserts without a
    required value left out."""
    lacking = F.lit(False)
    for entity, columns in REQUIRED.items():
        for c in columns:
            lacking = lacking | (edit_is(entity, "insert") & F.col(c).isNull())
    return edits.filter(~lacking).withColumns({c: cut(c, n) for c, n in TEXT_WIDTHS.items()})


# ---- categories -----------------------------------------------------------------

def category_timeline(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Every category with the sequence number from which it exists (0 = base)."""
    inserted = (edits.filter(edit_is("category", "insert") & F.col("category_name").isNotNull())
                .groupBy("category_name").agg(F.min(SEQ).alias("avail_seq"))
                .join(categories.select("category_name"), "category_name", "left_anti"))
    new = assign_keys(inserted, "category_id", ["avail_seq"], base=max_value(categories, "category_id"))
    return (categories.select("category_id", "category_name", F.lit(0).cast("long").alias("avail_seq"))
            .unionByName(new.select(F.col("category_id").cast("int"), "category_name", "avail_seq")))


def resolve_category_at(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add `category_id`: the id of `category_name` if it existed at the edit's seq."""
    t = timeline.select(F.col("category_name").alias("_cn"), F.col("category_id").alias("_cid"),
                        "avail_seq")
    j = df.join(t, df["category_name"] == t["_cn"], "left")
    return j.withColumn("category_id", F.when(F.col("avail_seq") < F.col(SEQ), F.col("_cid"))) \
            .drop("_cn", "_cid", "avail_seq")


# ---- products -------------------------------------------------------------------

def product_intervals(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Alive intervals [start_seq, end_seq) of every product id; end NEVER if open.

    Base products start at 0.  An insert counts when the product is absent,
    a delete when it is present; the window runs over insert/delete events
    only, which are a small part of the log.
    """
    base = products.select("product_id", F.lit(0).cast("long").alias(SEQ), F.lit("insert").alias("kind"))
    events = edits.filter((F.col("entity") == "product") & F.col("action").isin("insert", "delete")
                          & F.col("product_id").isNotNull()).select("product_id", SEQ,
                                                                    F.col("action").alias("kind"))
    w = Window.partitionBy("product_id").orderBy(SEQ)
    prev = F.lag("kind").over(w)
    flagged = base.unionByName(events).select(
        "product_id", SEQ, "kind",
        (((F.col("kind") == "insert") & (prev.isNull() | (prev == "delete")))
         | ((F.col("kind") == "delete") & (prev == "insert"))).alias("effective"))
    eff = flagged.filter("effective")
    end = F.lead(SEQ).over(Window.partitionBy("product_id").orderBy(SEQ))
    return (eff.select("product_id", "kind", F.col(SEQ).alias("start_seq"),
                       F.coalesce(end, F.lit(NEVER)).alias("end_seq"))
            .filter(F.col("kind") == "insert").drop("kind"))


def alive_at(df: DataFrame, intervals: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Add `alive_until`: end of the product interval containing the row's seq (NULL if dead)."""
    iv = intervals.select(F.col("product_id").alias("_pid"), "start_seq", "end_seq")
    j = df.join(iv, (df[product_col] == iv["_pid"]) & (iv["start_seq"] <= df[SEQ])
                & (df[SEQ] < iv["end_seq"]), "left")
    return j.withColumn("alive_until", F.col("end_seq")).drop("_pid", "start_seq", "end_seq")


# Product columns an insert sets and an update may change.
PRODUCT_FIELDS = ("product_name", "discounted_price", "actual_price", "discount_percentage",
                  "rating", "rating_count", "currency")


# ---- users ----------------------------------------------------------------------

def user_timeline(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Users with the seq from which they exist and their base name."""
    ins = edits.filter(edit_is("user", "insert") & F.col("user_id").isNotNull())
    first = (ins.groupBy("user_id").agg(F.min(SEQ).alias("avail_seq"))
             .join(users.select("user_id"), "user_id", "left_anti"))
    new = ins.join(first, ["user_id"]).filter(F.col(SEQ) == F.col("avail_seq")) \
        .select("user_id", "user_name", "avail_seq")
    return users.select("user_id", "user_name", F.lit(0).cast("long").alias("avail_seq")).unionByName(new)


# ---- job ------------------------------------------------------------------------

def apply_catalog_edits(base: TableStore, edits: DataFrame, before, out: TableStore) -> DataFrame:
    """Job: write the source tables as of `before` into `out`.

    The log before `before` is turned into a timeline of source rows
    (`timeline`) and the rows still valid after its last edit are written.
    Returns (table_name, row_count) for the five tables.
    """
    from pricetide.plans import timeline

    spark = edits.sparkSession
    ensure_checkpoint_dir(spark)
    e = ordered_edits(edits, before)
    state = timeline.snapshot(timeline.timeline_frames(base, e), NEVER - 1)
    written = {t: out.write(state[t], t, S.SOURCE_TABLES[t]) for t in S.SOURCE_TABLES}
    counts = [(t, df.count()) for t, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
