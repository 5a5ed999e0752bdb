"""The source tables as a timeline over the change log.

Applying the log up to a cut-off and taking the result is the same as
taking, from a timeline of source rows each valid over a range of edit
sequence numbers [valid_from, valid_to), the rows whose range contains the
cut-off.  The timeline is built once from the base tables and the whole
ordered log; every later snapshot is then a filter, which is how a replay
over many days gets its daily source tables without re-applying the log
for each day.

The rules are those of `edits` (time order, effective inserts and deletes,
last non-null update wins, cascades, re-inserted reviews); the states in
between are kept instead of only the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.keys import assign_keys, max_value
from pricetide.plans.edits import (
    NEVER, SEQ, PRODUCT_FIELDS, edit_is, alive_at, category_timeline, product_intervals,
    resolve_category_at, storable, user_timeline,
)
from pricetide.session import ensure_checkpoint_dir, written
from pricetide.sources.tables import TableStore

FROM, TO = "valid_from", "valid_to"

_CHAIN = """
aggregate(
  array_sort(cands),
  named_struct('until', cast(-1 as bigint), 'kept', array(cast(-1 as bigint))),
  (acc, x) -> if(x.seq >= acc.until,
                 named_struct('until', x.until, 'kept', array_append(acc.kept, x.seq)),
                 acc)
)
"""


def _states(events: DataFrame, keys: list[str], fields: list[str], end: str | None) -> DataFrame:
    """Cumulative state after each event: the last non-null value of each field.

    The window runs over one key's events (a base row and the edits naming
    it), ordered by sequence; each state holds until the next event, or
    until `end` (the close of the product incarnation) for the last one.
    """
    w = Window.partitionBy(*keys).orderBy(SEQ)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {f: F.last(f, ignorenulls=True).over(upto) for f in fields}
    nxt = F.lead(SEQ).over(w)
    cols[TO] = F.coalesce(nxt, F.col(end) if end else F.lit(NEVER))
    cols[FROM] = F.col(SEQ)
    return events.withColumns(cols)


def product_timeline(products: DataFrame, e: DataFrame, intervals: DataFrame,
                     cats: DataFrame) -> DataFrame:
    base = products.select("product_id", *PRODUCT_FIELDS, "about_product", "product_link",
                           F.struct("category_id").alias("_cat"), F.lit(0).cast("long").alias(SEQ))
    ins = resolve_category_at(e.filter(edit_is("product", "insert") & F.col("product_id").isNotNull()),
                              cats)
    ins = ins.select("product_id", *PRODUCT_FIELDS,
                     F.lit(None).cast("string").alias("about_product"),
                     F.lit(None).cast("string").alias("product_link"),
                     F.struct("category_id").alias("_cat"), SEQ)
    starts = base.unionByName(ins).join(
        intervals.select("product_id", F.col("start_seq").alias(SEQ), "start_seq", "end_seq"),
        ["product_id", SEQ])
    upd = resolve_category_at(e.filter(edit_is("product", "update") & F.col("product_id").isNotNull()),
                              cats)
    upd = upd.select("product_id", *PRODUCT_FIELDS,
                     F.lit(None).cast("string").alias("about_product"),
                     F.lit(None).cast("string").alias("product_link"),
                     F.when(F.col("category_name").isNotNull(), F.struct("category_id")).alias("_cat"),
                     SEQ)
    upd = upd.join(intervals, "product_id").filter(
        (F.col(SEQ) > F.col("start_seq")) & (F.col(SEQ) < F.col("end_seq")))
    events = starts.unionByName(upd)
    fields = [*PRODUCT_FIELDS, "about_product", "product_link", "_cat"]
    st = _states(events, ["product_id", "start_seq"], fields, "end_seq")
    return S.conform(st.withColumn("category_id", F.col("_cat.category_id")), S.PRODUCTS, (FROM, TO))


def user_states(users: DataFrame, e: DataFrame, users_tl: DataFrame) -> DataFrame:
    starts = users_tl.select("user_id", "user_name", F.col("avail_seq").alias(SEQ))
    upd = (e.filter(edit_is("user", "update") & F.col("user_id").isNotNull()
                    & F.col("user_name").isNotNull())
           .join(users_tl.select("user_id", "avail_seq"), "user_id")
           .filter(F.col(SEQ) > F.col("avail_seq")).select("user_id", "user_name", SEQ))
    st = _states(starts.unionByName(upd), ["user_id"], ["user_name"], None)
    return S.conform(st, S.USERS, (FROM, TO))


def location_timeline(locations: DataFrame, e: DataFrame, intervals: DataFrame, last_id: int = 0) -> DataFrame:
    base_end = intervals.filter(F.col("start_seq") == 0).select("product_id", F.col("end_seq").alias(TO))
    base = locations.join(base_end, "product_id").withColumn(FROM, F.lit(0).cast("long"))
    ins = alive_at(e.filter(edit_is("location", "insert") & F.col("product_id").isNotNull()),
                   intervals).filter(F.col("alive_until").isNotNull())
    keyed = assign_keys(ins.select("product_id", "country", "city", SEQ, "alive_until"),
                        "location_id", [SEQ], base=max(last_id, max_value(locations, "location_id")))
    new = keyed.select("*", F.col(SEQ).alias(FROM), F.col("alive_until").alias(TO))
    return S.conform(base, S.LOCATIONS, (FROM, TO)).unionByName(S.conform(new, S.LOCATIONS, (FROM, TO)))


def review_timeline(reviews: DataFrame, e: DataFrame, intervals: DataFrame,
                    users_tl: DataFrame) -> DataFrame:
    ins = e.filter(edit_is("review", "insert") & F.col("review_id").isNotNull()
                   & F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    ins = alive_at(ins.select("review_id", "product_id", "user_id", "review_title",
                              "review_content", SEQ), intervals)
    ins = (ins.join(users_tl.select("user_id", "avail_seq"), "user_id")
           .filter(F.col("avail_seq") < F.col(SEQ)).drop("avail_seq"))
    # Most products stay, so only those that end or are missing are looked up for each stored review.
    first = intervals.filter(F.col("start_seq") == 0).select("product_id", F.col("end_seq").alias("alive_until"))
    ending = written(reviews.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
                     .join(first, "product_id", "left").withColumn("_ends", F.lit(True))
                     .filter(F.col("alive_until").isNull() | (F.col("alive_until") < NEVER)), "ending")
    base = (reviews.filter(F.col("product_id").isNotNull()).join(ending, "product_id", "left")
            .withColumns({SEQ: F.lit(0).cast("long"),
                          "alive_until": F.when(F.col("_ends"), F.col("alive_until")).otherwise(F.lit(NEVER))}))
    cands = (S.conform(base, S.REVIEWS, (SEQ, "alive_until"))
             .unionByName(S.conform(ins, S.REVIEWS, (SEQ, "alive_until")))
             .filter(F.col("alive_until").isNotNull()))
    edited = written(ins.select("review_id").distinct(), "edited")
    plain = cands.filter(F.col(SEQ) == 0).join(edited, "review_id", "left_anti")
    chained = cands.join(edited, "review_id", "left_semi")
    kept = (chained.groupBy("review_id")
            .agg(F.collect_list(F.struct(F.col(SEQ).alias("seq"),
                                         F.col("alive_until").alias("until"))).alias("cands"))
            .select("review_id", F.explode(F.expr(_CHAIN + ".kept")).alias(SEQ))
            .filter(F.col(SEQ) >= 0))
    stored = plain.unionByName(chained.join(kept, ["review_id", SEQ]))
    return S.conform(stored.select("*", F.col(SEQ).alias(FROM), F.col("alive_until").alias(TO)),
                     S.REVIEWS, (FROM, TO))


def timeline_frames(base: TableStore, ordered: DataFrame, last_location_id: int = 0) -> dict[str, DataFrame]:
    """The five timeline tables of `base` under the ordered log `ordered`.

    New locations get ids above `last_location_id`, the highest ever given, which a deleted one may have had.
    """
    ensure_checkpoint_dir(ordered.sparkSession)
    ordered = storable(ordered)
    cats0 = base.read("categories", S.CATEGORIES)
    prods = base.read("products", S.PRODUCTS)
    cats = category_timeline(cats0, ordered)
    intervals = product_intervals(prods, ordered).checkpoint(eager=True)
    users_tl = user_timeline(base.read("users", S.USERS), ordered)
    tables = {
        "categories": cats.select("category_id", "category_name", F.col("avail_seq").alias(FROM),
                                  F.lit(NEVER).cast("long").alias(TO)),
        "products": product_timeline(prods, ordered, intervals, cats),
        "users": user_states(base.read("users", S.USERS), ordered, users_tl),
        "reviews": review_timeline(base.read("reviews", S.REVIEWS), ordered, intervals, users_tl),
        "locations": location_timeline(base.read("locations", S.LOCATIONS), ordered, intervals, last_location_id),
    }
    return tables


def source_timeline(base: TableStore, ordered: DataFrame, out: TableStore) -> dict[str, DataFrame]:
    """Write the timeline tables to `out`; returns frames reading them."""
    return {t: out.write(df, t) for t, df in timeline_frames(base, ordered).items()}


def snapshot(timeline: dict[str, DataFrame], cutoff_seq: int) -> dict[str, DataFrame]:
    """Source tables after the edits numbered up to `cutoff_seq`."""
    c = F.lit(cutoff_seq).cast("long")
    return {t: S.conform(df.filter((F.col(FROM) <= c) & (c < F.col(TO))), S.SOURCE_TABLES[t])
            for t, df in timeline.items()}
