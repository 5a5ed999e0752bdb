"""Products whose reviewers overlap most, for recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.functions import cleaning as C
from pricetide.session import ensure_checkpoint_dir


def product_reviewers(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (product_id, reviewer) of loaded products; a line may name several reviewers."""
    lines = raw.select(C.cut(C.null_tokens("product_id"), S.ID_LEN).alias("product_id"),
                       F.explode(F.split(C.null_tokens("user_id"), ",")).alias("reviewer"))
    return (lines.filter(F.col("reviewer") != "").distinct()
            .join(products.select("product_id"), "product_id", "left_semi"))


def _shared(left: DataFrame, right: DataFrame) -> DataFrame:
    """Number of reviewers that each `a` of `left` and `b` of `right` have in common."""
    return left.join(right, "reviewer").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _subsets(reviewers: Column) -> Column:
    """Every non-empty subset of an array of distinct texts, each in the order of the array."""
    found = F.aggregate(reviewers, F.array(F.array().cast("array<string>")),
                        lambda sets, r: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(r)))))
    return F.filter(found, lambda s: F.size(s) > 0)


def compared_pairs(links: DataFrame, sizes: DataFrame, top: int, frequent: int, several: int) -> DataFrame:
    """a, b and shared_reviewers of all pairs that can be among the best of `a`; see `related_products`."""
    hot = links.groupBy("reviewer").count().filter(F.col("count") > frequent).select("reviewer")
    hot_links = links.join(hot, "reviewer", "left_semi").checkpoint()
    rare_links = links.join(hot, "reviewer", "left_anti")
    n_hot = hot_links.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_hot"))
    few = (hot_links.join(n_hot.filter(F.col("n_hot") <= several), "product_id", "left_semi").groupBy("product_id")
           .agg(F.array_sort(F.collect_list("reviewer")).alias("hot")))

    side = [rare_links.select("reviewer", F.col("product_id").alias(c)) for c in ("a", "b")]
    both = F.coalesce(F.size(F.array_intersect("hot_a", "hot_b")), F.lit(0))
    rare = (_shared(*side).filter("a <> b")
            .join(few.select(F.col("product_id").alias("a"), F.col("hot").alias("hot_a")), "a", "left")
            .join(few.select(F.col("product_id").alias("b"), F.col("hot").alias("hot_b")), "b", "left")
            .select("a", "b", "n", F.greatest(both, F.lit(0)).cast("long").alias("n_hot")))

    sets = few.select("product_id", F.explode(_subsets(F.col("hot"))).alias("set"))
    smallest = Window.partitionBy("set").orderBy("size", "product_id")
    leading = (sets.join(sizes, "product_id").withColumn("at", F.row_number().over(smallest))
               .filter(F.col("at") <= top + 1).select("set", F.col("product_id").alias("b")))
    by_set = (sets.withColumnRenamed("product_id", "a").join(leading, "set").filter("a <> b")
              .select("a", "b", F.lit(0).cast("long").alias("n"), F.size("set").cast("long").alias("n_hot")))

    many = hot_links.join(n_hot.filter(F.col("n_hot") > several), "product_id", "left_semi")
    hot_side = [df.select("reviewer", F.col("product_id").alias(c)) for df, c in ((many, "a"), (hot_links, "b"))]
    from_many = _shared(*hot_side).filter("a <> b").select("a", "b", F.lit(0).cast("long").alias("n"),
                                                            F.col("n").alias("n_hot"))
    to_many = from_many.select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "n_hot")
    # A pair found in several ways: the largest frequent part is the whole one, or the pair is not among the best.
    return (rare.unionByName(by_set).unionByName(from_many).unionByName(to_many).groupBy("a", "b")
             .agg((F.max("n") + F.max("n_hot")).alias("shared_reviewers")))


def related_products(links: DataFrame, top: int = 10, frequent: int = 200, several: int = 6) -> DataFrame:
    """The `top` other products with the highest reviewer overlap (Jaccard) of each product.

    Ties go to the smaller product id.  A reviewer of more than `frequent`
    products would pair all of them with each other.  Among the products that
    have a given set of frequent reviewers, those with the fewest reviewers
    score best against any product that shares just this set, so only the
    top + 1 first ones by number of reviewers and id can be its partners.
    Every product looks them up for each set of its frequent reviewers.  A
    product with more than `several` of them has too many sets and is compared
    with all that share one; so are products that share a less frequent
    reviewer.  The result does not depend on `frequent` or `several`.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    sizes = links.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    pairs = compared_pairs(links, sizes, top, frequent, several)
    scored = (pairs.join(sizes.select(F.col("product_id").alias("a"), F.col("size").alias("size_a")), "a")
              .join(sizes.select(F.col("product_id").alias("b"), F.col("size").alias("size_b")), "b")
              .withColumn("score", F.col("shared_reviewers")
                          / (F.col("size_a") + F.col("size_b") - F.col("shared_reviewers"))))
    best = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return (scored.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= top)
            .select(F.col("a").alias("product_id"), "position", F.col("b").alias("related_product_id"),
                    "shared_reviewers", "score"))
