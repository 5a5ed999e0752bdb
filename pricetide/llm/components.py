"""Connected components of a graph given as pairs, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in `pairs` (columns a, b).

    Each pass ties a node's larger neighbours, then its smaller ones, to the smallest neighbour; the pairs shrink
    to stars around the smallest nodes. Pairs with a null end are left out.
    """
    stars = stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .filter("a is not null and b is not null and node <> component").distinct(), "components")
    while True:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = (both.join(least, "node").filter("component > node")
                 .select(F.col("component").alias("node"), F.least("node", "least").alias("component")))
        large = large.unionByName(
            least.filter("least < node").select("node", F.col("least").alias("component"))).distinct()
        large = stored(large, "components")
        least = large.groupBy("node").agg(F.min("component").alias("least"), F.count(F.lit(1)).alias("n"))
        small = (large.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
                 .filter("node <> component")
                 .unionByName(least.select("node", F.col("least").alias("component"))).distinct())
        stars = stored(small, "components")
        # Done once every node has one parent and no parent has a parent.
        parents = stars.select(F.col("component").alias("node")).distinct()
        if (stars.count() == stars.select("node").distinct().count()
                and stars.join(parents, "node", "left_semi").isEmpty()):
            return stars.unionByName(parents.select("node", F.col("node").alias("component")))
