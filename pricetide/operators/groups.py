"""Groups of rows that are tied together by pairs, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import written


def connected(pairs: DataFrame) -> DataFrame:
    """node and group_id, the smallest node that it is tied to, for every node of `pairs` (columns a and b).

    Each round a node takes the smallest group of its neighbours and then that group's own group, so chains shrink
    by more than half. Nothing of the graph reaches the driver but the number of nodes that still move.
    """
    # Size estimates of checkpoints would multiply from round to round; written files have real sizes.
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.distinct(), "groups")
    groups = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("group_id")), "groups")
    while True:
        near = (both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group_id").alias("near"))
                .join(groups.withColumnRenamed("node", "a"), "a")
                .select(F.col("a").alias("node"), F.col("group_id").alias("before"),
                        F.least("near", "group_id").alias("group_id")))
        above = near.select(F.col("node").alias("_top"), F.col("group_id").alias("_above"))
        moved = written(near.join(above, near["group_id"] == above["_top"], "left")
                        .select("node", "before", F.least("group_id", F.coalesce("_above", "group_id")).alias("group_id")),
                        "groups")
        groups = moved.select("node", "group_id")
        if moved.filter("before <> group_id").isEmpty():
            return groups
