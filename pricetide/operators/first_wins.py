"""First row per key in a declared order.

The winner of each key is found with a grouped MIN on a unique order
column (hash aggregation with map-side combining, so a key that holds a
third of all rows is reduced before the shuffle), then the winning rows are
picked out by their marked order values, without shuffling the rows.  No window
is partitioned by the business key, so hot keys never land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.marks import keep_marked, marks


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows of `df` with the smallest `order` value of their key.

    `order` must be unique across `df` (a line number or sequence number).
    """
    return keep_marked(df, order, marks(df.groupBy(*keys).agg(F.min(order).alias(order)), order))


def last_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows of `df` with the largest `order` value of their key."""
    return keep_marked(df, order, marks(df.groupBy(*keys).agg(F.max(order).alias(order)), order))
