"""Source tables as they stood at a past moment, from the warehouse's type-2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.sources.tables import TableStore

#: Per table: the row's key, its parent's key and its name, title or city.
SHOWN = {"categories": ("category_id", None, "category_name"), "products": ("product_id", "category_id", "product_name"),
         "users": ("user_id", None, "user_name"), "reviews": ("review_id", "product_id", "review_title"),
         "locations": ("location_id", "product_id", "city")}


def source_at(history: dict[str, DataFrame], moment: dt.datetime) -> dict[str, DataFrame]:
    """The five source tables of the versions valid at `moment`; children name the parents they pointed at then."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = {t: history[t].filter((F.col("start_date") <= at) & (at < F.col("end_date"))) for t in S.SOURCE_TABLES}

    def parents(table: str, sk: str, child_sk: str, key: str) -> DataFrame:
        return history[table].select(F.col(sk).alias(child_sk), key)

    categories = parents("categories", "categories_sk", "category_sk", "category_id")
    products = parents("products", "products_sk", "product_sk", "product_id")
    users = parents("users", "users_sk", "user_sk", "user_id")
    # A product may have a large part of all reviews, so their texts are not sent to the task of its key.
    named = (valid["reviews"].select("reviews_sk", "product_sk", "user_sk").join(products, "product_sk", "left")
             .join(users, "user_sk", "left").select("reviews_sk", "product_id", "user_id"))
    found = valid | {"products": valid["products"].join(categories, "category_sk", "left"),
                     "reviews": valid["reviews"].join(named, "reviews_sk"),
                     "locations": valid["locations"].join(products, "product_sk", "left")}
    return {t: S.conform(found[t], schema) for t, schema in S.SOURCE_TABLES.items()}


def restore_source_tables(history: dict[str, DataFrame], moment: dt.datetime, out: TableStore) -> DataFrame:
    """Job: write the source tables as of `moment` to `out`; the history stays as it is.

    Returns table_name, row_key, parent_key and row_value of every restored row. Rows that never reached the
    warehouse can't come back.
    """
    restored = None
    for table, rows in source_at(history, moment).items():
        key, parent, value = SHOWN[table]
        rows = out.write(rows, table, S.SOURCE_TABLES[table]).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            (F.col(parent) if parent else F.lit(None)).cast("string").alias("parent_key"), F.col(value).alias("row_value"))
        restored = rows if restored is None else restored.unionByName(rows)
    return restored
