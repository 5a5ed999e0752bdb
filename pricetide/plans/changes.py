"""Bulk table changes driven by a change DataFrame.

Each operator takes the stored table(s) and the ordered edits
(`edits.ordered_edits`) and returns the rows to add, or the updated rows;
none needs a row-level write: adds are appends, updates and deletes are
joins that produce the new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.first_wins import first_per_key
from pricetide.operators.keys import assign_keys, max_value
from pricetide.plans.edits import SEQ, edit_is


def insert_if_absent(products: DataFrame, categories: DataFrame, edits: DataFrame) -> DataFrame:
    """New products from insert edits whose ids are not stored; stored rows win.

    The first insert edit of an id gives the row; its category id is the
    stored category of exactly that name, else NULL.
    """
    ins = edits.filter(edit_is("product", "insert") & F.col("product_id").isNotNull())
    fresh = ins.join(products.select("product_id"), "product_id", "left_anti")
    first = first_per_key(fresh, ["product_id"], SEQ)
    cats = categories.select("category_name", "category_id")
    rows = first.drop("category_id").join(cats, "category_name", "left")
    return rows.select("product_id", "product_name", "category_id", "discounted_price",
                       "actual_price", "discount_percentage", "rating", "rating_count", "currency")


def append_locations_if_parent(locations: DataFrame, products: DataFrame, edits: DataFrame) -> DataFrame:
    """One new location per insert edit whose product exists, even if it repeats one.

    Ids continue from the largest stored id, in edit order.
    """
    ins = (edits.filter(edit_is("location", "insert"))
           .join(products.select("product_id"), "product_id", "left_semi"))
    keyed = assign_keys(ins.select("product_id", "country", "city", SEQ), "location_id", [SEQ],
                        base=max_value(locations, "location_id"))
    return S.conform(keyed, S.LOCATIONS)


def update_by_key(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Every stored product with the currency of its last currency update.

    `changed` is true when an update applied, even one setting the same value.
    """
    upd = (edits.filter(edit_is("product", "update") & F.col("currency").isNotNull())
           .groupBy("product_id").agg(F.max_by("currency", SEQ).alias("_new")))
    j = products.select("product_id", "currency").join(upd, "product_id", "left")
    return j.select("product_id", F.coalesce("_new", "currency").alias("currency"),
                    F.col("_new").isNotNull().alias("changed"))


def delete_products_cascade(tables: dict[str, DataFrame], edits: DataFrame) -> dict[str, DataFrame]:
    """Tables after removing the named products with their reviews and locations.

    Users and categories stay; ids that are not stored remove nothing.
    """
    doomed = edits.filter(edit_is("product", "delete")).select("product_id").distinct()
    out = dict(tables)
    for t in ("products", "reviews", "locations"):
        out[t] = tables[t].join(doomed, "product_id", "left_anti")
    return out


def cascade_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> list[tuple[str, int, int]]:
    rows = []
    for t in ("products", "reviews", "locations", "users", "categories"):
        b, a = before[t].count(), after[t].count()
        rows.append((t, b - a, a))
    return rows


def append_inserts_unchecked(tables: dict[str, DataFrame], edits: DataFrame) -> dict[str, DataFrame]:
    """Source tables with every insert edit appended as it comes, duplicates included.

    New category and location ids are fresh numbers above the stored ones;
    a product's category id comes from an exact name match in the stored
    categories.  Nothing is checked: this is what the constraint checks
    inspect.
    """
    ins = edits.filter(F.col("action") == "insert")
    order = ["edited_at", "edit_id"]
    cats = tables["categories"]
    new_cats = assign_keys(ins.filter(F.col("entity") == "category").select("category_name", *order),
                           "category_id", order, base=max_value(cats, "category_id"))
    prods = (ins.filter(F.col("entity") == "product").drop("category_id")
             .join(cats.select("category_name", "category_id"), "category_name", "left"))
    new_locs = assign_keys(ins.filter(F.col("entity") == "location")
                           .select("product_id", "country", "city", *order),
                           "location_id", order, base=max_value(tables["locations"], "location_id"))
    return {
        "categories": cats.unionByName(S.conform(new_cats, S.CATEGORIES)),
        "products": tables["products"].unionByName(S.conform(prods, S.PRODUCTS)),
        "users": tables["users"].unionByName(
            S.conform(ins.filter(F.col("entity") == "user"), S.USERS)),
        "reviews": tables["reviews"].unionByName(
            S.conform(ins.filter(F.col("entity") == "review"), S.REVIEWS)),
        "locations": tables["locations"].unionByName(S.conform(new_locs, S.LOCATIONS)),
    }
