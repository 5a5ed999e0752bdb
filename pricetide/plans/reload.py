"""Loading a newer catalog export over edited source tables.

A plain load numbers categories and locations from 1, which would cut the
warehouse history off from its source.  Here rows that were stored before keep
their ids, and new ones get ids that no row ever had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.keys import assign_keys, max_value
from pricetide.operators.scd2 import DIGEST, digest
from pricetide.plans import catalog
from pricetide.sources.lake import Lake
from pricetide.sources.tables import TableStore

#: Of each source table, its key and the column that names a row to people.
LABELS = {"categories": ("category_id", "category_name"), "products": ("product_id", "product_name"),
          "users": ("user_id", "user_name"), "reviews": ("review_id", "review_title"),
          "locations": ("location_id", "city")}


def keep_ids(new: DataFrame, stored: DataFrame, key: str, same: list[str], last_id: int) -> DataFrame:
    """`new` with the ids that equal rows have in `stored`, and its own ids as `loaded_id`.

    Rows are equal if the columns `same` are, nulls included; of several, the first gets the smallest id.  Other rows
    get ids above `last_id`, in the order of their own.
    """
    nth = F.row_number().over(Window.partitionBy(*same).orderBy(key))
    old = stored.select(F.col(key).alias("kept_id"), nth.alias("nth"), *[F.col(c).alias(f"old_{c}") for c in same])
    equal = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in same]
    matched = (new.withColumn("nth", nth).alias("n")
               .join(old.alias("o"), reduce(lambda a, b: a & b, equal, F.col("n.nth") == F.col("o.nth")), "left")
               .select("n.*", "kept_id").drop("nth").withColumnRenamed(key, "loaded_id").checkpoint())
    fresh = assign_keys(matched.filter("kept_id IS NULL"), key, ["loaded_id"], base=last_id).drop("kept_id")
    return matched.filter("kept_id IS NOT NULL").withColumnRenamed("kept_id", key).unionByName(fresh)


def differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key, row_value and status (new, removed, changed or same) of every row of either state.

    Rows are compared by digest, so that long texts need not travel.
    """
    found = []
    for table, (key, label) in LABELS.items():
        def short(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(F.col(key).cast("string").alias("row_key"), F.struct(
                F.col(label).alias("label"), digest(S.SOURCE_TABLES[table].fieldNames())).alias(name))

        status = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
                  .when(F.col(f"old.{DIGEST}") == F.col(f"new.{DIGEST}"), "same").otherwise("changed"))
        value = F.when(F.col("new").isNull(), F.col("old.label")).otherwise(F.col("new.label"))
        found.append(short(before[table], "old").join(short(after[table], "new"), "row_key", "full").select(
            F.lit(table).alias("table_name"), "row_key", value.alias("row_value"), status.alias("status")))
    return reduce(DataFrame.unionByName, found)


def reload_catalog(lake: Lake, raw: DataFrame, last_location_id: int = 0, last_category_id: int = 0) -> DataFrame:
    """Job: replace the lake's source tables by those of a newer export, and publish them with the rejected lines.

    The last ids are the highest ever given, which deleted rows may have had.  Returns `differences` to the tables
    before.
    """
    source = lake.layer("source")
    before = {t: source.read(t, schema) for t, schema in S.SOURCE_TABLES.items()}
    loaded = TableStore(lake.spark, lake.new_folder("source/load"))
    catalog.load_catalog(raw, loaded)
    now = {t: loaded.read(t, schema) for t, schema in S.SOURCE_TABLES.items()}
    categories = keep_ids(now["categories"], before["categories"], "category_id", ["category_name"],
                          max(last_category_id, max_value(before["categories"], "category_id")))
    ids = categories.select(F.col("loaded_id").alias("category_id"), F.col("category_id").alias("kept_id"))
    now["products"] = (now["products"].join(ids, "category_id", "left").drop("category_id")
                       .withColumnRenamed("kept_id", "category_id"))
    now["categories"] = categories
    now["locations"] = keep_ids(now["locations"], before["locations"], "location_id", ["product_id", "country", "city"],
                                max(last_location_id, max_value(before["locations"], "location_id")))
    # Tables without generated ids stay as they were loaded.
    lake.use_tables("source", loaded, ["users", "reviews", "rejects"])
    after = now | {t: source.write(now[t], t, S.SOURCE_TABLES[t]) for t in ("categories", "products", "locations")}
    lake.publish()
    return differences(before, after)
