"""Which catalog edits changed a product's price or currency, and from what to what.

Edits count in order of (edited_at, edit_id).  A product lives from an insert
(or the first load) to its deletion; an update sets the values it names, and is
a price change if one of them differs from the value before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pricetide import schemas as S
from pricetide.plans.edits import storable

PRICES = ("actual_price", "discounted_price", "currency")
_TYPES = (S.MONEY, S.MONEY, StringType())
PRICE_EVENTS = StructType([
    StructField("product_id", StringType()), StructField("edit_id", LongType()),
    StructField("edited_at", TimestampNTZType()), StructField("action", StringType()),
    *[StructField(c, t) for c, t in zip(PRICES, _TYPES)]])
PRICE_CHANGES = StructType([
    StructField("edit_id", LongType()), StructField("product_id", StringType()),
    StructField("edited_at", TimestampNTZType()),
    *[StructField(f"{age}_{c}", t) for c, t in zip(PRICES, _TYPES) for age in ("old", "new")]])


def price_events(edits: DataFrame) -> DataFrame:
    """What the edits of products say about prices; works on streams too."""
    of_products = (F.col("entity") == "product") & F.col("action").isin("insert", "update", "delete")
    return S.conform(storable(edits.filter(of_products & F.col("product_id").isNotNull())), PRICE_EVENTS)


def price_changes(products: DataFrame, events: DataFrame) -> DataFrame:
    """One row per update that changed a value of an existing product; repeated edits count once."""
    loaded = S.conform(products.select("product_id", *PRICES, F.lit("insert").alias("action")), PRICE_EVENTS)
    # Loaded products have no time, and nulls come first.
    order = ("edited_at", "edit_id")
    of_product = Window.partitionBy("product_id").orderBy(*order)
    earlier, until_now = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("action") != "update", F.col("action")), ignorenulls=True).over(of_product.rowsBetween(*earlier))
    history = (loaded.unionByName(events.select(*PRICE_EVENTS.fieldNames()).dropDuplicates(["edit_id"]))
               .withColumn("exists", F.coalesce(last == "insert", F.lit(False)))
               .withColumn("begins", (F.col("action") == "insert") & ~F.col("exists"))
               .withColumn("life", F.sum(F.col("begins").cast("int")).over(of_product.rowsBetween(*until_now)))
               .filter(F.col("begins") | ((F.col("action") == "update") & F.col("exists"))))
    of_life = Window.partitionBy("product_id", "life").orderBy(*order)
    valued = history.withColumns({
        f"{age}_{c}": F.last(c, ignorenulls=True).over(of_life.rowsBetween(*rows))
        for c in PRICES for age, rows in (("old", earlier), ("new", until_now))})
    same = F.lit(True)
    for c in PRICES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return S.conform(valued.filter((F.col("action") == "update") & ~same), PRICE_CHANGES)
