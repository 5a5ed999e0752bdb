"""The log of price changes, kept up to date while catalog edits arrive.

Each micro-batch stores its edits and works out the changes of the products
that they name anew, from all edits seen so far, so a late edit also corrects
the changes after it.  The rows of one pass carry its version, and a product's
newest version counts.  Edits and changes of a batch become visible in one
release of the lake; a batch that is repeated after a failure adds a newer
version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricetide.plans.price_changes import PRICE_CHANGES, PRICE_EVENTS, price_changes, price_events
from pricetide.sources.lake import Lake

LAYER = "price_log"
#: Batches after which the tables are written together again, so that readers open few folders.
BATCHES_APART = 50
_VERSION = StructField("version", LongType())
TABLES = {"edits": StructType([*PRICE_EVENTS, _VERSION]), "changes": StructType([*PRICE_CHANGES, _VERSION]),
          "products": StructType([StructField("product_id", StringType()), _VERSION])}


def _newest(lake: Lake) -> dict[str, DataFrame]:
    """Edits, and the products and changes of each product's newest version."""
    rows = {name: lake.layer(LAYER).read(name, schema) for name, schema in TABLES.items()}
    products = rows["products"].groupBy("product_id").agg(F.max("version").alias("version"))
    return {"edits": rows["edits"].dropDuplicates(["edit_id"]), "products": products,
            "changes": rows["changes"].join(products, ["product_id", "version"], "left_semi")}


def price_log(lake: Lake) -> DataFrame:
    """Every price change by the edits seen so far."""
    return _newest(lake)["changes"].select(*PRICE_CHANGES.fieldNames())


def add_edits(lake: Lake, products: DataFrame, edits: DataFrame) -> None:
    """Take in more edits of `products`, the table as it was before all edits, and publish the corrected log."""
    layer, version = lake.layer(LAYER), F.lit(lake.number + 1).cast("long")
    layer.append(price_events(edits).withColumn("version", version), "edits", TABLES["edits"])
    seen = layer.read("edits", TABLES["edits"])
    named = seen.filter(F.col("version") == version).select("product_id").distinct()
    changes = price_changes(products.join(named, "product_id", "left_semi"), seen.join(named, "product_id", "left_semi"))
    layer.append(changes.withColumn("version", version), "changes", TABLES["changes"])
    layer.append(named.withColumn("version", version), "products", TABLES["products"])
    if len(lake.tables[f"{LAYER}/edits"]) > BATCHES_APART:
        for name, rows in _newest(lake).items():
            layer.write(rows, name, TABLES[name])
    lake.publish()


def start_price_log(edits: DataFrame, products: DataFrame, lake_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the log in the lake at `lake_root` up to date with a stream of catalog edits."""
    spark = products.sparkSession

    def publish(batch: DataFrame, _epoch: int) -> None:
        add_edits(Lake(spark, lake_root), products, batch)

    writer = edits.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
