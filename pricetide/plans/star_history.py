"""The star rebuilt from all warehouse versions, closed ones included.

A full star load only knows open versions, so the facts of earlier days are
lost with it.  Here every rate, product and location version counts for the
time it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide import schemas as S
from pricetide.operators.scd2 import Entity
from pricetide.plans.star import key_dimension, key_facts
from pricetide.plans.warehouse import CATEGORIES, LOCATIONS, PRODUCTS
from pricetide.sources.tables import TableStore

FACTS = StructType([*S.FACT_PRICING.fields, S.WH_RATES["fetched_at"]])


def newest_names(versions: DataFrame, entity: Entity, names: list[str]) -> DataFrame:
    """One row per natural key, with the names of its newest version."""
    newest = F.max(F.struct("start_date", entity.sk, *names)).alias("v")
    return versions.groupBy(entity.key).agg(newest).select(entity.key, *[F.col(f"v.{c}").alias(c) for c in names])


def overlapping_facts(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Each rate, product and location version that are valid at a common moment.

    The date is that of the first such moment.  Rates meet their product
    version first; locations, which multiply the rows, come last.
    """
    def valid(prefix: str):
        return F.col("start_date").alias(f"{prefix}_from"), F.col("end_date").alias(f"{prefix}_to")

    rates = warehouse["exchange_rates"].select("exchange_rates_sk", F.col("product_sk").alias("products_sk"),
                                               "fetched_at", "rate_to_base", *valid("r"))
    products = warehouse["products"].select(
        "products_sk", "product_id", F.col("category_sk").alias("categories_sk"), "actual_price",
        "discounted_price", "discount_percentage", "currency", *valid("p"))
    categories = warehouse["categories"].select("categories_sk", "category_id")
    locations = warehouse["locations"].select(F.col("product_sk").alias("products_sk"), "location_id", *valid("l"))
    start, end = F.greatest("r_from", "p_from", "l_from"), F.least("r_to", "p_to", "l_to")
    return (rates.join(products, "products_sk").filter(F.greatest("r_from", "p_from") < F.least("r_to", "p_to"))
            .join(categories, "categories_sk").join(locations, "products_sk").filter(start < end)
            .withColumn("full_date", F.to_date(start)))


def rebuild_star(warehouse: dict[str, DataFrame], out: TableStore) -> DataFrame:
    """Job: write the four dimensions and the fact table to `out`; returns facts with their dimension values."""
    facts = out.write(overlapping_facts(warehouse), "fact_rows")
    rows = {
        "dim_date": facts.select("full_date").distinct(),
        "dim_category": newest_names(warehouse["categories"], CATEGORIES, ["category_name"]),
        "dim_product": newest_names(warehouse["products"], PRODUCTS, ["product_name"]),
        "dim_location": newest_names(warehouse["locations"], LOCATIONS, ["country", "city"]),
    }
    dims = {t: out.write(key_dimension(t, df, 0), t, S.STAR_TABLES[t]) for t, df in rows.items()}
    keyed = (facts.join(dims["dim_date"].select("date_sk", "full_date"), "full_date")
             .join(dims["dim_category"].select("category_sk", "category_id"), "category_id")
             .join(dims["dim_product"].select("product_sk", "product_id"), "product_id")
             .join(dims["dim_location"].select("location_sk", "location_id"), "location_id"))
    stored = out.write(key_facts(keyed, 0), "fact_pricing", FACTS)
    return (stored.join(dims["dim_date"], "date_sk").join(dims["dim_category"], "category_sk")
            .join(dims["dim_product"], "product_sk").join(dims["dim_location"], "location_sk")
            .select("full_date", "product_id", "location_id", "fetched_at", "category_name", "product_name",
                    "country", "city", "actual_price", "discounted_price", "discount_percentage", "currency",
                    "rate_to_base"))
