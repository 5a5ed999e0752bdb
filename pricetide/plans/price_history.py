"""Mean price per category and day in US dollars.

Prices and exchange rates change on few days, so both are kept as values that
hold from one day until the next change.  Products are summed per category and
currency before days are written out, which makes the work grow with the
number of changes, not with products times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.plans.rates import usd_rates
from pricetide.plans.timeline import FROM, TO


def _each_day(df: DataFrame, keys: list[str], last_day: dt.date) -> DataFrame:
    """Repeats each row from its `day` until the day before its key's next row."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day))
    return df.withColumn("until", until).withColumn("day", F.explode(F.expr("sequence(day, until)"))).drop("until")


def category_sums(products: DataFrame, days: list[dt.date], cutoff: dict[dt.date, int]) -> DataFrame:
    """Per day, category_id and currency: products, priced products and their summed price.

    `products` is the product timeline.  Each row adds its price on the first
    day that sees it and takes it away on the first day that no longer does.
    """
    runs = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(cutoff[d]).cast("long").alias("seen")) for d in days])

    def first_run(seq: str):
        return F.get(F.filter("_runs", lambda r: r["seen"] >= F.col(seq)), F.lit(0))["day"]

    rows = (products.filter(F.col("category_id").isNotNull()).withColumn("_runs", runs)
            .select("category_id", "currency", F.col("actual_price").cast("decimal(38,2)").alias("price"),
                    first_run(FROM).alias("start"), first_run(TO).alias("stop")))
    events = (rows.select("category_id", "currency", "price", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("stop").alias("day"), F.lit(-1).alias("sign")))).alias("e"))
        .filter(F.col("e.day").isNotNull()))
    changes = events.groupBy("category_id", "currency", F.col("e.day").alias("day")).agg(
        F.sum("e.sign").alias("products"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("e.sign")).otherwise(0)).alias("priced"),
        F.sum(F.when(F.col("e.sign") > 0, F.col("price")).otherwise(-F.col("price"))).alias("price"))
    keys = ["category_id", "currency"]
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.withColumns({c: F.sum(c).over(so_far) for c in ("products", "priced", "price")})
    return _each_day(totals, keys, days[-1]).filter(F.col("products") > 0)


def daily_rates(staged: DataFrame, days: list[dt.date]) -> DataFrame:
    """Newest USD rate of each currency among the pulls fetched before 01:00 of each day."""
    seen = F.greatest(F.to_date(F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")) + F.expr("INTERVAL 1 DAY"),
                      F.lit(days[0]))
    newest = (usd_rates(staged).groupBy(F.col("target_currency").alias("currency"), seen.cast("date").alias("day"))
              .agg(F.max(F.struct("fetched_at", "rate")).alias("best")).filter(F.col("day") <= F.lit(days[-1])))
    return _each_day(newest, ["currency"], days[-1]).select("currency", "day", F.col("best.rate").alias("rate"))


def category_price_history(products: DataFrame, categories: DataFrame, staged: DataFrame,
                           days: list[dt.date], cutoff: dict[dt.date, int]) -> DataFrame:
    """full_date, category_name, products, priced_products and avg_usd_price.

    `cutoff` gives the last edit that each day's run sees.  A product counts as
    priced when it has a price and its currency a rate other than zero.
    """
    cells = category_sums(products, days, cutoff).join(daily_rates(staged, days), ["currency", "day"], "left")
    usable = F.col("rate").isNotNull() & (F.col("rate") != 0)
    usd = F.when(usable & (F.col("priced") > 0), F.col("price").cast("double") / F.col("rate").cast("double"))
    return (cells.join(categories.select("category_id", "category_name"), "category_id")
            .groupBy(F.col("day").alias("full_date"), "category_name")
            .agg(F.sum("products").alias("products"),
                 F.sum(F.when(usable, F.col("priced")).otherwise(0)).alias("priced_products"),
                 F.sum(usd).alias("usd"))
            .select("full_date", "category_name", "products", "priced_products",
                    F.when(F.col("priced_products") > 0, F.col("usd") / F.col("priced_products"))
                    .alias("avg_usd_price")))
