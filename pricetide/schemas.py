"""Declared schemas of every table the pipeline reads or writes.

Stored tables have fixed schemas.  Jobs conform their output to these
(`conform`) so that a table written by a full load and one appended to
later always agree on column order and types.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
RATING = DecimalType(3, 2)
RATE = DecimalType(18, 8)

# Open end of a type-2 version; validity is [start_date, end_date).
OPEN_END = _dt.datetime(9999, 12, 31, 0, 0, 0)

# Column widths of the source tables (characters).
ID_LEN = 255
NAME_LEN = 255
PLACE_LEN = 100
CURRENCY_LEN = 10


def _s(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw catalog export: every field is text.
RAW_CATALOG_COLUMNS = (
    "product_id", "product_name", "category", "discounted_price", "actual_price",
    "discount_percentage", "rating", "rating_count", "about_product", "product_link",
    "user_id", "user_name", "review_id", "review_title", "review_content",
)
ENRICH_COLUMNS = ("currency", "country", "city")
CATALOG_ROWS = _s(("line_no", LongType()),
                  *[(c, StringType()) for c in RAW_CATALOG_COLUMNS + ENRICH_COLUMNS])

CLEAN_CATALOG = _s(
    ("line_no", LongType()), ("product_id", StringType()), ("product_name", StringType()),
    ("main_category", StringType()), ("discounted_price", MONEY), ("actual_price", MONEY),
    ("discount_percentage", PERCENT), ("rating", RATING), ("rating_count", IntegerType()),
    ("about_product", StringType()), ("product_link", StringType()), ("user_id", StringType()),
    ("user_name", StringType()), ("review_id", StringType()), ("review_title", StringType()),
    ("review_content", StringType()), ("currency", StringType()), ("country", StringType()),
    ("city", StringType()),
)

# ---- source layer -------------------------------------------------------------
CATEGORIES = _s(("category_id", IntegerType()), ("category_name", StringType()))
PRODUCTS = _s(
    ("product_id", StringType()), ("product_name", StringType()), ("category_id", IntegerType()),
    ("discounted_price", MONEY), ("actual_price", MONEY), ("discount_percentage", PERCENT),
    ("rating", RATING), ("rating_count", IntegerType()), ("about_product", StringType()),
    ("product_link", StringType()), ("currency", StringType()),
)
USERS = _s(("user_id", StringType()), ("user_name", StringType()))
REVIEWS = _s(("review_id", StringType()), ("product_id", StringType()), ("user_id", StringType()),
             ("review_title", StringType()), ("review_content", StringType()))
LOCATIONS = _s(("location_id", LongType()), ("product_id", StringType()),
               ("country", StringType()), ("city", StringType()))
REJECTS = _s(("line_no", LongType()), ("target", StringType()), ("reason", StringType()))

SOURCE_TABLES = {
    "categories": CATEGORIES, "products": PRODUCTS, "users": USERS,
    "reviews": REVIEWS, "locations": LOCATIONS,
}

# ---- staging ------------------------------------------------------------------
STAGED_RATES = _s(("payload_id", LongType()), ("fetched_at", TimestampNTZType()),
                  ("base_currency", StringType()), ("target_currency", StringType()),
                  ("rate", RATE))
RATE_PAYLOADS = _s(("payload_id", LongType()), ("fetched_at", TimestampNTZType()),
                   ("landed_at", TimestampNTZType()), ("file_name", StringType()),
                   ("body", StringType()))

# ---- warehouse ----------------------------------------------------------------
AUDIT = (("start_date", TimestampNTZType()), ("end_date", TimestampNTZType()),
         ("source_id", IntegerType()), ("insert_id", IntegerType()), ("update_id", IntegerType()))

WH_CATEGORIES = _s(("categories_sk", LongType()), ("category_id", IntegerType()),
                   ("category_name", StringType()), *AUDIT)
WH_USERS = _s(("users_sk", LongType()), ("user_id", StringType()), ("user_name", StringType()), *AUDIT)
WH_PRODUCTS = _s(
    ("products_sk", LongType()), ("product_id", StringType()), ("product_name", StringType()),
    ("category_sk", LongType()), ("discounted_price", MONEY), ("actual_price", MONEY),
    ("discount_percentage", PERCENT), ("rating", RATING), ("rating_count", IntegerType()),
    ("about_product", StringType()), ("product_link", StringType()), ("currency", StringType()),
    *AUDIT,
)
WH_REVIEWS = _s(("reviews_sk", LongType()), ("review_id", StringType()), ("product_sk", LongType()),
                ("user_sk", LongType()), ("review_title", StringType()),
                ("review_content", StringType()), *AUDIT)
WH_LOCATIONS = _s(("locations_sk", LongType()), ("location_id", LongType()),
                  ("product_sk", LongType()), ("country", StringType()), ("city", StringType()),
                  *AUDIT)
WH_RATES = _s(("exchange_rates_sk", LongType()), ("product_sk", LongType()),
              ("fetched_at", TimestampNTZType()), ("rate_to_base", RATE), *AUDIT)

WAREHOUSE_TABLES = {
    "categories": WH_CATEGORIES, "users": WH_USERS, "products": WH_PRODUCTS,
    "reviews": WH_REVIEWS, "locations": WH_LOCATIONS, "exchange_rates": WH_RATES,
}

# ---- star ---------------------------------------------------------------------
DIM_DATE = _s(("date_sk", LongType()), ("full_date", DateType()), ("year", IntegerType()),
              ("quarter", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
              ("day_of_week", IntegerType()))
DIM_CATEGORY = _s(("category_sk", LongType()), ("category_id", IntegerType()),
                  ("category_name", StringType()))
DIM_PRODUCT = _s(("product_sk", LongType()), ("product_id", StringType()),
                 ("product_name", StringType()))
DIM_LOCATION = _s(("location_sk", LongType()), ("location_id", LongType()),
                  ("country", StringType()), ("city", StringType()))
FACT_PRICING = _s(
    ("pricing_sk", LongType()), ("date_sk", LongType()), ("product_sk", LongType()),
    ("category_sk", LongType()), ("location_sk", LongType()), ("actual_price", MONEY),
    ("discounted_price", MONEY), ("discount_percentage", PERCENT), ("currency", StringType()),
    ("rate_to_base", RATE),
)

STAR_TABLES = {
    "dim_date": DIM_DATE, "dim_category": DIM_CATEGORY, "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION, "fact_pricing": FACT_PRICING,
}

PRICING_VIEW = _s(
    ("pricing_sk", LongType()), ("full_date", DateType()), ("category_name", StringType()),
    ("product_name", StringType()), ("country", StringType()), ("city", StringType()),
    ("actual_price", MONEY), ("discounted_price", MONEY), ("discount_percentage", PERCENT),
    ("currency", StringType()), ("rate_to_base", RATE),
)

BOOLEAN = BooleanType()


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: StructType, extra: tuple[str, ...] = (),
            strict: bool = False) -> DataFrame:
    """Select exactly the schema's columns, in order, cast to the declared types.

    A column the frame lacks becomes a typed NULL, so a frame built from an
    older or narrower input still lands in the declared layout; with `strict`
    it is an error, as it should be for data from outside.  `extra`
    columns are carried along unchanged after the declared ones.  A frame
    already in the layout is returned as it is; otherwise the projection is
    sent to the JVM as one list of SQL expressions.
    """
    current = df.schema
    if not extra and [(f.name, f.dataType) for f in current.fields] == \
            [(f.name, f.dataType) for f in schema.fields]:
        return df
    have = set(current.fieldNames())
    if strict and (missing := [f.name for f in schema.fields if f.name not in have]):
        raise ValueError(f"missing columns: {', '.join(missing)}; found: {', '.join(current.fieldNames())}")
    exprs = []
    for f in schema.fields:
        src = _quote(f.name) if f.name in have else "NULL"
        exprs.append(f"CAST({src} AS {f.dataType.simpleString()}) AS {_quote(f.name)}")
    exprs += [_quote(c) for c in extra]
    return df.selectExpr(*exprs)


def empty(spark, schema: StructType) -> DataFrame:
    """An empty frame of the schema: how a table that was never written reads."""
    return spark.createDataFrame([], schema)
