"""Catalog export -> five normalized source tables.

The export has one line per (product, review group); product fields repeat
on every line of a product.  Loading it means: null the missing-value
tokens, parse money, percentages, ratings and counts, cut text to the
column widths, then keep the first usable line of every product, user and
review (file order = ascending `line_no`), number the categories and the
(product, country, city) locations by first appearance, and set aside the
lines that cannot be loaded, with a reason, instead of aborting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.functions import cleaning as C
from pricetide.operators.first_wins import first_per_key
from pricetide.operators.keys import assign_keys
from pricetide.operators.marks import keep_marked, marks
from pricetide.sources.tables import TableStore

# Countries and their cities that enrichment draws from, in this order.
COUNTRY_CITIES = (
    ("USA", ("New York", "Los Angeles", "Chicago")),
    ("India", ("Mumbai", "Delhi", "Bangalore")),
    ("UK", ("London", "Manchester", "Birmingham")),
    ("Germany", ("Berlin", "Munich", "Hamburg")),
    ("France", ("Paris", "Lyon", "Marseille")),
    ("Japan", ("Tokyo", "Osaka", "Kyoto")),
    ("Canada", ("Toronto", "Vancouver", "Montreal")),
    ("Australia", ("Sydney", "Melbourne", "Brisbane")),
    ("Brazil", ("Sao Paulo", "Rio de Janeiro", "Brasilia")),
    ("China", ("Beijing", "Shanghai", "Shenzhen")),
)
ENRICH_CURRENCY = "USD"
DEFAULT_SEED = 20240301


def enrich(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label every line USD and draw a country, then one of its cities.

    The draw is a seeded 64-bit hash of the line's fields and `line_no`, so
    a rerun gives the same pairs whatever the partitioning.  Taking the
    hash modulo 30 picks one of 30 equally likely (country, city) pairs:
    each country a tenth of the time, each of its cities a third of that.
    """
    pairs = [(country, city) for country, cities in COUNTRY_CITIES for city in cities]
    table = F.array(*[F.struct(F.lit(a).alias("country"), F.lit(b).alias("city")) for a, b in pairs])
    h = F.xxhash64(F.lit(seed), F.col("line_no"), *[F.col(c) for c in S.RAW_CATALOG_COLUMNS])
    pick = F.element_at(table, (F.pmod(h, F.lit(len(pairs))) + 1).cast("int"))
    return raw.select(
        "line_no", *S.RAW_CATALOG_COLUMNS,
        F.lit(ENRICH_CURRENCY).alias("currency"),
        pick["country"].alias("country"), pick["city"].alias("city"),
    )


def _first_reason(*checks: tuple[Column, str]) -> Column:
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in checks])


_NUMBER_TEXT = {  # column -> characters dropped before stripping
    "actual_price": C.MONEY_SYMBOLS, "discounted_price": C.MONEY_SYMBOLS,
    "discount_percentage": "%", "rating": "", "rating_count": ",",
}


def clean_lines(raw: DataFrame) -> DataFrame:
    """Every line cleaned, plus what the extractors and rejects need.

    Extra columns: `has_price` (actual price present after token nulling),
    `product_reject` (why the line cannot give a product, or NULL), and
    `raw_product_id` / `raw_country` / `raw_city` (token-nulled, uncut).

    Three projections in a row, so each token test, strip and parse runs
    once per field and line: token nulling, then the numeric texts and
    their parses, then reject reasons and column widths.
    """
    fields = S.RAW_CATALOG_COLUMNS + S.ENRICH_COLUMNS
    nulled = raw.select(F.col("line_no").cast("long").alias("line_no"),
                        *[C.null_tokens(F.col(c)).alias(c) for c in fields])
    parsed = {
        "actual": C.parse_number_text("_s_actual_price", S.MONEY),
        "discounted": C.parse_number_text("_s_discounted_price", S.MONEY),
        "discount": C.parse_number_text("_s_discount_percentage", S.PERCENT),
        "rating": C.parse_number_text("_s_rating", S.RATING),
        "count": C.parse_count_text("_s_rating_count"),
    }
    texts = nulled.select("*", *[C.number_text(c, drop).alias(f"_s_{c}")
                                 for c, drop in _NUMBER_TEXT.items()])
    values = texts.select(
        *fields, "line_no",
        *[p.value.alias(f"_v_{k}") for k, p in parsed.items()],
        *[p.junk.alias(f"_j_{k}") for k, p in parsed.items()],
        *[p.overflow.alias(f"_o_{k}") for k, p in parsed.items()])
    has_price = F.col("actual_price").isNotNull()
    reject = F.when(has_price, _first_reason(
        (F.col("product_id").isNull(), "product_id is missing"),
        (F.col("product_name").isNull(), "product_name is missing"),
        (F.col("_v_actual").isNull(), "actual_price is not a usable price"),
        (F.col("_j_discounted"), "discounted_price is not a number"),
        (F.col("_o_discounted"), "discounted_price does not fit decimal(10,2)"),
        (F.col("_j_discount"), "discount_percentage is not a number"),
        (F.col("_o_discount"), "discount_percentage does not fit decimal(5,2)"),
        (F.col("_o_rating"), "rating does not fit decimal(3,2)"),
        (F.col("_o_count"), "rating_count does not fit int"),
    ))
    return values.select(
        "line_no",
        C.cut("product_id", S.ID_LEN).alias("product_id"),
        C.cut("product_name", S.NAME_LEN).alias("product_name"),
        C.cut(C.main_category("category"), S.NAME_LEN).alias("main_category"),
        F.col("_v_discounted").alias("discounted_price"),
        F.col("_v_actual").alias("actual_price"),
        F.col("_v_discount").alias("discount_percentage"),
        F.col("_v_rating").alias("rating"),
        F.col("_v_count").alias("rating_count"),
        "about_product", "product_link",
        C.cut("user_id", S.ID_LEN).alias("user_id"),
        C.cut("user_name", S.NAME_LEN).alias("user_name"),
        C.cut("review_id", S.ID_LEN).alias("review_id"),
        C.cut("review_title", S.NAME_LEN).alias("review_title"),
        "review_content",
        C.cut("currency", S.CURRENCY_LEN).alias("currency"),
        C.cut("country", S.PLACE_LEN).alias("country"),
        C.cut("city", S.PLACE_LEN).alias("city"),
        has_price.alias("has_price"),
        reject.alias("product_reject"),
        F.col("product_id").alias("raw_product_id"),
        F.col("country").alias("raw_country"),
        F.col("city").alias("raw_city"),
    )


def clean_catalog_rows(raw: DataFrame) -> DataFrame:
    """Typed, cleaned and length-limited values of every catalog line."""
    return S.conform(clean_lines(raw), S.CLEAN_CATALOG)


def extract_categories(clean: DataFrame) -> DataFrame:
    """Distinct non-null main categories numbered 1, 2, ... by first line."""
    firsts = (clean.filter(F.col("main_category").isNotNull())
              .groupBy("main_category").agg(F.min("line_no").alias("first_line")))
    keyed = assign_keys(firsts, "category_id", ["first_line"])
    return keyed.select(F.col("category_id").cast("int"),
                        F.col("main_category").alias("category_name"))


def priced_lines(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("has_price") & F.col("product_reject").isNull())


def extract_products(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product id from its first priced, loadable line."""
    first = first_per_key(priced_lines(clean), ["product_id"], "line_no")
    cats = categories.select(F.col("category_name").alias("main_category"), "category_id")
    joined = first.join(cats, "main_category", "left")
    return S.conform(
        joined.withColumn("category_id", F.when(F.col("main_category") != "", F.col("category_id"))),
        S.PRODUCTS)


def extract_users(clean: DataFrame) -> DataFrame:
    """One row per user id with the name of its first line."""
    named = clean.filter(F.col("user_id").isNotNull() & F.col("user_name").isNotNull())
    return S.conform(first_per_key(named, ["user_id"], "line_no"), S.USERS)


def _review_candidates(clean: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Number and ids of every review id's first line, flagged with whether its parents loaded."""
    ids = clean.filter(F.col("review_id").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("user_id").isNotNull()).select("line_no", "review_id", "product_id", "user_id")
    first = first_per_key(ids, ["review_id"], "line_no")
    p = products.select("product_id", F.lit(True).alias("_has_product"))
    u = users.select("user_id", F.lit(True).alias("_has_user"))
    return first.join(p, "product_id", "left").join(u, "user_id", "left")


def extract_reviews(clean: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One row per review id whose product and user both loaded."""
    cand = _review_candidates(clean, products, users)
    kept = cand.filter(F.col("_has_product").isNotNull() & F.col("_has_user").isNotNull())
    return S.conform(keep_marked(clean, "line_no", marks(kept, "line_no")), S.REVIEWS)


def review_rejects(clean: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    cand = _review_candidates(clean, products, users)
    reason = _first_reason(
        (F.col("_has_product").isNull(), "review's product was not loaded"),
        (F.col("_has_user").isNull(), "review's user was not loaded"),
    )
    return (cand.select("line_no", F.lit("reviews").alias("target"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def product_rejects(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("product_reject").isNotNull()).select(
        "line_no", F.lit("products").alias("target"), F.col("product_reject").alias("reason"))


def catalog_rejects(clean: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Lines set aside instead of loaded, with the table and the reason."""
    return S.conform(product_rejects(clean).unionByName(review_rejects(clean, products, users)),
                     S.REJECTS)


def extract_locations(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (product, country, city) of loaded products, numbered by first line.

    Triples are deduplicated on the uncut values (NULLs equal) and cut to
    the column width afterwards.  Aggregating before the semi join keeps a
    hot product's many lines out of the join.
    """
    triples = (clean.filter(F.col("raw_product_id").isNotNull())
               .groupBy("raw_product_id", "raw_country", "raw_city")
               .agg(F.min("line_no").alias("first_line")))
    loaded = triples.join(products.select(F.col("product_id").alias("raw_product_id")),
                          "raw_product_id", "left_semi")
    keyed = assign_keys(loaded, "location_id", ["first_line"])
    return keyed.select(
        "location_id",
        F.col("raw_product_id").alias("product_id"),
        C.cut("raw_country", S.PLACE_LEN).alias("country"),
        C.cut("raw_city", S.PLACE_LEN).alias("city"),
    )


def load_catalog(raw: DataFrame, out: TableStore, strict: bool = False) -> DataFrame:
    """Job: clean once, write the five source tables and the rejects.

    Each table replaces its previous content and generated ids restart at
    1.  Parents are written before the children that look them up.  With
    `strict`, rejected lines are an error once they are written for review.
    Returns (table_name, row_count) for the six written tables.
    """
    spark = raw.sparkSession
    clean = clean_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        categories = out.write(extract_categories(clean), "categories", S.CATEGORIES)
        products = out.write(extract_products(clean, categories), "products", S.PRODUCTS)
        users = out.write(extract_users(clean), "users", S.USERS)
        reviews = out.write(extract_reviews(clean, products, users), "reviews", S.REVIEWS)
        locations = out.write(extract_locations(clean, products), "locations", S.LOCATIONS)
        rejects = out.write(catalog_rejects(clean, products, users), "rejects", S.REJECTS)
    finally:
        clean.unpersist()
    counts = [(name, df.count()) for name, df in (
        ("categories", categories), ("products", products), ("users", users),
        ("reviews", reviews), ("locations", locations), ("rejects", rejects))]
    if strict and counts[-1][1]:
        raise ValueError(f"{counts[-1][1]} catalog lines were rejected; see {out.path('rejects')}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_catalog_export(spark, export_path: str, out: TableStore, strict: bool = False) -> DataFrame:
    """Job: load the source tables from plain export files, with or without line numbers.

    Returns what was written: table_name, the row's key and its name, title
    or city.
    """
    from pricetide.sources import csv_files

    load_catalog(csv_files.read_catalog_csv(spark, export_path), out, strict)
    written = None
    for table, key, value in (("categories", "category_id", "category_name"), ("products", "product_id", "product_name"),
                              ("users", "user_id", "user_name"), ("reviews", "review_id", "review_title"),
                              ("locations", "location_id", "city")):
        rows = out.read(table, S.SOURCE_TABLES[table]).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.col(value).alias("row_value"))
        written = rows if written is None else written.unionByName(rows)
    return written


def enrich_catalog(spark, export_path: str, out_path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Job: read the export CSV, enrich it and write the enriched CSV.

    Returns the enriched file read back.  The same seed and input give the
    same file.
    """
    from pricetide.sources import csv_files

    raw = S.conform(csv_files.read_csv(spark, export_path),
                    S.CATALOG_ROWS).drop(*S.ENRICH_COLUMNS)
    csv_files.write_catalog_csv(enrich(raw, seed), out_path)
    return csv_files.read_catalog_csv(spark, out_path)
