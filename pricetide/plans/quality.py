"""Data-quality queries: the constraints the tables declare, as violation counts.

Parquet tables do not enforce keys, so what a database would reject is
checked afterwards: NOT NULL, column widths, primary and unique keys
(rows whose value is NULL or occurs more than once) and foreign keys
(non-NULL values with no parent row).  NULLs and widths take one pass per
table, every other check one aggregation or anti join; the result has one
row per check that failed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.scd2 import is_open

VIOLATIONS = "table_name string, check_kind string, column_name string, violations bigint"


def row_checks(df: DataFrame, table: str, required: Iterable[str] = (),
               widths: dict[str, int] | None = None) -> DataFrame:
    """NULLs in `required` columns and texts over their `widths`, all counted in one pass over the table."""
    checks = [("not_null", c, F.col(c).isNull()) for c in required]
    checks += [("length", c, F.char_length(c) > n) for c, n in (widths or {}).items()]
    counts = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("check_kind"),
                                F.lit(column).alias("column_name"), F.count_if(bad).alias("violations"))
                       for kind, column, bad in checks])
    return df.agg(counts.alias("checks")).select(F.inline("checks"))


def repeated(df: DataFrame, table: str, column: str, kind: str, null_counts: bool) -> DataFrame:
    """Rows whose value occurs more than once (and, if asked, rows with NULL)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    bad = (F.col("_n") > 1) & F.col(column).isNotNull()
    if null_counts:
        bad = bad | F.col(column).isNull()
    return groups.agg(F.lit(table).alias("table_name"), F.lit(kind).alias("check_kind"),
                      F.lit(column).alias("column_name"),
                      F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("violations"))


def dangling(child: DataFrame, table: str, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL references with no parent row."""
    refs = child.select(F.col(column).alias("_ref")).filter(F.col("_ref").isNotNull())
    missing = refs.join(parent.select(F.col(parent_col).alias("_ref")).distinct(), "_ref", "left_anti")
    return missing.agg(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_kind"),
                       F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("violations"))


def collect_violations(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)


def source_constraint_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source tables' declared constraints."""
    c, p, u, r, loc = t["categories"], t["products"], t["users"], t["reviews"], t["locations"]
    parts = [
        row_checks(c, "categories", ["category_name"], {"category_name": S.NAME_LEN}),
        row_checks(p, "products", ["product_id", "product_name", "actual_price"],
                   {"product_id": S.ID_LEN, "product_name": S.NAME_LEN, "currency": S.CURRENCY_LEN}),
        row_checks(u, "users", ["user_id", "user_name"], {"user_id": S.ID_LEN, "user_name": S.NAME_LEN}),
        row_checks(r, "reviews", ["review_id"], {"review_id": S.ID_LEN, "product_id": S.ID_LEN,
                                                 "user_id": S.ID_LEN, "review_title": S.NAME_LEN}),
        row_checks(loc, "locations", widths={"product_id": S.ID_LEN, "country": S.PLACE_LEN, "city": S.PLACE_LEN}),
        repeated(c, "categories", "category_id", "primary_key", False),
        repeated(p, "products", "product_id", "primary_key", False),
        repeated(u, "users", "user_id", "primary_key", False),
        repeated(r, "reviews", "review_id", "primary_key", False),
        repeated(loc, "locations", "location_id", "primary_key", False),
        repeated(c, "categories", "category_name", "unique", False),
        dangling(p, "products", "category_id", c, "category_id"),
        dangling(r, "reviews", "product_id", p, "product_id"),
        dangling(r, "reviews", "user_id", u, "user_id"),
        dangling(loc, "locations", "product_id", p, "product_id"),
    ]
    return collect_violations(parts)


def star_constraint_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Key, uniqueness, not-null and reference checks of the star schema."""
    d, c, p, loc, f = (star["dim_date"], star["dim_category"], star["dim_product"],
                       star["dim_location"], star["fact_pricing"])
    parts = [
        repeated(d, "dim_date", "date_sk", "primary_key", True),
        repeated(c, "dim_category", "category_sk", "primary_key", True),
        repeated(p, "dim_product", "product_sk", "primary_key", True),
        repeated(loc, "dim_location", "location_sk", "primary_key", True),
        repeated(f, "fact_pricing", "pricing_sk", "primary_key", True),
        repeated(d, "dim_date", "full_date", "unique", True),
        repeated(c, "dim_category", "category_id", "unique", True),
        repeated(p, "dim_product", "product_id", "unique", True),
        repeated(loc, "dim_location", "location_id", "unique", True),
    ]
    for name, df in (("dim_date", d), ("dim_category", c), ("dim_product", p), ("dim_location", loc)):
        parts.append(row_checks(df, name, [c for c in df.columns if c not in ("country", "city")]))
    parts += [
        dangling(f, "fact_pricing", "date_sk", d, "date_sk"),
        dangling(f, "fact_pricing", "product_sk", p, "product_sk"),
        dangling(f, "fact_pricing", "category_sk", c, "category_sk"),
        dangling(f, "fact_pricing", "location_sk", loc, "location_sk"),
    ]
    return collect_violations(parts)


_HISTORY_KEYS = (("categories", "category_id"), ("users", "user_id"), ("products", "product_id"),
                 ("reviews", "review_id"), ("locations", "location_id"))
_PARENTS = (("products", "category_sk", "categories", "categories_sk"),
            ("reviews", "product_sk", "products", "products_sk"),
            ("reviews", "user_sk", "users", "users_sk"),
            ("locations", "product_sk", "products", "products_sk"))


def history_integrity(hist: dict[str, DataFrame]) -> DataFrame:
    """Broken type-2 invariants: (table_name, natural_key, problem)."""
    problems: list[DataFrame] = []
    for table, key in _HISTORY_KEYS:
        found: list[DataFrame] = []
        h = hist[table].select(F.col(key).cast("string").alias("natural_key"), "start_date",
                               "end_date", "update_id")
        opened = is_open()
        found.append(h.groupBy("natural_key").agg(F.count_if(opened).alias("_n"))
                        .filter(F.col("_n") > 1).select("natural_key", F.lit("many_open").alias("problem")))
        # Versions of one key sorted by start: an overlap shows up between neighbours.
        w = Window.partitionBy("natural_key").orderBy("start_date", "end_date")
        prev_end = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
        found.append(h.select("natural_key", (F.col("start_date") < prev_end).alias("_o"))
                        .filter("_o").select("natural_key", F.lit("overlap").alias("problem")))
        found.append(h.filter(F.col("end_date") <= F.col("start_date"))
                        .select("natural_key", F.lit("bad_interval").alias("problem")))
        bad_upd = (opened & F.col("update_id").isNotNull()) | (~opened & F.col("update_id").isNull())
        found.append(h.filter(bad_upd).select("natural_key", F.lit("bad_update_id").alias("problem")))
        problems += [p.withColumn("table_name", F.lit(table)) for p in found]
    for child, col, parent, parent_sk in _PARENTS:
        key = dict(_HISTORY_KEYS)[child]
        missing = (hist[child].filter(F.col(col).isNotNull())
                   .join(hist[parent].select(F.col(parent_sk).alias(col)).distinct(), col, "left_anti"))
        problems.append(missing.select(F.lit(child).alias("table_name"),
                                       F.col(key).cast("string").alias("natural_key"),
                                       F.lit("dangling").alias("problem")))
    out = reduce(DataFrame.unionByName,
                 [p.select("table_name", "natural_key", "problem") for p in problems])
    return out.distinct()
