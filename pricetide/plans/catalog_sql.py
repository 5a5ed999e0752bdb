"""Reference SQL (DuckDB dialect) for cleaning and normalizing the catalog.

These state what the catalog queries return over the raw `catalog_rows`
table, independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

from pricetide.functions.cleaning import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# White space as Python's str.strip() sees it (RE2 has no Unicode \s).
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _cut(e: str, n: int) -> str:
    return f"substring({e}, 1, {n})"


def _num(e: str, t: str) -> str:
    return f"CASE WHEN regexp_matches({e}, '{_NUM}') THEN TRY_CAST({e} AS {t}) END"


_RAW = ("product_id product_name category discounted_price actual_price discount_percentage rating "
        "rating_count about_product product_link user_id user_name review_id review_title "
        "review_content currency country city").split()

# Token-nulled raw fields, plus stripped numeric text.
NULLED = (
    "SELECT line_no, " + ", ".join(f"{_nulled(c)} AS {c}" for c in _RAW) + " FROM catalog_rows"
)

TEXT = f"""
SELECT *,
  {_strip("replace(replace(actual_price, '₹', ''), ',', '')")} AS s_actual,
  {_strip("replace(replace(discounted_price, '₹', ''), ',', '')")} AS s_discounted,
  {_strip("replace(discount_percentage, '%', '')")} AS s_discount,
  {_strip("rating")} AS s_rating,
  {_strip("replace(rating_count, ',', '')")} AS s_count
FROM ({NULLED})
"""

CLEAN = f"""
SELECT line_no,
  {_cut("product_id", 255)} AS product_id,
  {_cut("product_name", 255)} AS product_name,
  {_cut(_strip("split_part(category, '|', 1)"), 255)} AS main_category,
  {_num("s_discounted", "DECIMAL(10,2)")} AS discounted_price,
  {_num("s_actual", "DECIMAL(10,2)")} AS actual_price,
  {_num("s_discount", "DECIMAL(5,2)")} AS discount_percentage,
  {_num("s_rating", "DECIMAL(3,2)")} AS rating,
  CASE WHEN regexp_matches(s_count, '^[0-9]+$') THEN TRY_CAST(s_count AS INTEGER) END AS rating_count,
  about_product, product_link,
  {_cut("user_id", 255)} AS user_id,
  {_cut("user_name", 255)} AS user_name,
  {_cut("review_id", 255)} AS review_id,
  {_cut("review_title", 255)} AS review_title,
  review_content,
  {_cut("currency", 10)} AS currency,
  {_cut("country", 100)} AS country,
  {_cut("city", 100)} AS city,
  actual_price IS NOT NULL AS has_price,
  coalesce(actual_price IS NOT NULL AND (
     product_id IS NULL OR product_name IS NULL
     OR {_num("s_actual", "DECIMAL(10,2)")} IS NULL
     OR coalesce(s_discounted <> '' AND {_num("s_discounted", "DECIMAL(10,2)")} IS NULL, false)
     OR coalesce(s_discount <> '' AND {_num("s_discount", "DECIMAL(5,2)")} IS NULL, false)
     OR coalesce(regexp_matches(s_rating, '{_NUM}') AND TRY_CAST(s_rating AS DECIMAL(3,2)) IS NULL, false)
     OR coalesce(regexp_matches(s_count, '^[0-9]+$') AND TRY_CAST(s_count AS INTEGER) IS NULL, false)),
  false) AS product_reject,
  product_id AS raw_product_id, country AS raw_country, city AS raw_city
FROM ({TEXT})
"""

CLEAN_CATALOG_ROWS = f"""
SELECT line_no, product_id, product_name, main_category, discounted_price, actual_price,
       discount_percentage, rating, rating_count, about_product, product_link, user_id, user_name,
       review_id, review_title, review_content, currency, country, city
FROM ({CLEAN})
"""

EXTRACT_CATEGORIES = f"""
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS category_id,
       main_category AS category_name
FROM (SELECT main_category, min(line_no) AS first_line FROM ({CLEAN})
      WHERE main_category IS NOT NULL GROUP BY main_category)
"""

_PRODUCT_LINES = f"""
SELECT c.*, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn
FROM ({CLEAN}) c WHERE has_price AND NOT product_reject
"""

EXTRACT_PRODUCTS = f"""
SELECT p.product_id, p.product_name,
       CASE WHEN p.main_category <> '' THEN k.category_id END AS category_id,
       p.discounted_price, p.actual_price, p.discount_percentage, p.rating, p.rating_count,
       p.about_product, p.product_link, p.currency
FROM ({_PRODUCT_LINES}) p LEFT JOIN ({EXTRACT_CATEGORIES}) k ON k.category_name = p.main_category
WHERE p.rn = 1
"""

EXTRACT_USERS = f"""
SELECT user_id, user_name FROM (
  SELECT user_id, user_name, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS rn
  FROM ({CLEAN}) WHERE user_id IS NOT NULL AND user_name IS NOT NULL)
WHERE rn = 1
"""

_REVIEW_FIRST = f"""
SELECT * FROM (
  SELECT line_no, review_id, product_id, user_id, review_title, review_content,
         row_number() OVER (PARTITION BY review_id ORDER BY line_no) AS rn
  FROM ({CLEAN})
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL)
WHERE rn = 1
"""

EXTRACT_REVIEWS = f"""
SELECT r.review_id, r.product_id, r.user_id, r.review_title, r.review_content
FROM ({_REVIEW_FIRST}) r
WHERE r.product_id IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))
  AND r.user_id IN (SELECT user_id FROM ({EXTRACT_USERS}))
"""

_PRODUCT_REASON = f"""
CASE
  WHEN product_id IS NULL THEN 'product_id is missing'
  WHEN product_name IS NULL THEN 'product_name is missing'
  WHEN {_num("s_actual", "DECIMAL(10,2)")} IS NULL THEN 'actual_price is not a usable price'
  WHEN s_discounted <> '' AND NOT regexp_matches(s_discounted, '{_NUM}')
    THEN 'discounted_price is not a number'
  WHEN regexp_matches(s_discounted, '{_NUM}') AND TRY_CAST(s_discounted AS DECIMAL(10,2)) IS NULL
    THEN 'discounted_price does not fit decimal(10,2)'
  WHEN s_discount <> '' AND NOT regexp_matches(s_discount, '{_NUM}')
    THEN 'discount_percentage is not a number'
  WHEN regexp_matches(s_discount, '{_NUM}') AND TRY_CAST(s_discount AS DECIMAL(5,2)) IS NULL
    THEN 'discount_percentage does not fit decimal(5,2)'
  WHEN regexp_matches(s_rating, '{_NUM}') AND TRY_CAST(s_rating AS DECIMAL(3,2)) IS NULL
    THEN 'rating does not fit decimal(3,2)'
  ELSE 'rating_count does not fit int'
END"""

CATALOG_REJECTS = f"""
SELECT line_no, 'products' AS target, {_PRODUCT_REASON} AS reason
FROM ({TEXT}) t
WHERE line_no IN (SELECT line_no FROM ({CLEAN}) WHERE product_reject)
UNION ALL
SELECT r.line_no, 'reviews' AS target,
       CASE WHEN r.product_id NOT IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))
            THEN 'review''s product was not loaded' ELSE 'review''s user was not loaded' END AS reason
FROM ({_REVIEW_FIRST}) r
WHERE r.product_id NOT IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))
   OR r.user_id NOT IN (SELECT user_id FROM ({EXTRACT_USERS}))
"""



EXTRACT_LOCATIONS = f"""
SELECT row_number() OVER (ORDER BY first_line) AS location_id, raw_product_id AS product_id,
       {_cut("raw_country", 100)} AS country, {_cut("raw_city", 100)} AS city
FROM (SELECT raw_product_id, raw_country, raw_city, min(line_no) AS first_line
      FROM ({CLEAN}) WHERE raw_product_id IS NOT NULL
      GROUP BY raw_product_id, raw_country, raw_city) t
WHERE raw_product_id IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))
"""


# Query name -> SQL stating its result.
REFERENCE_SQL = {
    "clean_catalog_rows": CLEAN_CATALOG_ROWS,
    "extract_categories": EXTRACT_CATEGORIES,
    "extract_products": EXTRACT_PRODUCTS,
    "extract_users": EXTRACT_USERS,
    "extract_reviews": EXTRACT_REVIEWS,
    "extract_locations": EXTRACT_LOCATIONS,
    "catalog_rejects": CATALOG_REJECTS,
}
