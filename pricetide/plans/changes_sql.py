"""Reference SQL (DuckDB dialect) for the bulk change queries of the standard build.

The change log is taken before the merge time of the standard build
(2024-04-01 01:00), one row per edit id, in (edited_at, edit_id) order;
the stored tables are those the catalog load writes (`catalog_sql`).
"""

from __future__ import annotations

from pricetide.plans.catalog_sql import (
    EXTRACT_CATEGORIES, EXTRACT_LOCATIONS, EXTRACT_PRODUCTS, EXTRACT_REVIEWS, EXTRACT_USERS,
)

EDITS = """
SELECT DISTINCT ON (edit_id) * FROM catalog_edits
WHERE edited_at < TIMESTAMP '2024-04-01 01:00:00'
"""

INSERT_IF_ABSENT = f"""
SELECT i.product_id, i.product_name, c.category_id, i.discounted_price, i.actual_price,
       i.discount_percentage, i.rating, i.rating_count, i.currency
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY edited_at, edit_id) AS rn
      FROM ({EDITS})
      WHERE entity = 'product' AND action = 'insert' AND product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))) i
LEFT JOIN ({EXTRACT_CATEGORIES}) c ON c.category_name = i.category_name
WHERE i.rn = 1
"""

APPEND_LOCATIONS_IF_PARENT = f"""
SELECT (SELECT max(location_id) FROM ({EXTRACT_LOCATIONS}))
         + row_number() OVER (ORDER BY edited_at, edit_id) AS location_id,
       product_id, country, city
FROM ({EDITS})
WHERE entity = 'location' AND action = 'insert'
  AND product_id IN (SELECT product_id FROM ({EXTRACT_PRODUCTS}))
"""

UPDATE_BY_KEY = f"""
SELECT p.product_id, coalesce(u.currency, p.currency) AS currency, u.product_id IS NOT NULL AS changed
FROM ({EXTRACT_PRODUCTS}) p
LEFT JOIN (SELECT product_id, currency FROM (
             SELECT product_id, currency,
                    row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) AS rn
             FROM ({EDITS})
             WHERE entity = 'product' AND action = 'update' AND currency IS NOT NULL)
           WHERE rn = 1) u ON u.product_id = p.product_id
"""

_DOOMED = f"""
SELECT DISTINCT product_id FROM ({EDITS})
WHERE entity = 'product' AND action = 'delete' AND product_id IS NOT NULL
"""

DELETE_PRODUCTS_CASCADE = f"""
WITH doomed AS ({_DOOMED}),
     products AS ({EXTRACT_PRODUCTS})
SELECT 'products' AS table_name,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM doomed)) AS removed_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM doomed)) AS remaining_rows
FROM products
UNION ALL
SELECT 'reviews',
       count(*) FILTER (WHERE coalesce(product_id IN (SELECT product_id FROM doomed), false)),
       count(*) FILTER (WHERE NOT coalesce(product_id IN (SELECT product_id FROM doomed), false))
FROM ({EXTRACT_REVIEWS})
UNION ALL
SELECT 'locations',
       count(*) FILTER (WHERE coalesce(product_id IN (SELECT product_id FROM doomed), false)),
       count(*) FILTER (WHERE NOT coalesce(product_id IN (SELECT product_id FROM doomed), false))
FROM ({EXTRACT_LOCATIONS})
UNION ALL
SELECT 'users', 0, count(*) FROM ({EXTRACT_USERS})
UNION ALL
SELECT 'categories', 0, count(*) FROM ({EXTRACT_CATEGORIES})
"""

# Query name -> SQL stating its result.
REFERENCE_SQL = {
    "insert_if_absent": INSERT_IF_ABSENT,
    "append_locations_if_parent": APPEND_LOCATIONS_IF_PARENT,
    "update_by_key": UPDATE_BY_KEY,
    "delete_products_cascade": DELETE_PRODUCTS_CASCADE,
}


# Source tables with every insert edit appended unchecked (duplicates included).
_UNCHECKED = f"""
cats AS (
  SELECT category_id, category_name FROM ({EXTRACT_CATEGORIES})
  UNION ALL
  SELECT (SELECT max(category_id) FROM ({EXTRACT_CATEGORIES}))
           + row_number() OVER (ORDER BY edited_at, edit_id), category_name
  FROM catalog_edits WHERE entity = 'category' AND action = 'insert'),
s1cats AS ({EXTRACT_CATEGORIES}),
prods AS (
  SELECT product_id, product_name, category_id, actual_price, currency FROM ({EXTRACT_PRODUCTS})
  UNION ALL
  SELECT e.product_id, e.product_name, c.category_id, e.actual_price, e.currency
  FROM catalog_edits e LEFT JOIN s1cats c ON c.category_name = e.category_name
  WHERE e.entity = 'product' AND e.action = 'insert'),
users AS (
  SELECT user_id, user_name FROM ({EXTRACT_USERS})
  UNION ALL
  SELECT user_id, user_name FROM catalog_edits WHERE entity = 'user' AND action = 'insert'),
reviews AS (
  SELECT review_id, product_id, user_id, review_title FROM ({EXTRACT_REVIEWS})
  UNION ALL
  SELECT review_id, product_id, user_id, review_title FROM catalog_edits
  WHERE entity = 'review' AND action = 'insert'),
locs AS (
  SELECT location_id, product_id, country, city FROM ({EXTRACT_LOCATIONS})
  UNION ALL
  SELECT (SELECT max(location_id) FROM ({EXTRACT_LOCATIONS}))
           + row_number() OVER (ORDER BY edited_at, edit_id), product_id, country, city
  FROM catalog_edits WHERE entity = 'location' AND action = 'insert')
"""


def _nn(t: str, c: str) -> str:
    return f"SELECT '{t}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"


def _len(t: str, c: str, n: int) -> str:
    return f"SELECT '{t}', 'length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}"


def _dup(t: str, c: str, kind: str) -> str:
    return (f"SELECT '{t}', '{kind}', '{c}', coalesce(sum(n), 0) FROM "
            f"(SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")


def _fk(t: str, c: str, parent: str, pc: str) -> str:
    return (f"SELECT '{t}', 'foreign_key', '{c}', count(*) FROM {t} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)")


_CHECKS = [
    _nn("cats", "category_name"), _nn("prods", "product_id"), _nn("prods", "product_name"),
    _nn("prods", "actual_price"), _nn("users", "user_id"), _nn("users", "user_name"),
    _nn("reviews", "review_id"),
    _len("cats", "category_name", 255), _len("prods", "product_id", 255),
    _len("prods", "product_name", 255), _len("prods", "currency", 10),
    _len("users", "user_id", 255), _len("users", "user_name", 255),
    _len("reviews", "review_id", 255), _len("reviews", "product_id", 255),
    _len("reviews", "user_id", 255), _len("reviews", "review_title", 255),
    _len("locs", "product_id", 255), _len("locs", "country", 100), _len("locs", "city", 100),
    _dup("cats", "category_id", "primary_key"), _dup("prods", "product_id", "primary_key"),
    _dup("users", "user_id", "primary_key"), _dup("reviews", "review_id", "primary_key"),
    _dup("locs", "location_id", "primary_key"), _dup("cats", "category_name", "unique"),
    _fk("prods", "category_id", "cats", "category_id"), _fk("reviews", "product_id", "prods", "product_id"),
    _fk("reviews", "user_id", "users", "user_id"), _fk("locs", "product_id", "prods", "product_id"),
]
_NAMES = {"cats": "categories", "prods": "products", "users": "users", "reviews": "reviews",
          "locs": "locations"}

CONSTRAINT_VIOLATIONS = (
    f"WITH {_UNCHECKED}, checks(t, check_kind, column_name, violations) AS ("
    + "\nUNION ALL\n".join(_CHECKS)
    + ")\nSELECT CASE t " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _NAMES.items())
    + " END AS table_name, check_kind, column_name, CAST(violations AS BIGINT) AS violations\n"
    + "FROM checks WHERE violations > 0"
)

REFERENCE_SQL["constraint_violations"] = CONSTRAINT_VIOLATIONS
