"""Reference SQL (DuckDB dialect) for staging exchange-rate payloads.

States what the rate queries return over the raw `rate_payloads` (and,
for the fan-out, `catalog_rows`) tables; the tests compare the Spark plans
with it.
"""

from __future__ import annotations

from pricetide.plans.catalog_sql import EXTRACT_PRODUCTS

PAYLOAD_STATUS = """
SELECT payload_id, fetched_at, body,
  CASE WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN coalesce(json_type(body, '$.result') = 'VARCHAR'
                     AND json_extract_string(body, '$.result') = 'success', false) = false
         THEN 'not_success'
       WHEN coalesce(json_type(body, '$.base_code') = 'VARCHAR', false) = false
         OR coalesce(json_type(body, '$.conversion_rates') = 'OBJECT', false) = false
         THEN 'incomplete'
  END AS reason
FROM (SELECT DISTINCT ON (payload_id) payload_id, fetched_at, body FROM rate_payloads)
"""

ENTRIES = f"""
SELECT s.payload_id, s.fetched_at, json_extract_string(s.body, '$.base_code') AS base_currency,
       e.key AS target_currency,
       CASE WHEN json_type(e.value) NOT IN ('VARCHAR', 'BOOLEAN', 'NULL', 'OBJECT', 'ARRAY')
            THEN TRY_CAST(CAST(e.value AS VARCHAR) AS DECIMAL(18,8)) END AS rate
FROM ({PAYLOAD_STATUS}) s, json_each(json_extract(s.body, '$.conversion_rates')) e
WHERE s.reason IS NULL
"""

STAGE_RATES = f"""
SELECT payload_id, fetched_at, base_currency, target_currency, rate
FROM ({ENTRIES}) WHERE length(target_currency) = 3 AND rate IS NOT NULL
"""

RATE_PAYLOAD_REJECTS = f"""
SELECT payload_id, CAST(NULL AS VARCHAR) AS target_currency, reason
FROM ({PAYLOAD_STATUS}) WHERE reason IS NOT NULL
UNION ALL
SELECT payload_id, target_currency,
       CASE WHEN length(target_currency) <> 3 THEN 'bad_code' ELSE 'bad_rate' END AS reason
FROM ({ENTRIES}) WHERE length(target_currency) <> 3 OR rate IS NULL
"""

LATEST_RATES = f"""
SELECT target_currency, fetched_at, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY target_currency
                               ORDER BY fetched_at DESC, rate DESC) AS rn
  FROM ({STAGE_RATES}) WHERE base_currency = 'USD')
WHERE rn = 1
"""

RATES_TO_PRODUCTS = f"""
SELECT p.product_id, r.fetched_at, r.rate
FROM ({EXTRACT_PRODUCTS}) p JOIN ({STAGE_RATES}) r
  ON r.base_currency = 'USD' AND r.target_currency = p.currency
"""

# Query name -> SQL stating its result.
REFERENCE_SQL = {
    "stage_rates": STAGE_RATES,
    "rate_payload_rejects": RATE_PAYLOAD_REJECTS,
    "latest_rates": LATEST_RATES,
    "rates_to_products": RATES_TO_PRODUCTS,
}
