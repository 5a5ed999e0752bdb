"""Exchange-rate payloads -> staged rates -> rates per product.

A landed payload is one JSON document of a pull.  It is staged only when it
parses, its `result` is exactly "success", and it has a string `base_code`
and an object `conversion_rates`; each entry then gives one staged row.
Entries whose code is not three characters or whose value is not a JSON
number that fits decimal(18,8) are left out, the rest of the pull stays.
The JSON is read as a VARIANT so that type checks are exact (a quoted
"1.5" is text, not a number) and everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.session import ensure_checkpoint_dir
from pricetide.sources.tables import TableStore

USD = "USD"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload id (a file that landed twice is the same pull)."""
    return payloads.dropDuplicates(["payload_id"])


def _payload_status(payloads: DataFrame, unique: bool = False) -> DataFrame:
    v = F.try_parse_json("body")
    rows = payloads if unique else unique_payloads(payloads)
    parsed = rows.select("payload_id", "fetched_at", v.alias("v"))
    result = F.expr("try_variant_get(v, '$.result', 'string')")
    base_type = F.expr("schema_of_variant(variant_get(v, '$.base_code'))")
    rates_type = F.expr("schema_of_variant(variant_get(v, '$.conversion_rates'))")
    reason = (F.when(F.col("v").isNull(), "invalid_json")
              .when(result.isNull() | (result != "success"), "not_success")
              .when(F.coalesce(base_type != "STRING", F.lit(True))
                    | F.coalesce(~rates_type.startswith("OBJECT"), F.lit(True)), "incomplete"))
    return parsed.select("payload_id", "fetched_at", "v", reason.alias("reason"))


def _entries(status: DataFrame) -> DataFrame:
    """Entries of the payloads that pass the whole-document checks."""
    ok = status.filter(F.col("reason").isNull())
    rates = F.expr("cast(variant_get(v, '$.conversion_rates') as map<string, variant>)")
    base = F.expr("variant_get(v, '$.base_code', 'string')")
    exploded = ok.select("payload_id", "fetched_at", base.alias("base_currency"),
                         F.explode(rates).alias("target_currency", "value"))
    vtype = F.expr("schema_of_variant(value)")
    is_number = vtype.isin(*_NUMBER_TYPES) | vtype.startswith("DECIMAL")
    rate = F.when(is_number, F.expr("to_json(value)").try_cast(S.RATE))
    code_ok = F.char_length("target_currency") == 3
    reason = F.when(~code_ok, "bad_code").when(rate.isNull(), "bad_rate")
    return exploded.select("payload_id", "fetched_at", "base_currency", "target_currency",
                           rate.alias("rate"), reason.alias("reason"))


def stage_rates(payloads: DataFrame) -> DataFrame:
    """One staging row per currency of every successful pull."""
    return staged_rows(unique_payloads(payloads))


def staged_rows(payloads: DataFrame) -> DataFrame:
    """Staging rows of payloads that are already one per id (batch or stream)."""
    entries = _entries(_payload_status(payloads, unique=True))
    return S.conform(entries.filter(F.col("reason").isNull()), S.STAGED_RATES)


def rate_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Whole payloads and single entries that staging leaves out, with why."""
    status = _payload_status(payloads)
    whole = status.filter(F.col("reason").isNotNull()).select(
        "payload_id", F.lit(None).cast("string").alias("target_currency"), "reason")
    entries = _entries(status).filter(F.col("reason").isNotNull()).select(
        "payload_id", "target_currency", "reason")
    return whole.unionByName(entries)


def append_staged(payloads: DataFrame, staging: TableStore, name: str = "exchange_rates_raw") -> int:
    """Job: append newly landed pulls to the staging table; returns rows added.

    Pulls already staged (by payload id) are not staged again, so rerunning
    over the same landing folder adds nothing.
    """
    ensure_checkpoint_dir(payloads.sparkSession)
    stored = staging.read(name, S.STAGED_RATES)
    fresh = unique_payloads(payloads).join(stored.select("payload_id").distinct(),
                                           "payload_id", "left_anti")
    # Materialize before appending to the table the anti join reads.
    new_rows = stage_rates(fresh).checkpoint(eager=True)
    n = new_rows.count()
    if n:
        staging.append(new_rows, name, S.STAGED_RATES)
    elif not staging.exists(name):
        staging.write(new_rows, name, S.STAGED_RATES)
    return n


def usd_rates(staged: DataFrame, before: Column | None = None) -> DataFrame:
    """Staged rows based exactly on USD, optionally fetched before a time."""
    df = staged.filter(F.col("base_currency") == USD)
    if before is not None:
        df = df.filter(F.col("fetched_at") < before)
    return df


def latest_rates(staged: DataFrame) -> DataFrame:
    """Newest USD-based rate per target currency; ties go to the highest rate.

    A grouped MAX over (fetched_at, rate) pairs: partial aggregation before
    the shuffle, one row per currency after it.
    """
    best = (usd_rates(staged).groupBy("target_currency")
            .agg(F.max(F.struct("fetched_at", "rate")).alias("best")))
    return best.select("target_currency", F.col("best.fetched_at").alias("fetched_at"),
                       F.col("best.rate").alias("rate"))


def rates_to_products(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Every USD-based rate fanned out to the products priced in its currency.

    The rates side holds a few rows per currency and pull, so it is small,
    but it still joins through the planner rather than a forced broadcast:
    AQE broadcasts it after checking its size at run time.  A shuffle on
    currency alone would put every product of one currency in one task.
    """
    return products.join(
        rates.select(F.col("target_currency").alias("currency"), "fetched_at", "rate"),
        "currency")
