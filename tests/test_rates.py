"""Rate payload staging against reference SQL and hand-made payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same, duck, spark_rows, sql_rows
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.plans import rates
from pricetide.plans.rates_sql import REFERENCE_SQL

COLUMNS = {
    "stage_rates": S.STAGED_RATES.fieldNames(),
    "rate_payload_rejects": ["payload_id", "target_currency", "reason"],
    "latest_rates": ["target_currency", "fetched_at", "rate"],
    "rates_to_products": ["product_id", "fetched_at", "rate"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    cols = COLUMNS[name]
    got = spark_rows(getattr(Q, name)(spark, folder), cols)
    want = sql_rows(duck(folder), REFERENCE_SQL[name], cols)
    assert_same(got, want, f"{name} on {which}")


def _payloads(spark, bodies):
    t = dt.datetime(2024, 3, 1, 0, 0)
    rows = [(i, t + dt.timedelta(hours=i), t + dt.timedelta(hours=i, minutes=1), f"f{i}.json", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, S.RATE_PAYLOADS)


def test_hand_made_payloads(spark):
    # Made-up pull responses: good, failed, empty, cut off, non-USD base, bad entries.
    bodies = [
        '{"result": "success", "base_code": "USD", "conversion_rates": '
        '{"USD": 1, "EUR": 0.9130726825, "usd": 1.0, "EURO": 2, "GBP": "0.8", "JPY": 12345678901.5}}',
        '{"result": "error", "error-type": "quota-reached"}',
        '{}',
        '{"result":"success","base_code":"USD","conversion_rates":{"USD":1,"EUR":0.9',
        '{"result": "success", "base_code": "EUR", "conversion_rates": {"USD": 1.1}}',
        '{"result": "success", "conversion_rates": {"USD": 1}}',
    ]
    p = _payloads(spark, bodies).unionByName(_payloads(spark, bodies[:1]))
    staged = {(r.payload_id, r.target_currency): str(r.rate) for r in rates.stage_rates(p).collect()}
    assert staged == {(0, "USD"): "1.00000000", (0, "EUR"): "0.91307268", (0, "usd"): "1.00000000",
                      (4, "USD"): "1.10000000"}
    rej = {(r.payload_id, r.target_currency, r.reason) for r in rates.rate_payload_rejects(p).collect()}
    assert rej == {(0, "EURO", "bad_code"), (0, "GBP", "bad_rate"), (0, "JPY", "bad_rate"),
                   (1, None, "not_success"), (2, None, "not_success"), (3, None, "invalid_json"),
                   (5, None, "incomplete")}
    latest = {r.target_currency: str(r.rate) for r in rates.latest_rates(rates.stage_rates(p)).collect()}
    assert latest == {"USD": "1.00000000", "EUR": "0.91307268", "usd": "1.00000000"}


def test_append_is_idempotent(spark, tmp_path):
    from pricetide.sources.tables import TableStore
    store = TableStore(spark, str(tmp_path / "staging"))
    p = _payloads(spark, ['{"result": "success", "base_code": "USD", "conversion_rates": {"USD": 1}}'])
    assert rates.append_staged(p, store) == 1
    assert rates.append_staged(p, store) == 0
    assert store.read("exchange_rates_raw").count() == 1
