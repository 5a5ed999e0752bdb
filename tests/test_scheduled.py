"""Refreshing a lake from new arrivals alone."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same, rows_of
from pricetide import schemas as S
from pricetide.build import T1, build_for, copy_store
from pricetide.plans import edits, refresh, scheduled
from pricetide.queries import refresh_from_new_inputs
from pricetide.session import new_work_dir
from pricetide.sources.history import HistoryStore
from pricetide.sources.lake import Lake
from pricetide.sources.tables import TableStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_equal_full_refreshes(spark, folder, request, monkeypatch):
    """Each run against all edits applied at once and a refresh that compares everything."""
    b = build_for(spark, request.getfixturevalue(folder))
    lakes = []
    monkeypatch.setattr("pricetide.queries.Lake", lambda *a: lakes.append(Lake(*a)) or lakes[-1])
    got = {r["run_at"]: r for r in refresh_from_new_inputs(spark, b.sf_dir).collect()}
    root = new_work_dir(spark, "test-scheduled")
    star, history = TableStore(spark, f"{root}/star"), b.h1()
    copy_store(b.x1(), star, S.STAR_TABLES)
    payloads = b.table("rate_payloads")
    for month in (4, 5, 6, 7):
        at = dt.datetime(2024, month, 1, 1)
        source, merged = TableStore(spark, f"{root}/source-{month}"), HistoryStore(spark, f"{root}/warehouse-{month}")
        edits.apply_catalog_edits(b.s1(), b.table("catalog_edits"), at, source)
        known = payloads.filter((payloads["landed_at"] < at) | (payloads["fetched_at"] < T1)).select("payload_id").distinct()
        want = refresh.daily_refresh(history, source, b.staged().join(known, "payload_id", "left_semi"), at, merged, star)
        history, row = merged, got.pop(at)
        assert tuple(row)[3:] == (want.run_id, want.warehouse_changed, want.star_appended["fact_pricing"])
    assert not got
    lake = Lake(spark, lakes[0].root)
    for t, schema in S.SOURCE_TABLES.items():
        assert_same(rows_of(lake.layer("source").read(t, schema).collect()), rows_of(source.read(t, schema).collect()), t)
    for t, schema in S.WAREHOUSE_TABLES.items():
        assert_same(rows_of(lake.history("warehouse").read(t, schema).collect()),
                    rows_of(history.read(t, schema).collect()), t)
    for t, schema in S.STAR_TABLES.items():
        assert_same(rows_of(lake.layer("star").read(t, schema).collect()), rows_of(star.read(t, schema).collect()), t)


def test_a_failed_run_takes_nothing(spark, odd, monkeypatch):
    b, root = build_for(spark, odd), new_work_dir(spark, "test-failed-run")
    lake = Lake(spark, root)
    scheduled.build(lake, b.table("catalog_rows"), b.table("rate_payloads"), T1)
    inputs = b.table("rate_payloads"), b.table("catalog_edits"), dt.datetime(2024, 4, 1, 1)

    def state() -> tuple:
        now = Lake(spark, root)
        return now.number, now.tables

    before = state()
    with monkeypatch.context() as broken:
        broken.setattr(scheduled.refresh, "append_star", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            scheduled.run(Lake(spark, root), *inputs)
    assert state() == before and scheduled.run_log(Lake(spark, root)).isEmpty()
    result = scheduled.run(Lake(spark, root), *inputs)
    assert result.run_id == 2 and result.warehouse_changed and state()[0] == before[0] + 1
    again = scheduled.run(Lake(spark, root), *inputs)
    assert not again.star_appended["fact_pricing"]
    with pytest.raises(Exception, match="already exists"):
        lake.publish()  # it still stands at the first release
