"""The jobs that run several loads in a row."""

from __future__ import annotations

import pytest

from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.build import T1, T2, build_for, copy_store, staged_before
from pricetide.plans import refresh
from pricetide.session import new_work_dir
from pricetide.sources.history import HistoryStore
from pricetide.sources.tables import FrameStore, TableStore


def test_initial_build_equals_its_steps(spark, odd):
    b = build_for(spark, odd)
    b.x1()
    want = {("source", t): n for t, n in b.result("s1_counts")}
    want |= {("staging", "exchange_rates_raw"): staged_before(b.staged(), T1).count()}
    want |= {("warehouse", t): n for t, n, *_ in b.result("h1_summary")}
    want |= {("star", t): n for t, n in b.result("x1_counts")}
    assert {(r[0], r[1]): r[2] for r in Q.initial_build(spark, odd).collect()} == want


def test_daily_refresh_equals_its_steps(spark, odd):
    b = build_for(spark, odd)
    b.x2()
    want = {("warehouse", t): (n, c + i) for t, n, _, c, i, _ in b.result("h2_summary")}
    want |= {("star", t): (n, a) for t, a, n in b.result("x2_summary")}
    assert {(r[0], r[1]): (r[2], r[3]) for r in Q.daily_refresh(spark, odd).collect()} == want


def test_star_is_untouched_when_the_merge_fails(spark, odd):
    b, root = build_for(spark, odd), new_work_dir(spark, "failing-refresh")
    star_store = TableStore(spark, f"{root}/star")
    copy_store(b.x1(), star_store, S.STAR_TABLES)
    before = {t: star_store.count(t) for t in S.STAR_TABLES}
    with pytest.raises(KeyError):
        refresh.daily_refresh(b.h1(), FrameStore({}), staged_before(b.staged(), T2), T2,
                              HistoryStore(spark, f"{root}/warehouse"), star_store)
    assert {t: star_store.count(t) for t in S.STAR_TABLES} == before
