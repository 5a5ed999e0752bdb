"""Applying the change log: set-based Spark plan against a one-edit-at-a-time loop."""

from __future__ import annotations

import datetime as dt

import pytest

from brute import apply_edits
from compare import assert_same, rows_of
from pricetide import schemas as S
from pricetide.build import T2, build_for
from pricetide.plans import edits
from pricetide.session import new_work_dir
from pricetide.sources.tables import TableStore


def _records(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("before", [T2, dt.datetime(2024, 5, 31, 1, 0, 0)])
def test_apply_matches_sequential_loop(spark, request, which, before):
    folder = request.getfixturevalue(which)
    b = build_for(spark, folder)
    s1 = b.s1()
    base = {t: _records(s1.read(t, sch)) for t, sch in S.SOURCE_TABLES.items()}
    log = spark.read.parquet(f"{folder}/catalog_edits.parquet")
    want = apply_edits(base, log.toPandas(), before)
    out = TableStore(spark, new_work_dir(spark, "test-edits"))
    edits.apply_catalog_edits(s1, log, before, out)
    for t, sch in S.SOURCE_TABLES.items():
        cols = sch.fieldNames()
        got = rows_of([tuple(r) for r in out.read(t, sch).select(*cols).collect()])
        exp = rows_of([tuple(d.get(c) for c in cols) for d in want[t]])
        assert_same(got, exp, f"{t} on {which} before {before}")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_timeline_snapshots_match_sequential_loop(spark, request, which):
    from pricetide.plans import timeline

    folder = request.getfixturevalue(which)
    b = build_for(spark, folder)
    s1 = b.s1()
    base = {t: _records(s1.read(t, sch)) for t, sch in S.SOURCE_TABLES.items()}
    log = spark.read.parquet(f"{folder}/catalog_edits.parquet")
    ordered = edits.ordered_edits(log, None)
    tl = timeline.source_timeline(s1, ordered, TableStore(spark, new_work_dir(spark, "test-tl")))
    pandas_log = log.toPandas()
    for day in (dt.date(2024, 3, 3), dt.date(2024, 3, 20), dt.date(2024, 4, 15), dt.date(2024, 5, 31)):
        at = dt.datetime.combine(day, dt.time(1, 0))
        cut = ordered.filter(ordered.edited_at < at).count()
        snap = timeline.snapshot(tl, cut)
        want = apply_edits(base, pandas_log, at)
        for t, sch in S.SOURCE_TABLES.items():
            cols = sch.fieldNames()
            got = rows_of([tuple(r) for r in snap[t].select(*cols).collect()])
            exp = rows_of([tuple(d.get(c) for c in cols) for d in want[t]])
            assert_same(got, exp, f"{t} on {which} at {at}")
