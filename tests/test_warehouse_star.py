"""Warehouse and star layers against a row-at-a-time Python version, keys included."""

from __future__ import annotations

import pytest

import brute
from compare import assert_same, rows_of
from pricetide import schemas as S
from pricetide.build import T1, T2, build_for, staged_before


def _records(store, name, schema):
    return [r.asDict() for r in store.read(name, schema).collect()]


def _table_rows(records, schema):
    cols = schema.fieldNames()
    return rows_of([tuple(r.get(c) for c in cols) for r in records])


@pytest.fixture(scope="module", params=["sf001", "odd"])
def layers(spark, request):
    folder = request.getfixturevalue(request.param)
    b = build_for(spark, folder)
    src1 = {t: _records(b.s1(), t, sch) for t, sch in S.SOURCE_TABLES.items()}
    src2 = {t: _records(b.s2(), t, sch) for t, sch in S.SOURCE_TABLES.items()}
    staged = [r.asDict() for r in b.staged().collect()]
    zero = {t: 0 for t in S.WAREHOUSE_TABLES}
    h1 = brute.full_load(src1, staged, T1, 1, zero, S.OPEN_END)
    h2, run_id = brute.incremental_load(h1, src2, staged, T2, S.OPEN_END)
    x1 = brute.star_full(h1, S.OPEN_END)
    x2 = brute.star_incremental(x1, h2, S.OPEN_END)
    return request.param, b, {"h1": h1, "h2": h2, "x1": x1, "x2": x2, "run_id": run_id}


@pytest.mark.parametrize("layer", ["h1", "h2"])
def test_warehouse(layers, layer):
    which, b, want = layers
    store = getattr(b, layer)()
    for t, sch in S.WAREHOUSE_TABLES.items():
        assert_same(_table_rows(_records(store, t, sch), sch), _table_rows(want[layer][t], sch),
                    f"{which} {layer} {t}")


@pytest.mark.parametrize("layer", ["x1", "x2"])
def test_star(layers, layer):
    which, b, want = layers
    store = getattr(b, layer)()
    for t, sch in S.STAR_TABLES.items():
        assert_same(_table_rows(_records(store, t, sch), sch), _table_rows(want[layer][t], sch),
                    f"{which} {layer} {t}")


def test_staged_cut(layers):
    _which, b, _want = layers
    assert staged_before(b.staged(), T1).count() <= b.staged().count()
