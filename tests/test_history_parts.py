"""Where versions are stored, and that loads leave earlier parts alone."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, rows_of
from pricetide import queries as Q
from pricetide import schemas as S
from pricetide.build import T2, T3, build_for, staged_before
from pricetide.plans import warehouse
from pricetide.session import new_work_dir
from pricetide.sources.history import HistoryStore, part_rows
from pricetide.sources.tables import FrameStore


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs
            if f.endswith(".parquet")}


def test_compaction_and_one_more_load(spark, odd):
    b, root = build_for(spark, odd), new_work_dir(spark, "test-parts")
    history = HistoryStore(spark, root)
    warehouse.compact_history(b.h2(), history)
    for t, schema in S.WAREHOUSE_TABLES.items():
        assert_same(rows_of(history.read(t, schema).collect()), rows_of(b.h2().read(t, schema).collect()), t)
    before = _files(root)

    with pytest.raises(KeyError):
        warehouse.warehouse_incremental_load(history, FrameStore({}), b.staged(), T3, history)
    assert HistoryStore(spark, root).last_run == 2

    summary = warehouse.warehouse_incremental_load(history, b.s1(), staged_before(b.staged(), T3), T3, history)
    after = _files(root)
    assert before.items() <= after.items()
    reread = HistoryStore(spark, root)
    assert reread.last_run == 3
    for r in summary.collect():
        rows = reread.read(r.table_name, S.WAREHOUSE_TABLES[r.table_name]).collect()
        assert (len(rows), sum(v.end_date == S.OPEN_END for v in rows), sum(v.update_id == 3 for v in rows),
                sum(v.insert_id == 3 for v in rows)) == (r.total_rows, r.open_rows, r.closed_rows, r.inserted_rows)
    parts = part_rows(reread, S.WAREHOUSE_TABLES).collect()
    assert len({(r.table_name, r.closed_by_run) for r in parts}) == len(parts)
    assert all((r.closed_by_run == 0) == (r.end_date == S.OPEN_END) for r in parts)


def test_a_load_without_changes_writes_no_versions(spark, odd):
    b, root = build_for(spark, odd), new_work_dir(spark, "test-no-change")
    history, staged, runs = b.h2(), staged_before(b.staged(), T2), []
    for i in range(6):  # a full load leaves several open rates of a product; each run closes one
        out = HistoryStore(spark, f"{root}/{i}")
        summary = warehouse.warehouse_incremental_load(history, b.s2(), staged, T3, out).collect()
        history = out
        runs.append(sum(r.closed_rows + r.inserted_rows for r in summary))
        if not runs[-1]:
            break
    assert runs[-1] == 0 and not [f for f in _files(f"{root}/{len(runs) - 1}") if "/loads/" not in f]


def test_compaction_query(spark, odd):
    rows = Q.warehouse_history_compaction(spark, odd).collect()
    assert {r.table_name for r in rows} == set(S.WAREHOUSE_TABLES)
    assert {r.closed_by_run for r in rows} <= {0, 2, 3}
