"""Dense keys, first-row-per-key and the type-2 merge on small generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide import schemas as S
from pricetide.operators.first_wins import first_per_key
from pricetide.operators.keys import assign_keys, next_run_id
from pricetide.operators.scd2 import Entity, current, first_versions, is_open, merge

ENTITY = Entity("users", "users_sk", "user_id", S.WH_USERS)


def test_keys_equal_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v"))
    want = sorted((k, i + 101) for i, k in enumerate(sorted(r.k for r in df.collect())))
    for parts in (1, 3, 17):
        got = sorted((r.k, r.sk) for r in assign_keys(df.repartition(parts), "sk", ["k"], base=100).collect())
        assert got == want


def test_keys_on_empty_input(spark):
    empty = spark.range(0).withColumnRenamed("id", "k")
    assert assign_keys(empty, "sk", ["k"]).count() == 0


def test_first_per_key_with_a_hot_key(spark):
    # One key holds almost every row.
    rows = [("hot", i) for i in range(2000)] + [("cold", 5000), ("cold", 4000)]
    df = spark.createDataFrame(rows, "key string, line long").repartition(7)
    got = {(r.key, r.line) for r in first_per_key(df, ["key"], "line").collect()}
    assert got == {("hot", 0), ("cold", 4000)}


def test_run_id(spark):
    t = spark.createDataFrame([(None, None), (3, None), (1, 5)], "insert_id int, update_id int")
    assert next_run_id([t]) == 6
    assert next_run_id([t.limit(0)]) == 1


snapshots = st.lists(
    st.dictionaries(st.sampled_from([f"u{i}" for i in range(8)]),
                    st.tuples(st.sampled_from(["a", "b", None]), st.booleans()), max_size=8),
    min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshots)
def test_merge_keeps_type2_invariants(spark, runs):
    t0 = dt.datetime(2025, 1, 1, 1, 0)
    first = spark.createDataFrame([(k, v) for k, (v, _ok) in runs[0].items()], "user_id string, user_name string")
    hist = spark.createDataFrame(first_versions(ENTITY, first, t0, 1, 0).collect(), S.WH_USERS)
    prev = {k: v for k, (v, _ok) in runs[0].items()}
    for i, snap in enumerate(runs[1:], 2):
        at = t0 + dt.timedelta(days=i)
        rows = [(k, v, ok) for k, (v, ok) in snap.items()]
        df = spark.createDataFrame(rows, "user_id string, user_name string, resolved boolean")
        merged, closed, inserted = merge(ENTITY, current(hist), df, at, i, hist.count())
        hist = spark.createDataFrame(hist.filter(~is_open()).collect() + merged.collect(), S.WH_USERS)
        assert (closed, inserted) == (hist.filter(f"update_id = {i}").count(), hist.filter(f"insert_id = {i}").count())
        # Expected open state: resolved rows take the new value, unresolved keep the old one.
        prev = {k: (v if ok else prev[k]) for k, (v, ok) in snap.items() if ok or k in prev}
    h = [r.asDict() for r in hist.collect()]
    opened = [r for r in h if r["end_date"] == S.OPEN_END]
    assert sorted((r["user_id"], r["user_name"]) for r in opened) == sorted(prev.items())
    assert len({r["user_id"] for r in opened}) == len(opened)
    assert len({r["users_sk"] for r in h}) == len(h)
    for r in h:
        assert r["start_date"] < r["end_date"]
        assert (r["update_id"] is None) == (r["end_date"] == S.OPEN_END)
    by_key: dict[str, list] = {}
    for r in h:
        by_key.setdefault(r["user_id"], []).append((r["start_date"], r["end_date"]))
    for spans in by_key.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert current(hist).count() == hist.filter(is_open()).count()
