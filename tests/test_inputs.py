"""Input that would lose data if it were read carelessly is read right or is an error."""

from __future__ import annotations

import csv
import random

import pytest

from pricetide import schemas as S
from pricetide.plans import catalog
from pricetide.session import new_work_dir
from pricetide.sources import csv_files
from pricetide.sources.tables import TableStore


def test_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"x\ny"\n2,\n')
    (tmp_path / "2.csv").write_text('b,a\nz,3\n"",4\n')
    rows = csv_files.read_csv(spark, str(tmp_path), ordered=True).orderBy("line_no").select("a", "b").collect()
    assert [tuple(r) for r in rows] == [("1", "x\ny"), ("2", None), ("3", "z"), ("4", "")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_read_in_many_ranges(spark, tmp_path, line_end):
    rng = random.Random(5)
    parts = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", " ", "|", "\t", "long text " * 9]
    rows = [(str(i), "".join(rng.choices(parts, k=rng.randint(0, 12))), "".join(rng.choices(parts[:4], k=3)))
            for i in range(3000)]
    rows[1500] = ("1500", "line\n" * 5000, "over several ranges")
    with open(tmp_path / "1.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows([("n", "x", "y"), *rows])
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        got = csv_files.read_csv(spark, str(tmp_path), ordered=True).orderBy("line_no").collect()
    finally:
        spark.conf.set(size, before)
    assert [(r["n"], r["x"], r["y"]) for r in got] == rows


def test_whole_lines_are_read_without_sorting_them(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,x\n2,"y\nz"\n')
    plan = csv_files.read_csv(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "from_csv" in plan and "Window" not in plan


def test_more_records_are_written_to_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_RECORDS", 10, raising=False)
    csv_files.write_csv(spark.range(500), str(tmp_path / "out"), ["id"], "id")
    assert max(len(f.read_text().splitlines()) for f in (tmp_path / "out").glob("part-*")) < 100
    assert len([*(tmp_path / "out").glob("part-*")]) > 40


def test_unclosed_quote_is_an_error(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="1.csv"):
        csv_files.read_csv(spark, str(tmp_path))


def test_missing_column_is_an_error(spark, tmp_path):
    columns = ["categroy" if c == "category" else c for c in S.CATALOG_ROWS.fieldNames()]
    (tmp_path / "1.csv").write_text(",".join(columns) + "\n")
    with pytest.raises(ValueError, match="category"):
        csv_files.read_catalog_csv(spark, str(tmp_path))


def test_unfinished_table_is_an_error(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("users", S.USERS).collect() == []
    (tmp_path / "users").mkdir()
    with pytest.raises(RuntimeError, match="_SUCCESS"):
        store.read("users", S.USERS)


def test_rejects_can_stop_a_load(spark, odd):
    raw = spark.read.parquet(f"{odd}/catalog_rows.parquet")
    with pytest.raises(ValueError, match="rejected"):
        catalog.load_catalog(raw, TableStore(spark, new_work_dir(spark, "strict")), strict=True)
