"""The jobs started from the command line."""

from __future__ import annotations

from pricetide import jobs
from pricetide.session import new_work_dir
from pricetide.sources.csv_files import write_catalog_csv


def test_build_and_refresh_a_lake(spark, sf0001):
    root = new_work_dir(spark, "lake")
    write_catalog_csv(spark.read.parquet(f"{sf0001}/catalog_rows.parquet"), f"{root}/export")
    common = ["--lake", f"{root}/lake", "--payloads", f"{sf0001}/rate_payloads.parquet", "--at"]
    built = {r[:2]: r[2] for r in jobs.main(
        ["initial-build", "--catalog", f"{root}/export", *common, "2024-03-02T01:00:00"])}
    assert built["source", "products"] > 0 and built["star", "fact_pricing"] > 0

    refreshed = {r[:2]: r[2:] for r in jobs.main(["daily-refresh", *common, "2024-03-05T01:00:00"])}
    assert refreshed["warehouse", "products"] == (built["warehouse", "products"], 0)  # the source did not change
    rows, new = refreshed["star", "fact_pricing"]
    assert new > 0 and rows == built["star", "fact_pricing"] + new

    edits = ["--edits", f"{sf0001}/catalog_edits.parquet"]
    edited = {r[:2]: r[2:] for r in jobs.main(["daily-refresh", *edits, *common, "2024-04-01T01:00:00"])}
    assert edited["warehouse", "products"][1] > 0 and edited["star", "fact_pricing"][1] > 0

    again = jobs.main(["daily-refresh", *edits, *common, "2024-04-01T01:00:00"])
    assert [r[:3] for r in again if r[0] == "star"] == [("star", t, n) for (layer, t), (n, _) in edited.items()
                                                        if layer == "star"]
