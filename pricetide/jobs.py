"""Command line of the scheduled jobs over one lake folder.

    spark-submit --py-files pricetide.zip pricetide/jobs.py initial-build --lake /lake --catalog /export --payloads /rates
    spark-submit --py-files pricetide.zip pricetide/jobs.py daily-refresh --lake /lake --payloads /rates --edits /edits

The lake holds the layers `source`, `staging`, `warehouse` and `star`.  The
first job fills them from catalog export files and landed rate payloads; the
second takes the payloads that landed and the catalog edits that were made since
the last run, and brings every layer up to date.  What a job wrote becomes
visible when it has finished.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from pricetide.plans import scheduled
from pricetide.sources.csv_files import read_catalog_csv
from pricetide.sources.lake import Lake


def parse(arguments: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Pricing warehouse jobs")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("initial-build", "daily-refresh"):
        job = jobs.add_parser(name)
        job.add_argument("--lake", required=True, help="folder of the four layers")
        job.add_argument("--payloads", required=True, help="Parquet table of landed rate payloads")
        job.add_argument("--at", type=dt.datetime.fromisoformat, help="load time in UTC (default: now)",
                         default=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    jobs.choices["daily-refresh"].add_argument("--edits", help="Parquet table of the catalog change log")
    jobs.choices["initial-build"].add_argument("--catalog", required=True, help="folder of catalog export files (CSV)")
    return parser.parse_args(arguments)


def main(arguments: list[str] | None = None) -> list[tuple]:
    """Run one job; prints and returns layer, table and row counts of what it wrote."""
    args = parse(arguments)
    spark = SparkSession.builder.appName(f"pricetide {args.job}").getOrCreate()
    lake, payloads = Lake(spark, args.lake), spark.read.parquet(args.payloads)
    if args.job == "initial-build":
        rows = scheduled.build(lake, read_catalog_csv(spark, args.catalog), payloads, args.at)
    else:
        edits = spark.read.parquet(args.edits) if args.edits else None
        rows = scheduled.run(lake, payloads, edits, args.at).rows()
    for row in rows:
        print(*row, sep="\t")
    return rows


if __name__ == "__main__":
    main()
