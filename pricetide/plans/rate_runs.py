"""Scheduled staging of exchange rates: each run takes only what landed since the last one.

The log of runs remembers up to which landing time payloads were taken.  A
run's rows go into a part of the staging table named for the time from which
it took payloads, and the run is logged afterwards.  A run that failed before
its log entry is therefore replaced by the next one, not repeated beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from pricetide import schemas as S
from pricetide.plans.rates import staged_rows, unique_payloads
from pricetide.sources.tables import TableStore

STAGING, RUNS, PART = "exchange_rates_raw", "staging_runs", "landed_from"
RUN_LOG = StructType([StructField("run_at", TimestampNTZType()),
                      *[StructField(c, LongType()) for c in ("landed_payloads", "staged_payloads",
                                                             "added_rows", "total_rows")]])


def staged_table(staging: TableStore) -> DataFrame:
    """All rows staged so far."""
    return S.conform(staging.spark.read.parquet(staging.path(STAGING)), S.STAGED_RATES)


def stage_landed(payloads: DataFrame, staging: TableStore, run_at: dt.datetime) -> int:
    """Job: append the payloads landed before `run_at` that no earlier run took; returns how many it took.

    A run that finds no payload leaves no log entry.
    """
    spark = payloads.sparkSession
    last = staging.read(RUNS, RUN_LOG).agg(F.max("run_at").alias("at"), F.max("total_rows").alias("total")).first()
    landed = payloads.filter(F.col("landed_at") < F.lit(run_at))
    if last.at is not None:
        landed = landed.filter(F.col("landed_at") >= F.lit(last.at))
    taken = landed.agg(F.count_distinct("payload_id")).first()[0]
    if not taken:
        return 0
    part = "start" if last.at is None else last.at.strftime("%Y%m%dT%H%M%S")
    rows = staging.write(staged_rows(unique_payloads(landed)), f"{STAGING}/{PART}={part}", S.STAGED_RATES)
    added = rows.agg(F.count_distinct("payload_id").alias("payloads"), F.count(F.lit(1)).alias("n")).first()
    entry = (run_at, taken, added.payloads, added.n, (last.total or 0) + added.n)
    staging.append(spark.createDataFrame([entry], RUN_LOG).coalesce(1), RUNS)
    return taken


def stage_daily(payloads: DataFrame, staging: TableStore, at: dt.time) -> DataFrame:
    """Runs `stage_landed` on every day from the first landing until all payloads are taken; returns the log."""
    first, last = payloads.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is not None:
        run_at = dt.datetime.combine(first.date(), at)
        while run_at <= last + dt.timedelta(days=1):
            stage_landed(payloads, staging, run_at)
            run_at += dt.timedelta(days=1)
    return staging.read(RUNS, RUN_LOG)
