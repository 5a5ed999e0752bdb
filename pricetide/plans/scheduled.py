"""The scheduled refresh of a lake, which reads only what arrived since the last one.

The lake holds the layers `source`, `staging` and `star`, the type-2 history
`warehouse`, and a log of runs.  A run stages the rate payloads that landed
since the last run, applies the catalog edits made since then to the source
tables, merges what changed into the warehouse and appends the facts of new
versions to the star.  Everything, the log entry included, becomes visible in
one release at the end, so a run that fails has taken nothing and is simply
started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from pricetide import schemas as S
from pricetide.plans import edits as edit_plan
from pricetide.plans import refresh, timeline
from pricetide.plans.edits import NEVER
from pricetide.plans.rates import staged_rows, unique_payloads
from pricetide.plans.warehouse import TOUCHED_BY
from pricetide.sources.lake import Lake
from pricetide.sources.tables import small_frame

WAREHOUSE, STAGED = "warehouse", "exchange_rates_raw"
RUN_LOG = StructType([
    StructField("run_at", TimestampNTZType()), StructField("payloads_taken", LongType()),
    StructField("edits_taken", LongType()), StructField("run_id", IntegerType()),
    StructField("changed_rows", LongType()), StructField("appended_facts", LongType()),
    StructField("last_location_id", LongType())])


def run_log(lake: Lake) -> DataFrame:
    """One row per refresh; the load that the lake began with is left out."""
    return lake.layer("jobs").read("runs", RUN_LOG).filter(F.col("run_id").isNotNull()).drop("last_location_id")


def start(lake: Lake, loaded_at: dt.datetime) -> None:
    """Job: publish a lake whose layers were loaded at a time; payloads fetched before it count as taken."""
    last = lake.layer("source").read("locations", S.LOCATIONS).agg(F.max("location_id")).first()[0]
    entry = (loaded_at, None, None, None, None, None, last or 0)
    lake.layer("jobs").write(small_frame(lake.spark, [entry], RUN_LOG.toDDL()).coalesce(1), "runs", RUN_LOG)
    lake.publish()


def build(lake: Lake, catalog_rows: DataFrame, payloads: DataFrame, load_ts: dt.datetime) -> list[tuple]:
    """Job: fill all layers from the raw catalog and the payloads fetched before `load_ts`, and publish them.

    Replaces what the lake held, once everything is written.  Returns (layer, table_name, row_count).
    """
    history = lake.new_history(WAREHOUSE)
    for name in [n for n in lake.tables if n.startswith("staging/")]:
        del lake.tables[name]
    rows = refresh.initial_build(catalog_rows, payloads, load_ts, lake.layer("source"), lake.layer("staging"), history,
                                 lake.layer("star"))
    lake.use_history(WAREHOUSE, history)
    start(lake, load_ts)
    return rows


def _apply_edits(lake: Lake, edits: DataFrame, last_location_id: int) -> tuple[int, frozenset[str], int]:
    """Rewrites the source tables that the edits can alter; returns how many edits there are, which tables stayed as
    they were, and the highest location id ever given."""
    ordered = edit_plan.ordered_edits(edits, None)
    kinds = {(r["entity"], r["action"]): r["count"] for r in ordered.groupBy("entity", "action").count().collect()}
    touched = [t for t, by in TOUCHED_BY.items() if by & kinds.keys()]
    if touched:
        source = lake.layer("source")
        states = timeline.timeline_frames(source, ordered, last_location_id)
        now = timeline.snapshot(states, NEVER - 1)
        if ("location", "insert") in kinds:
            last_location_id = max(last_location_id, states["locations"].agg(F.max("location_id")).first()[0] or 0)
        for table in touched:
            source.write(now[table], table, S.SOURCE_TABLES[table])
    return sum(kinds.values()), frozenset(TOUCHED_BY) - frozenset(touched), last_location_id


def run(lake: Lake, payloads: DataFrame, edits: DataFrame | None, run_at: dt.datetime) -> refresh.RefreshResult:
    """Job: one refresh from the payloads landed and the edits made before `run_at` that no earlier run took.

    An edit belongs to the first run after the time it was made, so the change log must be complete up to the run.
    """
    log, staging = lake.layer("jobs").read("runs", RUN_LOG), lake.layer("staging")
    seen = log.agg(F.min("run_at").alias("loaded"), F.max(F.when(F.col("run_id").isNotNull(), F.col("run_at")))
                   .alias("last"), F.max("last_location_id").alias("location_id")).first()
    if seen.loaded is None:
        raise ValueError(f"{lake.root} has no finished first load")

    def since_last(rows: DataFrame, time: str) -> DataFrame:
        new = rows.filter(F.col(time) < F.lit(run_at))
        return new if seen.last is None else new.filter(F.col(time) >= F.lit(seen.last))

    landed = unique_payloads(since_last(payloads, "landed_at").filter(F.col("fetched_at") >= F.lit(seen.loaded)))
    taken = landed.count()
    if taken:
        staging.append(staged_rows(landed), STAGED, S.STAGED_RATES)
    n_edits, unchanged, last_location_id = (
        (0, frozenset(TOUCHED_BY), seen.location_id) if edits is None
        else _apply_edits(lake, since_last(edits, "edited_at"), seen.location_id))

    before, after = lake.history(WAREHOUSE), lake.new_history(WAREHOUSE)
    summary = refresh.merge_warehouse(before, lake.layer("source"), staging.read(STAGED, S.STAGED_RATES), run_at, after,
                                      unchanged)
    lake.use_history(WAREHOUSE, after)
    result = refresh.append_star(summary, after, lake.layer("star"), in_step=True, after_run=before.last_run)
    entry = (run_at, taken, n_edits, result.run_id, result.warehouse_changed, result.star_appended["fact_pricing"],
             last_location_id)
    lake.layer("jobs").append(small_frame(lake.spark, [entry], RUN_LOG.toDDL()).coalesce(1), "runs", RUN_LOG)
    lake.publish()
    return result
