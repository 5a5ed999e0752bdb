"""Dense surrogate keys and run ids.

`assign_keys` numbers rows base+1, base+2, ... in a declared order without
funnelling the table through one task: rows are range-partitioned on the
order, sorted within each partition and checkpointed together with their
partition id and position.  Only the per-partition row counts (one number
per partition) reach the driver, which turns them into running offsets
that go back into the plan as a literal array.  With a total order the
keys equal a global ROW_NUMBER, and because the positions are
checkpointed they do not change if a stage is recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import ensure_checkpoint_dir

_PID = "_key_part"
_POS = "_key_pos"


def assign_keys(df: DataFrame, key: str, order: list[Column | str], base: int = 0) -> DataFrame:
    """Add `key` = base + 1, 2, ... following `order` (ascending).

    The number of partitions is left open, so adaptive execution joins
    neighbouring small ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .select("*", F.spark_partition_id().alias(_PID),
                F.monotonically_increasing_id().alias(_POS))
        .checkpoint(eager=True)
    )
    # One count per partition: bounded by the partition count, not the data.
    counts = {r[0]: r[1] for r in staged.groupBy(_PID).count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return staged.withColumn(key, F.lit(None).cast("long")).drop(_PID, _POS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (staged.withColumn(key, (F.lit(base).cast("long") + offset + local + 1).cast("long"))
            .drop(_PID, _POS))


def max_value(df: DataFrame, column: str) -> int:
    """Largest value of an integer column; 0 for an empty table."""
    v = df.agg(F.max(column)).first()[0]
    return int(v) if v is not None else 0


def next_run_id(tables: list[DataFrame]) -> int:
    """1 + the largest insert_id or update_id over the tables; 1 when none."""
    ids = [t.select(F.greatest("insert_id", "update_id").alias("id")) for t in tables]
    if not ids:
        return 1
    merged = reduce(DataFrame.unionByName, ids)
    v = merged.agg(F.max("id")).first()[0]
    return int(v) + 1 if v is not None else 1
