"""Type-2 history: one merge for every versioned entity.

Per natural key, comparing the open version with the new source snapshot:

    new key                         -> insert a version
    a tracked column differs        -> close the open version, insert one
    nothing differs                 -> untouched
    key left the source             -> close, no new version (no tombstone)
    key present but unresolved      -> untouched (its parent has no version)

Closed history is never altered.  Columns compare NULL-safe (NULL equals
NULL and differs from any value).  The diff is one full outer join on the
natural key between the open versions and the snapshot; new versions get
keys above the table's current maximum.  Values that come straight from the
source can be compared by digest, so that long texts take no part in joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide import schemas as S
from pricetide.operators.keys import assign_keys
from pricetide.operators.marks import flag_marked, join_few, marks
from pricetide.session import together, written

AUDIT_COLUMNS = ("start_date", "end_date", "source_id", "insert_id", "update_id")
DIGEST = "values_digest"


@dataclass(frozen=True)
class Entity:
    """A versioned warehouse table: surrogate key, natural key, tracked columns."""

    table: str
    sk: str
    key: str
    schema: StructType
    source_id: int = 1

    @property
    def tracked(self) -> tuple[str, ...]:
        skip = {self.sk, self.key, *AUDIT_COLUMNS}
        return tuple(f.name for f in self.schema.fields if f.name not in skip)


def is_open(end_date: Column | str = "end_date") -> Column:
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    return c == F.lit(S.OPEN_END).cast("timestamp_ntz")


def current(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.filter(is_open())


def stamp(df: DataFrame, load_ts, run_id: int, source_id: int) -> DataFrame:
    """Audit columns of a newly inserted version."""
    return df.withColumns({
        "start_date": F.lit(load_ts).cast("timestamp_ntz"),
        "end_date": F.lit(S.OPEN_END).cast("timestamp_ntz"),
        "source_id": F.lit(source_id).cast("int"),
        "insert_id": F.lit(run_id).cast("int"),
        "update_id": F.lit(None).cast("int"),
    })


def digest(columns: list[str]) -> Column:
    """SHA-256 of the values, each led by its length; nulls differ from any value."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256)).alias(DIGEST)


def first_versions(entity: Entity, rows: DataFrame, load_ts, run_id: int, key_base: int,
                   order: list[str] | None = None, values: DataFrame | None = None) -> DataFrame:
    """Open first versions of `rows`, keyed above `key_base` in natural-key order.

    Only the natural keys, which must be unique, are sorted and numbered; the
    other columns join them afterwards.  With another `order` whole rows are
    numbered, and also with `values`, which has the columns that `rows` lacks
    by natural key.
    """
    if order:
        keyed = assign_keys(rows, entity.sk, order, base=key_base)
    elif values is not None:
        keyed = values.join(assign_keys(rows, entity.sk, [entity.key], base=key_base), entity.key)
    else:
        keyed = rows.join(assign_keys(rows.select(entity.key), entity.sk, [entity.key], base=key_base), entity.key)
    return S.conform(stamp(keyed, load_ts, run_id, entity.source_id), entity.schema)


def with_closed(open_versions: DataFrame, sk: str, closing: DataFrame, load_ts, run_id: int) -> DataFrame:
    """The versions, those whose key is in `closing` stamped as closed by this run."""
    marked = flag_marked(open_versions, sk, marks(closing, sk), "_closing")
    return marked.withColumns({
        "end_date": F.when(F.col("_closing"), F.lit(load_ts).cast("timestamp_ntz")).otherwise(F.col("end_date")),
        "update_id": F.when(F.col("_closing"), F.lit(run_id).cast("int")).otherwise(F.col("update_id")),
    }).drop("_closing")


def merge(entity: Entity, open_versions: DataFrame, snapshot: DataFrame, load_ts, run_id: int,
          key_base: int, values: DataFrame | None = None) -> tuple[DataFrame, int, int]:
    """The open versions after applying `snapshot`, with how many it closed and inserted.

    `snapshot` has the natural key, the tracked columns and a boolean
    `resolved`; unresolved rows count as present but are not compared.  The
    versions closed by this run are among the returned rows; those closed
    earlier are not needed.  New versions get keys above `key_base`.

    `values` may hold tracked columns by natural key; the snapshot then has
    their `digest` in their place, and only rows that get a new version are
    looked up in `values`.
    """
    sk, key = entity.sk, entity.key
    apart = [c for c in entity.tracked if values is not None and c in values.columns]
    kept = [c for c in entity.tracked if c not in apart]
    tracked = [*kept, DIGEST] if apart else kept
    stored = open_versions.select(sk, key, *kept, *[digest(apart)] * bool(apart))
    snap = snapshot.select(
        F.col(key).alias("_k"),
        F.coalesce(F.col("resolved"), F.lit(False)).alias("_resolved"),
        *[F.col(c).alias(f"_n_{c}") for c in tracked])
    j = stored.join(snap, stored[key] == snap["_k"], "full_outer")

    has_open = F.col(sk).isNotNull()
    in_source = F.col("_k").isNotNull()
    resolved = in_source & F.col("_resolved")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    close = has_open & (~in_source | (resolved & ~same))
    insert = resolved & (~has_open | ~same)
    changes = written(j.select(sk, F.col("_k").alias(key), F.coalesce(close, F.lit(False)).alias("_close"),
                               F.coalesce(insert, F.lit(False)).alias("_insert"),
                               *[F.col(f"_n_{c}").alias(c) for c in kept]).filter("_close OR _insert"), "changes")
    (closed, inserted), keyed = together([
        changes.agg(F.count_if("_close"), F.count_if("_insert")).first,
        partial(assign_keys, changes.filter("_insert").select(key, *kept), sk, [key], base=key_base)])

    rows = with_closed(open_versions, sk, changes.filter("_close"), load_ts, run_id)
    if inserted:
        whole = join_few(values.select(key, *apart), keyed, key, inserted) if apart else keyed
        fresh = stamp(whole, load_ts, run_id, entity.source_id)
        rows = S.conform(rows, entity.schema).unionByName(S.conform(fresh, entity.schema))
    return rows, closed, inserted
