"""Exact nearest neighbours by inner product, with branch and bound over blocks of dimensions.

Vectors lie in columns, one array per dimension. Scores are summed block by
block; what the remaining dimensions can still add is at most the product of the
two vectors' remaining lengths, so after each block only candidates that could
reach a query's current k-th best score are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import small_batches, stored

BLOCK = 16
#: Queries that meet all candidates at once; more queries take more passes.
QUERIES_PER_PASS = 4096


def _matrix(batch: pa.RecordBatch, width: int | None = None) -> np.ndarray:
    """A column per vector; shorter vectors are filled with zeros, dimensions beyond `width` are cut off."""
    lists = batch["vector"]
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(size.max(initial=0)) if width is None else width
    out = np.zeros((width, len(lists)))
    row = np.repeat(np.arange(len(lists)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out[at[at < width], row[at < width]] = values[at < width]
    return out


def _rest(vectors: np.ndarray, block: int) -> np.ndarray:
    """For each block of dimensions, the length of what lies behind it."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, len(vectors), block), axis=0)
    behind = np.cumsum(squares[::-1], axis=0)[::-1] - squares
    return np.sqrt(np.maximum(behind, 0)) * (1 + 1e-9) + 1e-6


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
            floor: np.ndarray, block: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (a column) with candidates at or above its `floor`: its number, and the best ids and scores.

    A candidate with the query's own id is passed over. `floor` rises to the k-th best score seen.
    """
    first = queries[:block].T @ vectors[:block]
    query_rest, rest = _rest(queries, block), _rest(vectors, block)
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(first[q] + query_rest[0, q] * rest[0] >= floor[q])
        score = first[q, alive]
        for b in range(1, len(rest)):
            if not len(alive):
                break
            rows = slice(b * block, (b + 1) * block)
            score = score + queries[rows, q] @ vectors[rows, alive]
            bound = score + query_rest[b, q] * rest[b, alive]
            if len(alive) > k and floor[q] == -np.inf:  # the k best so far give a first floor
                least = score - query_rest[b, q] * rest[b, alive]
                keep = bound >= np.partition(least, -k - 1)[-k - 1]  # one more, as the query itself may be among them
            else:
                keep = bound >= floor[q]
            alive, score = alive[keep], score[keep]
        other = ids[alive] != query_ids[q]
        alive, score = alive[other], score[other]
        if len(alive):
            order = np.lexsort((ids[alive], -score))[:k]
            if len(order) == k:
                floor[q] = max(floor[q], score[order[-1]])
            yield q, ids[alive[order]], score[order]


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))),
                      F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """query_id, rank, vec_id and score (double) of each query's k largest inner products, ties to the smaller id.

    Both inputs have vec_id (a whole number) and vector (numbers). Rows without an id and vectors that are null or
    hold null or non-finite numbers take no part; shorter vectors count as filled up with zeros. A query without any
    candidate has no rows.
    """
    spark = vectors.sparkSession
    wanted = [d.select("vec_id", "vector").filter(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
              for d in (vectors, queries)]
    candidates, asked = wanted[0], wanted[1].select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    schema = "query_id long, vec_id long, score double"
    found = None
    for ids, values in _passes(asked, per_pass):
        sent = spark.sparkContext.broadcast((ids, values))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, columns = sent.value
            floor = np.full(len(query_ids), -np.inf)
            for batch in batches:
                own = batch["vec_id"].to_numpy()
                out = list(best_of(columns, query_ids, _matrix(batch, len(columns)), own, k, floor))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(query_ids[[q for q, _, _ in out]], [len(i) for _, i, _ in out])),
                         pa.array(np.concatenate([i for _, i, _ in out])),
                         pa.array(np.concatenate([s for _, _, s in out]))], ["query_id", "vec_id", "score"])

        part = candidates.select(F.col("vec_id").cast("long"), "vector").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], schema)
    with small_batches(spark, 10_000):
        found = stored(found, "nearest")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _passes(queries: DataFrame, per_pass: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and columns of at most `per_pass` queries at a time."""
    def packed(rows: list) -> tuple[np.ndarray, np.ndarray]:
        batch = pa.RecordBatch.from_arrays([pa.array([r["vector"] for r in rows], pa.list_(pa.float64()))], ["vector"])
        return np.array([r["vec_id"] for r in rows], np.int64), _matrix(batch)

    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == per_pass:
            yield packed(rows)
            rows = []
    if rows:
        yield packed(rows)
