"""Packing tokenized documents into training sequences of a fixed length, by solving for how often to repeat
each combination of lengths.

Every document is tokenized once and cut into full windows and one shorter
remainder. Only the counts of remainder lengths (by size class, at most a few
hundred numbers whatever the corpus) decide the layout: combinations of two or
three lengths that fill a window are repeated as often as a non-negative
least-squares fit to those counts says, and what rounding leaves over is packed
greedily, largest first. Each piece then finds its sequence from its rank in
its size class, by arithmetic, so no task ever holds more than one partition.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import slices, small_batches, stored
from pricetide.llm.tokens import TokenIds

WINDOW = 2048
END_ID = 1

#: `repeats` sequences that each hold `per_sequence` pieces of class `size`, from rank `first_rank` of the class on.
Share = namedtuple("Share", "size first_rank repeats per_sequence first_sequence")


def size_classes(window: int) -> np.ndarray:
    """Upper bounds of the length classes: exact to 16 tokens, then within an eighth, then steps of window / 128."""
    step = max(1, window // 128)
    bounds, size = [], 0
    while size < window:
        size += min(step, max(1, 1 << max(0, size.bit_length() - 4)))
        bounds.append(min(size, window))
    return np.array(bounds)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 with small ||a x - b||, by accelerated projected gradient steps."""
    x = y = np.zeros(a.shape[1])
    rate, t = 1 / np.linalg.norm(a, 2) ** 2, 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - rate * (a.T @ (a @ y - b)))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan(counts: dict[int, int], window: int = WINDOW) -> list[Share]:
    """The layout of all pieces, from the number of pieces in each class (keyed by its upper bound)."""
    left = dict(sorted(((int(k), int(v)) for k, v in counts.items() if v), reverse=True))
    total, shares, ranks, sequences = dict(left), [], dict.fromkeys(left, 0), 0

    def place(combination: dict[int, int], repeats: int) -> None:
        nonlocal sequences
        for size, times in combination.items():
            shares.append(Share(size, ranks[size], repeats, times, sequences))
            ranks[size] += times * repeats
            left[size] -= times * repeats
        sequences += repeats

    if left.get(window):
        place({window: 1}, left[window])
    common = [s for s in total if s < window and s >= window // 16]
    known = set(common)
    slack = window // 128
    combinations = [{s: c.count(s) for s in c} for depth in (1, 2) for c in
                    ((*head, last) for head in combinations_with_replacement(common, depth)
                     for last in range(window - sum(head) - slack + 1, window - sum(head) + 1)
                     if last in known and last <= head[-1])]
    if combinations:
        row = {s: i for i, s in enumerate(common)}
        a = np.zeros((len(common), len(combinations)))
        for j, c in enumerate(combinations):
            for size, times in c.items():
                a[row[size], j] = times
        b = np.array([total[s] for s in common], float)
        x = nonnegative_least_squares(a, b / b.max()) * b.max()
        for j in np.argsort(-x, kind="stable"):
            repeats = min(int(x[j] + 0.5), *(left[s] // times for s, times in combinations[j].items()))
            if repeats:
                place(combinations[j], repeats)
    while any(left.values()):
        combination, room = {}, window
        for size, n in left.items():
            if times := min(n, room // size):
                combination[size] = times
                room -= times * size
        place(combination, min(left[s] // times for s, times in combination.items()))
    return shares


def tokenized_pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens and `ids` (little-endian unsigned 32-bit).

    A document is its text's ids and `end_id`; null and empty texts are that one id. `part`, `size` and `rank`
    number the pieces of a size class within a task; they are fixed once the result is written.
    """
    docs = documents.select("doc_id", "text")
    bounds = size_classes(window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part = TokenIds(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        end = int(end_id).to_bytes(4, "little")
        for batch in slices(batches, "text"):
            rows, starts, lengths, totals, sizes, ranks, ids = [], [], [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                whole = ids_of.of(text) + end
                n = len(whole) // 4
                for start in range(0, n, window):
                    length = min(window, n - start)
                    size = int(bounds[np.searchsorted(bounds, length)])
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(n)
                    sizes.append(size)
                    ranks.append(int(seen[size]))
                    ids.append(whole[4 * start:4 * (start + length)])
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([part] * len(rows), pa.int32()), pa.array(sizes, pa.int32()), pa.array(ranks, pa.int64())],
                ["doc_id", "start", "length", "doc_tokens", "ids", "part", "size", "rank"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, "
                                "part int, size int, rank long")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds sequence_id and offset to written pieces of `tokenized_pieces`.

    `pieces` needs part, size, rank and length; all its columns are kept. Within a sequence the offsets leave no
    gap, and its rows lie together in a partition, in order of their offset. No pieces, no rows.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("part", "size").agg((F.max("rank") + 1).alias("n"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = stored(per_part.select("part", "size", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                  "packing-ranks")
    counts = {r["size"]: r["n"] for r in base.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    shares = plan(counts, window)
    by_size = {}
    for share in shares:
        by_size.setdefault(share.size, []).append(tuple(share[1:]))
    layout = spark.createDataFrame(
        [(size, rows) for size, rows in by_size.items()],
        "size int, shares array<struct<first_rank: long, repeats: long, per_sequence: long, first_sequence: long>>")
    rank = F.col("rank") + F.col("base")
    share = F.element_at(F.filter("shares", lambda s: s["first_rank"] <= rank), -1)
    placed = (pieces.join(base.select("part", "size", "base"), ["part", "size"]).join(F.broadcast(layout), "size")
              .withColumn("_share", share)
              .withColumn("sequence_id", F.expr("_share.first_sequence + (rank + base - _share.first_rank)"
                                                " div _share.per_sequence")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), F.col("rank") + F.col("base"))
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The packed sequences: each piece of each document with its `ids`, its sequence_id and its offset there.

    The ids of a sequence's rows, joined in order of offset, are the sequence; `pack` says how the rows lie.
    """
    with small_batches(documents.sparkSession):
        pieces = stored(tokenized_pieces(documents, tokenizer, window, end_id), "packing-pieces")
    return pack(pieces, window).drop("part", "size", "rank")
