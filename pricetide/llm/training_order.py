"""Writing token sequences in training order, shuffled over the whole corpus.

Documents are tokenized once into sequences of a fixed length. A keyed
permutation of 0..n-1 (a Feistel network on the next even number of bits, walked
on until it lands inside) gives every sequence its slot in the training order, so
no shuffled list is ever held anywhere. Each shard holds a range of slots as
records of one length: a reader seeks to any slot by arithmetic and reads on from
there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import slices, small_batches, stored
from pricetide.llm.tokens import TokenIds

LENGTH = 2048
END_ID = 1
SHARD_SEQUENCES = 16_384
ROUNDS = 6


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0..n-1 takes each index."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    rng = np.random.default_rng(key)
    keys = rng.integers(0, 1 << 63, ROUNDS, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def sequences(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The corpus as sequences of `length` ids: part, number, ids, n_tokens, first_doc_id and n_docs.

    Each document is its text's ids and `end_id`; null and empty texts are that one id. Documents follow each other
    in the order they are read, and only the last sequence of a task is filled up, with `end_id`. `ids` are
    little-endian unsigned 16-bit integers; a tokenizer with more ids is an error. first_doc_id is the document that the sequence begins in, n_docs how many
    it touches.
    """
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, number = TokenIds(tokenizer), TaskContext.get().partitionId(), 0
        if ids_of.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{tokenizer} has ids that don't fit 16 bits")
        end = np.array([end_id], "<u4").tobytes()
        rest, owners, doc_type = np.zeros(0, "<u2"), [], None

        def rows(stream: np.ndarray, owners: list, last: bool) -> tuple[pa.RecordBatch | None, np.ndarray, list]:
            """Full sequences off the front of the stream; owners has (first place, doc_id) of its documents."""
            nonlocal number
            n = len(stream) // length
            used = len(stream) - n * length if last else length
            if last and len(stream) % length:
                n += 1
                stream = np.concatenate([stream, np.full(length * n - len(stream), end_id, "<u2")])
            if not n:
                return None, stream, owners
            begins = np.array([b for b, _ in owners])
            first = np.searchsorted(begins, np.arange(n) * length, "right") - 1
            after = np.searchsorted(begins, np.arange(1, n + 1) * length, "left")
            tokens = np.full(n, length)
            tokens[-1] = used or length
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(number, number + n)),
                 pa.array([stream[i * length:(i + 1) * length].tobytes() for i in range(n)], pa.binary()),
                 pa.array(tokens), pa.array([owners[i][1] for i in first], doc_type), pa.array(after - first)],
                ["part", "number", "ids", "n_tokens", "first_doc_id", "n_docs"])
            number += n
            left = stream[n * length:]
            keep = int(np.searchsorted(begins, n * length, "right")) - 1
            return out, left, [(b - n * length, d) for b, d in owners[keep:]] if len(left) else []

        for batch in slices(batches, "text"):
            doc_type = batch["doc_id"].type
            pieces, at = [rest], len(rest)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.frombuffer(ids_of.of(text) + end, "<u4").astype("<u2")
                owners.append((at, doc_id))
                pieces.append(ids)
                at += len(ids)
            out, rest, owners = rows(np.concatenate(pieces), owners, False)
            if out:
                yield out
        out, _, _ = rows(rest, owners, True)
        if out:
            yield out

    return docs.mapInArrow(cut, f"part int, number long, ids binary, n_tokens long, first_doc_id {kind}, n_docs long")


def with_slots(written: DataFrame, key: int) -> DataFrame:
    """Adds each sequence's slot to written `sequences`: 0 to n-1, each once."""
    sizes = sorted((r["part"], r["n"]) for r in written.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in sizes)
    begins = np.full(1 + max((p for p, _ in sizes), default=0), 0, np.int64)
    begins[[p for p, _ in sizes]] = np.cumsum([0, *(n for _, n in sizes)])[:-1]

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permuted(begins[part.to_numpy()] + number.to_numpy(), total, key))

    return written.withColumn("slot", slot("part", "number"))


def write_shards(slotted: DataFrame, path: str, per_shard: int = SHARD_SEQUENCES) -> None:
    """Writes the ids in slot order to `path`: file part-00000... of shard 0 has slots 0 to per_shard - 1, and so on.

    A record is the ids followed by one line feed, so record r of a shard begins at r * (2 * length + 1) bytes.
    Each file is written whole by one task, so a lost executor costs one shard.
    """
    shards = -(-slotted.count() // per_shard)
    shard: Column = F.floor(F.col("slot") / per_shard).cast("int")
    (slotted.select("slot", "ids").repartitionById(max(1, shards), shard).sortWithinPartitions("slot")
     .select(F.col("ids").cast("string")).write.text(path))


def training_order(documents: DataFrame, tokenizer: str, path: str, key: int, length: int = LENGTH,
                   end_id: int = END_ID, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Writes the corpus to `path` in training order and returns its table of contents.

    A row per sequence: slot, shard, byte_offset in the shard's file, n_tokens, first_doc_id, n_docs and the CRC-32
    of its ids. An empty corpus has no rows and one empty shard.
    """
    with small_batches(documents.sparkSession):
        written = stored(sequences(documents, tokenizer, length, end_id), "sequences", level=6)
    slotted = with_slots(written, key)
    write_shards(slotted, path, per_shard)
    return slotted.select(
        "slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"),
        (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset"), "n_tokens", "first_doc_id", "n_docs",
        F.crc32("ids").alias("ids_crc32"))
