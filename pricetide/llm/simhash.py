"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are merged first. Two fingerprints within the radius agree on
at least one of `radius + 1` stretches of bits, so only those that share a
stretch are compared: exactly, in tiles, with exclusive-or and bit counts, and
only where the tiles' population counts are close enough. A stretch that very
many fingerprints share is dealt out over several tasks. Tasks return each
group's members tied to one of them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import LOWER, slices, small_batches, stored
from pricetide.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
TILE = 512
#: Fingerprints of one stretch that one task compares with each other at most.
MOST_IN_GROUP = 20_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's shingles of `shingle` words; 0 without words.

    A-Z are lower-cased, words are what ASCII white space separates, shorter texts are one shingle. A bit is set if
    it is set in more than half of the shingles' hashes (XXH64, seed 42), repeats included.
    """
    from xxhash import xxh64_intdigest

    line = b" ".join(text.translate(LOWER).split())
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    begins = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(line)][shingle - 1:] or [len(line)]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(begins, ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row; a null text has no words."""
    docs = documents.select("doc_id", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t or b"", shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def tie_close(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the smallest index among those it reaches over steps of at most `radius` bits."""
    weight = np.bitwise_count(prints)
    order = np.argsort(weight, kind="stable")
    x, weight = prints[order], weight[order].astype(np.int64)
    group = np.arange(len(x))
    for a in range(0, len(x), tile):
        last = weight[min(a + tile, len(x)) - 1]
        for b in range(a, int(np.searchsorted(weight, last + radius, "right")), tile):
            near = np.bitwise_count(x[a:a + tile, None] ^ x[None, b:b + tile]) <= radius
            i, j = np.nonzero(near)
            i, j = i + a, j + b
            while len(i):
                left, right = group[i], group[j]
                apart = left != right
                i, j = i[apart], j[apart]
                root = np.arange(len(x))
                np.minimum.at(root, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
                while (root[root] != root).any():
                    root = root[root]
                group = root[group]
    least = np.full(len(x), len(x))
    np.minimum.at(least, group, order)
    tied = np.empty(len(x), np.int64)
    tied[order] = least[group]
    return tied


def close_pairs(prints: DataFrame, radius: int = RADIUS, most: int = MOST_IN_GROUP) -> DataFrame:
    """Pairs (a, b) of nodes that tie together all fingerprints within `radius` bits of each other.

    `prints` has node and fingerprint, each fingerprint once.
    """
    width = -(-64 // (radius + 1))
    stretches = F.explode(F.array(*(
        F.struct(F.lit(k).alias("stretch"),
                 F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1).alias("bits"))
        for k in range(radius + 1)))).alias("s")
    keyed = prints.select("node", "fingerprint", stretches).select("node", "fingerprint", "s.*")
    crowded = (keyed.groupBy("stretch", "bits").count().filter(F.col("count") > most)
               .select("stretch", "bits", F.ceil(F.col("count") * 2 / most).cast("int").alias("deals")))
    # A crowded stretch is dealt into hands; every two hands meet in one task.
    hand = F.pmod(F.xxhash64("fingerprint"), F.col("deals")).cast("int")
    meets = F.when(F.col("deals").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.coalesce("deals", F.lit(1)) - 1),
        lambda other: F.least(hand, other) * F.col("deals") + F.greatest(hand, other)))
    dealt = (keyed.join(crowded, ["stretch", "bits"], "left")
             .select("stretch", "bits", F.explode(meets).alias("meeting"), "node", "fingerprint"))
    key = ["stretch", "bits", "meeting"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in _and_none(frames):
            rows = frame if rest is None else rest if frame is None else pd.concat([rest, frame], ignore_index=True)
            if rows is None:
                return
            keys = rows[key].to_numpy()
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
            if frame is not None:  # the last group may go on
                rest = rows.iloc[edges[-2]:]
                edges.pop()
            node, bits = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
            a, b = [], []
            for begin, end in zip(edges, edges[1:]):
                if end - begin > 1:
                    tied = tie_close(bits[begin:end], radius)
                    new = np.flatnonzero(tied != np.arange(end - begin))
                    a.append(node[begin + new])
                    b.append(node[begin + tied[new]])
            if a:
                yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    kind = prints.schema["node"].dataType.simpleString()
    return (dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, f"a {kind}, b {kind}"))


def _and_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id: the smallest id reachable over links of at most `radius` bits.

    Texts without words have fingerprint 0 and link like any other. A row without an id gets a fingerprint and no
    component; rows that repeat an id are kept.
    """
    with small_batches(documents.sparkSession):
        marked = stored(fingerprints(documents, shingle), "fingerprints")
    prints = stored(marked.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                    "distinct-fingerprints")
    components = connected_components(close_pairs(prints, radius))
    named = (prints.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))
