"""Drawing the documents that resemble a target collection most, by importance resampling.

Texts are described by how often runs of one to a few words fall into each of a
fixed number of buckets. An Aho-Corasick automaton holds the distinct words at
hand between delimiters; each carries its CRC-32 and its length, so one scan of a
text gives these numbers word by word, and a run's checksum follows from those of
its words without touching the text again. What a bucket is worth is the log
ratio of its shares in the target and in all documents. The highest sums of mean
worth and a random number drawn per document are a sample without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import WORDS, coded_words, slices, small_batches, stored
from pricetide.operators.keys import assign_keys

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
_SPACE = zlib.crc32(b" ")


def _behind_zeros(length: int) -> np.ndarray:
    """What each bit of a CRC-32 register becomes once `length` zero bytes have passed."""
    zeros, ones = bytes(length), 0xFFFFFFFF
    return np.array([zlib.crc32(zeros, (1 << bit) ^ ones) ^ ones for bit in range(32)], np.int64)


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings one after the other, from their checksums and the length of the second."""
    out = second.copy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for bit, becomes in enumerate(_behind_zeros(int(length))):
            out[at] ^= np.where((first[at] >> bit) & 1, becomes, 0)
    return out


def dictionary(words: list[str]):
    """An automaton that finds each of `words` between spaces; a match gives length << 32 | CRC-32 of its UTF-8."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in words:
        raw = word.encode()
        automaton.add_word(f" {word} ", len(raw) << 32 | zlib.crc32(raw))
    if words:
        automaton.make_automaton()
    return automaton


def run_checksums(found: np.ndarray, most_words: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to `most_words` consecutive words, joined by a space, from a text's matches."""
    crc, length = found & 0xFFFFFFFF, found >> 32
    runs, out = crc, [crc]
    if most_words > 1:
        spaced = joined_checksums(np.full(len(crc), _SPACE), crc, length)
    for n in range(2, most_words + 1):
        if len(found) < n:
            break
        runs = joined_checksums(runs[:-1], spaced[n - 1:], length[n - 1:] + 1)
        out.append(runs)
    return np.concatenate(out)


def bucketed(documents: DataFrame, most_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and `features` of each row: the bucket of every run, as little-endian unsigned 32-bit numbers.

    Words are runs of letters and digits, A-Z lower-cased. Null and empty texts have none.
    """
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            automaton = dictionary(coded_words(batch["text"])[0].to_pylist())
            n_words, features = [], []
            for text in batch["text"].to_pylist():
                found = np.zeros(0, np.int64)
                if text and len(automaton):
                    plain = f" {text.encode().translate(WORDS).decode()} "
                    found = np.fromiter((value for _, value in automaton.iter(plain)), np.int64)
                n_words.append(len(found))
                features.append((run_checksums(found, most_words) % buckets).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(features, pa.binary())],
                ["doc_id", "n_words", "features"])

    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of `bucketed` fall into each bucket; each task sends one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the raw documents."""
    n, s, t = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(raw.tolist(), target.tolist())], np.int64)


def resampled(documents: DataFrame, target: DataFrame, seed: int, most_words: int = 1, buckets: int = BUCKETS,
              least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document.

    `target` has a column `text`. The weight is the mean gain of a document's features in thousandths (0 without
    any), the score adds Gumbel noise that `seed` and the id fix. `percent` of the documents of at least
    `least_words` words are drawn: those with the highest scores, ranked from 1, ties to the smaller id. Others have
    no rank, nor have rows without an id, which have no score either. Rows that repeat an id count apart.
    """
    spark = documents.sparkSession
    with small_batches(spark):
        features = stored(bucketed(documents, most_words, buckets), "importance-features")
        wanted = bucketed(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets)
        gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.frombuffer(packed.as_buffer(), "<u4") for packed in batch["features"]]
                weight = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["n_words"], pa.array([len(x) for x in found], pa.int64()),
                     pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

        kind = features.schema["doc_id"].dataType.simpleString()
        chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"),
                                           256), 1, 8), 16, 10).cast("double")
        noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
        scored = stored(features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
                        .withColumn("score", F.col("weight") + noise), "importance-scores")
    can_win = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.filter(can_win).count() * percent // 100
    ranked = assign_keys(scored.withColumn("_out", ~can_win), "rank", ["_out", F.desc("score"), "doc_id"])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("_out") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
