"""Helpers shared by the corpus operators: written intermediate tables, bounded Arrow batches, word splitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pricetide.session import new_work_dir

ROWS_PER_BATCH = 2000
SLICE_BYTES = 8 << 20

_SPACE = 0x20
#: Lower-cases A-Z and keeps every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z; ASCII bytes that are neither letters nor digits become spaces, other bytes stay.
WORDS = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256))


@contextmanager
def small_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH):
    """Jobs started inside send at most `rows` rows at a time to Python, so long texts fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, label: str, level: int = 3) -> DataFrame:
    """`df` written once to a new folder beside the checkpoints, and read back: a cut in the lineage.

    `level` trades time for size in the compression (1 to 22).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with small_batches(spark):
        df.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": level}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that `column` holds about `most` bytes in each; one longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size) - size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.Array, table: bytes = WORDS) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts, and where each text's words begin among them (one more than texts).

    `table` translates the bytes first; words are then what ASCII white space separates. Null has no words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    n = len(texts)
    if n == 0:
        return pa.array([], pa.string()), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + n + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    raw = data.slice(low, high - low).to_pybytes().translate(table) if data is not None else b""
    plain = pa.StringArray.from_buffers(n, pa.py_buffer(offsets - np.int32(low)), pa.py_buffer(raw))
    parts = pc.ascii_split_whitespace(plain)
    words, edges = parts.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
    full = pc.greater(pc.binary_length(words), 0)
    seen = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), seen[edges].astype(np.int64)


def coded_words(texts: pa.Array, table: bytes = WORDS) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and where each text's words begin."""
    words, begins = split_words(texts, table)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), begins
