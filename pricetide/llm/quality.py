"""Quality scores from trusted good texts and unlabelled web text.

Good texts can be trusted by where they come from; bad ones are nowhere labelled.
The classifier therefore learns from good and unlabelled texts alone, by the
non-negative risk that takes the share of good text among the unlabelled into
account, and that share is itself estimated from the two. A text is described by
its form, not its topic: what its characters are, how long its words are and how
much it repeats itself, each measure cut into steps at the unlabelled texts'
quantiles. Examples are a bounded sample; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import coded_words, slices, small_batches
from pricetide.llm.pu_learning import estimated_prior, nonnegative_pu_fit

MOST_TRUSTED = 10_000
MOST_UNLABELLED = 10_000
STEPS = 12
FIT_STEPS = 1000

_KINDS = ("letter", "capital", "digit", "stop", "space")
#: The kind of each byte, by its place in _KINDS; bytes of other signs have none. Bytes of non-ASCII letters are letters.
_KIND = np.full(256, len(_KINDS), np.uint8)
_KIND[128:] = 0
for _byte in range(128):
    _sign = chr(_byte)
    _KIND[_byte] = (0 if _sign.islower() else 1 if _sign.isupper() else 2 if _sign.isdigit() else 3 if _sign in ".,;:'-\""
                    else 4 if _sign.isspace() else len(_KINDS))
MEASURES = ("capitals", "digits", "stops", "signs", "lone signs", "word length", "commonest word", "stuttered words",
            "repeated pairs")


def measures(texts: pa.Array) -> np.ndarray:
    """A row per text and a column per measure; null and empty texts are all zeros."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    n = len(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(pc.binary_join(pa.array([texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary())), b"")[0]
                        .as_buffer(), np.uint8)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[raw], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    letter, capital, digit, stop, space, sign = kinds.T

    is_space = np.concatenate([[True], _KIND[raw] == 4, [True]])
    lone = np.bincount(owner[is_space[:-2] & is_space[2:] & (_KIND[raw] == len(_KINDS))], minlength=n)

    words, codes, begins = coded_words(texts)
    n_words = np.diff(begins)
    row = np.repeat(np.arange(n), n_words)
    distinct = max(1, len(words))

    def repeats(keys: np.ndarray, of: np.ndarray, most_key: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text the largest count of one key, and how many of its keys occur more than once."""
        found, count = np.unique(of * most_key + keys, return_counts=True)
        found, most = found // most_key, np.zeros(n, np.int64)
        np.maximum.at(most, found, count)
        return most, np.bincount(found, np.where(count > 1, count, 0), n)

    commonest, _ = repeats(codes.astype(np.int64), row, distinct)
    same = row[1:] == row[:-1]
    stutters = np.bincount(row[1:][same & (codes[1:] == codes[:-1])], minlength=n)
    _, again = repeats((codes[:-1].astype(np.int64) * distinct + codes[1:])[same], row[1:][same], distinct ** 2)
    visible = np.maximum(1, size - space)
    return np.column_stack([
        capital / np.maximum(1, letter + capital), digit / visible, stop / visible, sign / visible,
        lone / np.maximum(1, n_words), (letter + capital + digit) / np.maximum(1, n_words),
        commonest / np.maximum(1, n_words), stutters / np.maximum(1, n_words), again / np.maximum(1, n_words)])


@dataclass(frozen=True)
class QualityModel:
    """A text's logit is `bias` plus the weights of all `edges` (a row per measure) that its measures reach."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        logit = self.bias + _steps(measures(texts), self.edges) @ self.weights
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            parts = [model.score_texts(part["text"]) for part in slices([batch], "text")]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        return scored(text)


def _steps(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which edges each text's measures reach, as zeros and ones."""
    return (values[:, :, None] >= edges[None]).reshape(len(values), -1).astype(float)


def _examples(documents: DataFrame, labels: DataFrame, usable: Column, most_trusted: int,
              most_unlabelled: int) -> pa.Table:
    """trusted, drawn (for the unlabelled sample) and the measures of the examples, which a hash of the id picks."""
    good = labels.filter(usable & (F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    ids = documents.filter(usable & F.col("doc_id").isNotNull()).select("doc_id")

    def picked(most: int, n: int) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, most / max(1, n)) * (1 << 30))

    chosen = (ids.join(good.withColumn("trusted", F.lit(True)), "doc_id", "left")
              .select("doc_id", (F.col("trusted").isNotNull() & picked(most_trusted, good.count())).alias("trusted"),
                      picked(most_unlabelled, ids.count()).alias("drawn"))
              .filter("trusted or drawn").dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["trusted"], batch["drawn"], pa.array(measures(batch["text"]).tolist(), pa.list_(pa.float64()))],
                ["trusted", "drawn", "measures"])

    # About most_trusted + most_unlabelled ids at most, so no text has to move to meet them.
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("trusted", "drawn", "text")
            .mapInArrow(describe, "trusted boolean, drawn boolean, measures array<double>").toArrow())


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None, most_trusted: int = MOST_TRUSTED,
        most_unlabelled: int = MOST_UNLABELLED, prior: float | None = None) -> QualityModel:
    """Learns from documents (doc_id, text) and labels (doc_id, quality; 1 marks trusted texts, other rows are ignored).

    `usable` is a condition on doc_id; documents that fail it are no examples. About `most_trusted` and
    `most_unlabelled` texts are read at most. `prior` is the share of good text; left out, it is estimated. Without a
    trusted text every text scores 0.5.
    """
    with small_batches(documents.sparkSession):
        rows = _examples(documents, labels, F.lit(True) if usable is None else usable, most_trusted, most_unlabelled)
    values = np.array(rows["measures"].to_pylist(), float).reshape(len(rows), len(MEASURES))
    trusted, drawn = (rows[c].to_numpy().astype(bool) for c in ("trusted", "drawn"))
    if not trusted.any() or not drawn.any():
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros(0), 0.0)
    edges = np.quantile(values[drawn], np.arange(1, STEPS) / STEPS, axis=0).T
    edges = np.column_stack([edges, np.quantile(values[drawn], (0.95, 0.98), axis=0).T])
    good, unlabelled = _steps(values[trusted], edges), _steps(values[drawn], edges)
    prior = estimated_prior(good, unlabelled) if prior is None else prior
    weights, bias = nonnegative_pu_fit(good, unlabelled, min(0.99, max(0.01, prior)), steps=FIT_STEPS, rate=0.2)
    return QualityModel(edges, weights, bias)
