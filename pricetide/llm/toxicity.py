"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few toxic texts are ever confirmed, and nobody confirms the clean ones, so the
classifier learns from positives and unlabelled text: the risk of calling
unlabelled text clean is corrected by the share of toxic text expected in it,
and kept from going negative (non-negative positive-unlabelled learning). A text
is described by which of a few hundred telling words, and openings of words in
languages that inflect them, occur in it. Examples are a bounded sample; scoring
reads every whole text.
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

from pricetide.llm.common import coded_words, slices, small_batches, stored
from pricetide.llm.pu_learning import estimated_prior, nonnegative_pu_fit

MOST_POSITIVE = 20_000
MOST_UNLABELLED = 20_000
TELLING_WORDS = 300
OPENINGS = (4, 5, 6, 7)  # letters; an opening is written with a ~ behind it
LEAST_LIFT = 7.0  # standard errors between a telling word's shares in toxic and in other examples
DEFAULT_PRIOR = 0.1
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ToxicityModel:
    """`words` and their weights; a text's logit is `bias` plus the weights of the words that occur in it."""

    words: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        row, word = present(texts, self.words)
        logit = self.bias + np.bincount(row, self.weights[word], len(texts))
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


def _openings(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For each length, which words are longer, and their openings."""
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in OPENINGS:
        longer = np.flatnonzero(size > n)
        yield longer, pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.take(pa.array(longer)), 0, n), "~", "")


def present(texts: pa.Array, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, entry of `words`) that occurs, once."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    distinct, codes, begins = coded_words(texts)
    telling = pa.array(words, pa.string())

    def place(found: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(found, value_set=telling), -1).to_numpy()

    known = np.full((len(distinct), 1 + len(OPENINGS)), -1)
    known[:, 0] = place(distinct)
    for k, (longer, opening) in enumerate(_openings(distinct), 1):
        known[longer, k] = place(opening)
    where = np.flatnonzero((known >= 0).any(axis=1)[codes])
    row = np.searchsorted(begins, where, "right") - 1
    entry = known[codes[where]]
    pairs = np.unique((row[:, None] * len(words) + entry)[entry >= 0])
    return pairs // len(words), pairs % len(words)


def _word_counts(examples: DataFrame) -> DataFrame:
    """word or opening, and in how many toxic and other examples it occurs."""

    def counted(words: pa.Array, row: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> pa.RecordBatch:
        coded = words.dictionary_encode()
        n = max(1, len(coded.dictionary))
        pairs = np.unique(row * n + coded.indices.to_numpy(zero_copy_only=False)[word])
        marked = toxic[pairs // n]
        both = [pa.array(np.bincount(pairs[marked == k] % n, minlength=len(coded.dictionary))) for k in (True, False)]
        return pa.RecordBatch.from_arrays([coded.dictionary, *both], ["word", "toxic", "other"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, codes, begins = coded_words(batch["text"])
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            pairs = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(begins)) * max(1, len(words)) + codes)
            row, word = pairs // max(1, len(words)), pairs % max(1, len(words))
            yield counted(words, row, word, toxic)
            place = np.empty(len(words), np.int64)
            for longer, opening in _openings(words):
                place[:] = -1
                place[longer] = np.arange(len(longer))
                at = place[word]
                yield counted(opening, row[at >= 0], at[at >= 0], toxic)

    return (examples.select("text", "toxic").mapInArrow(count, "word string, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _examples(documents: DataFrame, labels: DataFrame, usable: Column, most_positive: int,
              most_unlabelled: int) -> DataFrame:
    """text, toxic, labelled and drawn (for the unlabelled sample): one row for all copies of a text with one label.

    Copies have the same words in the same order; case and what separates the words don't count.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("_label"))
    n_toxic = known.filter("_label = 1").count()
    n_all = documents.filter(usable).count()

    def share(most: int, n: int) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, most / max(1, n)) * (1 << 30))

    picked = (documents.filter(usable).select("doc_id").join(known, "doc_id", "left")
              .select("doc_id", F.coalesce(F.col("_label") == 1, F.lit(False)).alias("toxic"),
                      F.col("_label").isNotNull().alias("labelled"),
                      share(most_positive, n_toxic).alias("kept"), share(most_unlabelled, n_all).alias("drawn"))
              .filter(F.col("drawn") | (F.col("toxic") & F.col("kept"))).dropDuplicates(["doc_id"]).drop("kept"))
    # About most_positive + most_unlabelled ids at most, so no text has to move to meet them.
    return (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy(F.sha2(F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), NO_WORD, " "))
                            .cast("binary"), 256).alias("words"), "toxic", "labelled")
            .agg(F.first("text").alias("text"), F.max("drawn").alias("drawn"))
            .select("text", "toxic", "labelled", "drawn"))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
        most_positive: int = MOST_POSITIVE, most_unlabelled: int = MOST_UNLABELLED,
        telling_words: int = TELLING_WORDS, prior: float | None = None) -> ToxicityModel:
    """Learns from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    `usable` is a condition on doc_id; documents that fail it are neither examples nor counted. At most about
    `most_positive` and `most_unlabelled` texts are read, chosen by a hash of their id. `prior` is the toxic share
    of all text; left out, it is that of the labelled texts, or estimated where only toxic ones are labelled. Without a
    toxic example every text gets a low score.
    """
    examples = stored(_examples(documents, labels, F.lit(True) if usable is None else usable,
                                most_positive, most_unlabelled), "toxicity-examples")
    n = {(r["toxic"], r["labelled"], r["drawn"]): r["count"]
         for r in examples.groupBy("toxic", "labelled", "drawn").count().collect()}
    n1, n0 = (sum(v for k, v in n.items() if k[0] == toxic) for toxic in (True, False))
    if not n1 or not n0:
        return ToxicityModel((), np.zeros(0), float(np.log(DEFAULT_PRIOR / (1 - DEFAULT_PRIOR))))
    with small_batches(documents.sparkSession):
        both = (F.col("toxic") + F.col("other")) / (n1 + n0)
        lift = ((F.col("toxic") / n1 - F.col("other") / n0)
                / F.sqrt(both * (1 - both) * (1 / n1 + 1 / n0) + 1e-12))
        top = (_word_counts(examples).filter("toxic >= 3").withColumn("lift", lift).filter(F.col("lift") > LEAST_LIFT)
               .orderBy(F.desc("lift"), F.length("word"), "word").limit(4 * telling_words))
        alike = {}  # of openings that occur in the same examples, the shortest says enough
        for r in top.collect():
            alike.setdefault((r["word"][:min(OPENINGS)], r["toxic"], r["other"]), r["word"])
        words = tuple(alike.values())[:telling_words]

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                row, word = present(batch["text"], words)
                edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(edges), pa.array(word, pa.int32()))
                yield pa.RecordBatch.from_arrays([found, batch["toxic"], batch["drawn"]], ["found", "toxic", "drawn"])

        rows = examples.select("text", "toxic", "drawn").mapInArrow(
            describe, "found array<int>, toxic boolean, drawn boolean").toArrow()
    x = np.zeros((len(rows), len(words)), np.float32)
    for i, found in enumerate(rows["found"].to_pylist()):
        x[i, found] = 1
    positive, unlabelled = x[rows["toxic"].to_numpy()], x[rows["drawn"].to_numpy()]
    if prior is None:
        labelled = {toxic: sum(v for k, v in n.items() if k == (toxic, True, True)) for toxic in (True, False)}
        prior = (labelled[True] / sum(labelled.values()) if labelled[False]
                 else estimated_prior(positive, unlabelled))
    weights, bias = nonnegative_pu_fit(positive, unlabelled, min(0.5, max(0.001, prior)))
    return ToxicityModel(words, weights, bias)
