"""Finding licence notices in texts with a positional index of their rarest words.

The words of known notices are weighed by how few documents hold them. A notice's
key phrase is looked up by its rarest word. Wherever the phrase is complete, the
notice's words are compared one by one from each place where it could begin. It
counts if enough of its weight is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import coded_words, slices, small_batches

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    label: str
    text: str
    key: str


NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("apache", "you may not use this file except in compliance with the license", "compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license",
           "mozilla public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
LEAST_SHARE = 0.6


def _vocabulary(notices: tuple[Notice, ...], phrases: dict[str, str]) -> list[str]:
    return sorted({w for text in (*phrases, *(n.text for n in notices), *(n.key for n in notices))
                   for w in text.split()})


def word_weights(documents: DataFrame, words: list[str]) -> np.ndarray:
    """The inverse document frequency of each word, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known, begins = _known_words(batch["text"], words)
            at = np.flatnonzero(known >= 0)
            row = np.searchsorted(begins, at, "right") - 1
            pairs = np.unique(row * len(words) + known[at])
            n = np.bincount(pairs % len(words), minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(words))), pa.array(np.append(batch.num_rows, n))], ["word", "n"])

    with small_batches(documents.sparkSession):
        n = dict(documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
                 .collect())
    return np.log((1 + n.get(-1, 0)) / (1 + np.array([n.get(i, 0) for i in range(len(words))]))) + 1e-3


def _known_words(texts: pa.Array, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the texts its place in `words` or -1, and where each text's words begin."""
    distinct, codes, begins = coded_words(texts)
    place = pc.fill_null(pc.index_in(distinct, value_set=pa.array(words, pa.string())), -1).to_numpy()
    return place[codes].astype(np.int64), begins


def _equal_at(known: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words of `text` stand where they would if it began at `begin`; a row per place, none beyond `end`."""
    at = begin[:, None] + np.arange(len(text))
    inside = (at >= 0) & (at < end[:, None])
    return inside & (known[np.where(inside, at, 0)] == text) if len(begin) else np.zeros((0, len(text)), bool)


def scan(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """For each row: doc_id, n_words, `places` (array of struct(word, label) of all phrases, by first word), `notices`
    (labels of the notices found, sorted) and score, the largest share of a notice's weight (0 without a notice).

    Words are runs of letters and digits, A-Z lower-cased. Null and empty texts have none.
    """
    docs = documents.select("doc_id", "text")
    words = _vocabulary(notices, phrases)
    code = {w: i for i, w in enumerate(words)}
    weight = word_weights(documents, words)
    coded = {t: np.array([code[w] for w in t.split()]) for t in
             (*phrases, *(n.text for n in notices), *(n.key for n in notices))}

    def find(known: np.ndarray, end: np.ndarray, by_word: list[np.ndarray], text: str) -> np.ndarray:
        rarest = int(np.argmax(weight[coded[text]]))
        begin = by_word[coded[text][rarest]] - rarest
        return begin[_equal_at(known, begin, end[np.maximum(begin, 0)], coded[text]).all(axis=1)]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known, begins = _known_words(batch["text"], words)
            n, row_of = batch.num_rows, np.repeat(np.arange(batch.num_rows), np.diff(begins))
            end = begins[1:][row_of]
            at = np.flatnonzero(known >= 0)
            at = at[np.argsort(known[at], kind="stable")]
            by_word = np.split(at, np.searchsorted(known[at], np.arange(1, len(words))))

            places = [(begin, label) for phrase, label in phrases.items()
                      for begin in find(known, end, by_word, phrase).tolist()]
            places.sort()
            score, labels = np.zeros(n), [set() for _ in range(n)]
            for notice in notices:
                text = coded[notice.text]
                key = find(known, end, by_word, notice.key)
                # The key phrase may stand anywhere inside the notice.
                for before in range(len(text) - len(coded[notice.key]) + 1 if len(key) else 0):
                    begin = key - before
                    share = _equal_at(known, begin, end[key], text) @ weight[text] / weight[text].sum()
                    ok = (share >= LEAST_SHARE) & (begin >= begins[row_of[key]])
                    for r, s in zip(row_of[key][ok].tolist(), share[ok].tolist()):
                        labels[r].add(notice.label)
                        score[r] = max(score[r], min(1.0, s))
            own = [[] for _ in range(n)]
            for begin, label in places:
                r = int(row_of[begin])
                own[r].append({"word": begin - int(begins[r]), "label": label})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(begins)),
                 pa.array(own, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                 pa.array([sorted(x) for x in labels], pa.list_(pa.string())), pa.array(score)],
                ["doc_id", "n_words", "places", "notices", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(look, f"doc_id {kind}, n_words long, places array<struct<word: long, label: string>>, "
                                 "notices array<string>, score double")
