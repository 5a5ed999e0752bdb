"""Importance resampling, quality scores and manifests, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

import plain_python
from corpora import ODD_TEXTS, corpus
from pricetide.llm import importance, merkle, quality
from pricetide.llm.pu_learning import estimated_prior


def _sentences(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["river", "Stone", "café", "42", "light", "house", "über", "green", "walks", "slowly", "the", "a", "of"]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) + rng.choice([".", "!\n", ""]) for _ in range(n)]


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling(spark, most_words):
    texts = ODD_TEXTS + _sentences(200, 1) * 2
    target = _sentences(20, 2) + [None, ""]
    got = importance.resampled(corpus(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), 7,
                               most_words, 97, 5, 25)
    want = plain_python.importance(list(enumerate(texts)), target, 7, most_words, 97, 5, 25)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want


def test_resampling_without_documents_or_ids(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    assert importance.resampled(corpus(spark, ["x"]).limit(0), target, 7).isEmpty()
    rows = importance.resampled(corpus(spark, ["a b", "a b"], [None, None]), target.limit(0), 7, least_words=1,
                                percent=100).collect()
    assert [(r["score"], r["rank"]) for r in rows] == [(None, None)] * 2


def test_checksums_of_joined_strings():
    parts = [b"", b"a", b"river", "über".encode(), bytes(5000)]
    pairs = [(a, b) for a in parts for b in parts]
    joined = importance.joined_checksums(np.array([zlib.crc32(a) for a, _ in pairs]),
                                         np.array([zlib.crc32(b) for _, b in pairs]),
                                         np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("levels, stretch, rows", [(7, 3 ** 9, 300), (1, 3, 100), (2, 27, 700)])
def test_manifest(spark, monkeypatch, levels, stretch, rows):
    for name, value in {"LEVELS": levels, "BLOCK": 3 ** levels, "STRETCH": stretch}.items():
        monkeypatch.setattr(merkle, name, value)
    rng = random.Random(rows)
    groups = ["hot"] * 20 + [None, "", "Ä", "z", *(f"small {i}" for i in range(12))]
    table = [{"doc_id": i * 7, "text": t, "source": rng.choice(groups), "n": rng.choice([None, i])}
             for i, t in enumerate((ODD_TEXTS + _sentences(rows, 3))[:rows])]
    docs = spark.createDataFrame([tuple(r.values()) for r in table], "doc_id long, text string, source string, n long")
    changed = {r["doc_id"]: r["text"].replace("e", "") for r in table if r["text"]}
    got = merkle.checked(docs, ["doc_id", "text", "n"], "source", {"text": merkle.F.replace(
        "text", merkle.F.lit("e"), merkle.F.lit(""))})
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == plain_python.manifest(
        table, ["doc_id", "text", "n"], "source", changed)


def test_manifest_of_repeated_and_missing_rows(spark):
    docs = corpus(spark, ["same", "same", None, "x"], [1, 1, None, None])
    rows = merkle.checked(docs, ["doc_id", "text"], "word", {}).collect()
    assert len(rows) == 4 and all(r["verified"] for r in rows) and len({r["root"] for r in rows}) == 1
    assert merkle.checked(docs.limit(0), ["text"], "word", {}).isEmpty()


def test_a_task_fetches_only_what_it_lacks():
    assert merkle.missing_nodes({0: (0, 8)}, {0: 9}) == []
    assert merkle.missing_nodes({0: (3, 5)}, {0: 10}) == [(0, 1, 0), (0, 1, 2), (0, 2, 1)]
    assert merkle.missing_nodes({0: (4, 4)}, {0: 5}) == [(0, 0, 3), (0, 1, 0)]


def test_quality_of_texts_never_seen(spark):
    good = [t for t in _sentences(4000, 4) if len(t) > 40]
    bad = [" ".join(w + "$$#" for w in t.split()) for t in good[:600]] + [t.upper() for t in good[600:1200]]
    texts = good + bad
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(0, len(good), 3)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scores = model.score_texts(quality.pa.array(texts))
    assert (scores[:len(good)] >= 0.5).mean() > 0.97 and (scores[len(good):] < 0.5).mean() > 0.8
    odd = model.score_texts(quality.pa.array(ODD_TEXTS))
    assert len(odd) == len(ODD_TEXTS) and ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1]
    for empty in (quality.fit(docs, labels.limit(0)), quality.fit(docs.limit(0), labels)):
        assert empty.score_texts(quality.pa.array(["x"])).tolist() == [0.5]


def test_share_of_a_class_among_unlabelled_rows():
    rng = np.random.default_rng(5)
    members, others = rng.random((3000, 4)) < [0.9, 0.8, 0.3, 0.5], rng.random((3000, 4)) < [0.1, 0.1, 0.4, 0.5]
    for share in (0.1, 0.5, 0.9):
        n = int(1500 * share)
        mixed = np.concatenate([members[1500:1500 + n], others[:1500 - n]])
        assert abs(estimated_prior(members[:1500], rng.permutation(mixed)) - share) < 0.08
