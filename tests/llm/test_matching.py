"""Benchmark passages, near copies, nearest vectors, URL rules and licence notices, against direct evaluation."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from corpora import ODD_TEXTS, corpus
from pricetide.llm import decontamination, licenses, simhash, topk, url_filter
from pricetide.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_phrases_equal_a_scan_of_all_places(spark):
    passage = "The quick-brown fox, jumps over the lazy dog; then it rests all day"
    texts = ODD_TEXTS + [passage, f"x {passage} y {passage.upper()}", passage[:40], "one", f"{passage[4:]} one"]
    items = [(0, passage), (1, passage), (2, "one"), (3, None), (4, ""), (5, "Of the lazy dog"), (None, "naïve CO")]
    runs = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            runs.setdefault(tuple(words[i:i + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (1_000_000, 15):
        index = decontamination.build_index(corpus(spark, texts))
        assert decontamination.phrase_matches(index, benchmark, words_per_pass=most).filter("not exact").isEmpty()
    rows = decontamination.contamination(corpus(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, hit, found = WORD.findall(lower(texts[r["doc_id"]])), set(), set()
        for n in {len(k) for k in runs}:
            for i in range(len(words) - n + 1):
                if own := runs.get(tuple(words[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        want = (len(words), len(hit), sorted(str(i) for i in found if i is not None))
        assert (r["n_words"], r["n_hit"], r["items"]) == want


def test_near_phrases(spark):
    index = decontamination.build_index(corpus(spark, ["red green blue", "red pale green blue", "blue green red"]))
    benchmark = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    found = decontamination.phrase_matches(index, benchmark, slop=1).select("doc_id", "exact").distinct().collect()
    assert {tuple(r) for r in found} == {(0, True), (1, False)}


def test_shared_prompt_is_searched_once(spark):
    prompt = "answer the question below in one short sentence and explain why it holds"
    items = [(i, f"{prompt} item{i} " + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus(spark, [prompt, f"so {prompt} item3 w3x0", items[7][1], "nothing of this"] * 3)
    searched, _sets = decontamination._stretches(decontamination.build_index(docs), benchmark, 10, 0, 10**6, True)
    assert searched.count() <= 3 * 5
    found = [(r["n_hit"], len(r["items"])) for r in decontamination.contamination(docs, benchmark).orderBy("doc_id").collect()]
    assert found == [(13, 40), (15, 40), (26, 40), (0, 0)] * 3


def test_fingerprints_and_groups(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["Sun", "moon", "star", "sky", "sea", "Ümlaut"], 80)) for _ in range(30)]
    texts = ODD_TEXTS + base + [b.replace("moon", "Moon") for b in base] + [b + " end" for b in base]

    def direct(text: str | None) -> int:
        words = [w for w in re.split("[\x20\x09-\x0D]+", lower(text)) if w]
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(corpus(spark, [*texts, "no id"], [*range(len(texts)), None])).collect()
    prints = np.array([direct(t) for t in texts], np.uint64)
    group = np.arange(len(texts))
    while True:
        new = np.array([group[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
        if (new == group).all():
            break
        group = new
    assert len(rows) == len(texts) + 1
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert r["fingerprint"] & (1 << 64) - 1 == int(prints[r["doc_id"]])
            assert r["component_id"] == group[r["doc_id"]]


def test_crowded_groups_lose_no_link(spark):
    rng = np.random.default_rng(1)
    center = int(rng.integers(0, 1 << 63))
    prints = {center ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (400, 2))}
    rows = spark.createDataFrame(list(enumerate(sorted(prints))), "node long, fingerprint long")
    pairs = simhash.close_pairs(rows, most=50)
    assert pairs.count() < 40 * len(prints)
    found = connected_components(pairs).collect()
    assert len(found) == len(prints) and {r["component"] for r in found} == {0}


def test_components_of_chains(spark):
    pairs = [(i, i + 1) for i in range(20, 60)] + [(5, 5), (7, None), (3, 9), (9, 3), (9, 4)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(20, 61), 20), 3: 3, 9: 3, 4: 3}


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-9, 9, 40)]) for i in range(300)]
    vectors += [(300 + i, v) for i, (_, v) in enumerate(vectors[:40])] + [(400, [3.0, 2.0]), (402, [])]
    odd = [(401, None), (403, [1.0, None]), (404, [float("nan")] * 40), (405, [float("inf")] * 40), (None, [9.0] * 40)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>").repartition(4)
    matrix = np.array([v + [0.0] * (40 - len(v)) for _, v in vectors])
    ids = np.array([i for i, _ in vectors])
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(int(ids[q]), k, int(ids[j]), float(scores[j])) for k, j in enumerate(best, 1)]
    for per_pass in (4096, 3):
        found = topk.nearest(table, table.filter("vec_id % 50 = 0"), per_pass=per_pass).collect()
        assert sorted(map(tuple, found)) == sorted(want)
    assert topk.nearest(table.limit(0), table.limit(0)).collect() == []


@pytest.mark.parametrize("url, want", [
    ("HTTP://A.Example.NET", ("a.example.net", "", None, "allow")),
    ("http://net/", ("net", "/", "net/", "block")),
    ("https://x.example.net/en/7?a=http://b", ("x.example.net", "/en/7", "example.net/en/", "allow")),
    ("http://myexample.com/de/", ("myexample.com", "/de/", None, "allow")),
    ("http://Shop.example.com/de/#x", ("shop.example.com", "/de/", "example.com/de/", "block")),
    ("http://best-casino.example.com/x", ("best-casino.example.com", "/x", None, "block")),
    ("no address", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow"))])
def test_url_rules(spark, url, want):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in url_filter.judged(pages).collect()] == [want] * 2


def test_licence_phrases_and_notices(spark):
    texts = ODD_TEXTS + ["CC BY-NC cc by", "by", "general public license general public license", "All rights",
                         "Licensed under the Apache License, Version 2.0.", "ALL RIGHTS RESERVED",
                         "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    rows = {r["doc_id"]: r for r in licenses.scan(corpus(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        assert (rows[i]["n_words"], [tuple(p) for p in rows[i]["places"]]) == (len(words), places)
        assert 0 <= rows[i]["score"] <= 1
    assert rows[len(texts) - 3]["notices"] == ["apache"] and rows[len(texts) - 1]["notices"] == ["mit"]
    assert licenses.scan(corpus(spark, [])).collect() == []


def test_every_notice_of_a_text_is_found(spark):
    every = " / ".join(n.text for n in licenses.NOTICES)
    three = " / ".join(n.text for n in licenses.NOTICES if n.label in ("apache", "bsd", "cc-by-nc"))
    found = {r["doc_id"]: r["notices"] for r in licenses.scan(corpus(spark, [every, three, "none"] * 2)).collect()}
    assert found[0] == found[3] == sorted({n.label for n in licenses.NOTICES})
    assert found[1] == found[4] == ["apache", "bsd", "cc-by-nc"] and found[2] == []
