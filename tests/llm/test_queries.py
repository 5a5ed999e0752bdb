"""What the ready-made queries return, against plain Python over whole tables, and over empty ones."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import plain_python
from pricetide.llm import queries


@pytest.fixture(scope="module")
def tables(spark, odd) -> dict[str, list[dict]]:
    return {t: [r.asDict() for r in spark.read.parquet(f"{odd}/{t}.parquet").collect()]
            for t in ("documents", "benchmark", "pages", "embeddings", "labels")}


def results(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_packed_sequences(spark, odd, tables, tokenizer):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer).encode_batch([d["text"] or "" for d in tables["documents"]],
                                                          add_special_tokens=False)
    ids = {d["doc_id"]: np.array([*e.ids, 1], "<u4") for d, e in zip(tables["documents"], encoded)}
    rows = queries.packed_sequences(spark, odd).collect()
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))


def test_training_order(spark, odd):
    rows = queries.shuffled_training_order(spark, odd).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows))) and len(rows) > 100


def test_benchmark_contamination(spark, odd, tables):
    windows = {}
    for item in tables["benchmark"]:
        w = plain_python.words(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item["item_id"]))
    lengths, want = {len(w) for w in windows}, Counter()
    for d in tables["documents"]:
        w, hit, items = plain_python.words(d["text"]), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        want[d["doc_id"], len(w), len(hit), len(items), plain_python.sha(",".join(sorted(items))), bool(hit)] += 1
    assert results(queries.benchmark_contamination(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                   "contaminated") == want


def test_secret_spans(spark, odd, tables):
    assign = re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)")
    want = Counter()
    for d in tables["documents"]:
        text = d["text"] or ""
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(s[1] for s in spans)
        want[d["doc_id"], kinds[0], kinds[1], kinds[2], plain_python.sha(",".join(s[2] for s in sorted(spans)))] += 1
    assert results(queries.secret_spans(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_nearest_vectors(spark, odd, tables):
    rows = [(r["vec_id"], [math.floor(256 * float(x)) for x in r["embedding"]]) for r in tables["embeddings"]
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    width = max(len(v) for _, v in rows)
    ids, matrix = np.array([i for i, _ in rows]), np.array([v + [0] * (width - len(v)) for _, v in rows], np.int64)
    want = Counter()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[q])[:5]
        want.update((int(ids[q]), rank, i, -s) for rank, (s, i) in enumerate(best, 1))
    assert results(queries.nearest_vectors(spark, odd), "query_id", "rank", "vec_id", "score") == want


def test_judged_urls(spark, odd, tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = {r["page_id"]: r for r in queries.judged_urls(spark, odd).collect()}
    assert len(got) == len(tables["pages"])
    for page in tables["pages"]:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (found[1].translate(plain_python.CAPITALS), found[2]) if found else ("", "")
        fits = [r for r in rules if (host == (own := r.split("/")[0]) or host.endswith(f".{own}"))
                and path.startswith(r[len(own):])]
        rule = max(fits, key=len, default=None)
        row = got[page["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == rules[rule] if rule else row["verdict"] in ("allow", "block")


def test_near_duplicate_documents(spark, odd, tables):
    ids, prints = [], []
    for d in sorted(tables["documents"], key=lambda d: d["doc_id"]):
        w = re.findall(r"[^\x20\x09-\x0D]+", (d["text"] or "").translate(plain_python.CAPITALS))
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        bits = sum((np.array([h >> b & 1 for b in range(64)]) for h in
                    (xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles)), np.zeros(64, int))
        ids.append(d["doc_id"])
        prints.append(sum(1 << b for b in range(64) if 2 * bits[b] > len(shingles)))
    prints_np, group = np.array(prints, np.uint64), np.arange(len(ids))
    for i in range(len(ids)):
        near = np.flatnonzero(np.bitwise_count(prints_np ^ prints_np[i]) <= 4)
        touched = np.isin(group, group[near])
        group[touched] = group[near].min()
    want = Counter((d, f"{p:016x}", ids[g]) for d, p, g in zip(ids, prints, group))
    assert results(queries.near_duplicate_documents(spark, odd), "doc_id", "fingerprint", "component_id") == want


def test_license_notices(spark, odd, tables):
    phrases, want = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}, Counter()
    for d in tables["documents"]:
        w = plain_python.words(d["text"])
        at = [(i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i:i + len(p)]) == p]
        places = [i for i, _ in at]
        want[d["doc_id"], len(w), len(at), min(places, default=None), max(places, default=None),
             ",".join(sorted({label for _, label in at}))] += 1
    assert results(queries.license_notices(spark, odd), "doc_id", "n_words", "n_base", "first_word", "last_word",
                   "base_labels") == want


@pytest.mark.parametrize("query, threshold", [("toxicity_scores", 0.5), ("quality_scores", 0.3)])
def test_scores(spark, odd, tables, query, threshold):
    rows = getattr(queries, query)(spark, odd).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(d["doc_id"] for d in tables["documents"])
    assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1
               and r["predicted"] == (r["score"] >= threshold) for r in rows)


def test_manifest_and_sample(spark, odd, tables):
    docs = tables["documents"]
    changed = {d["doc_id"]: d["text"].replace("\n", "") for d in docs
               if d["text"] is not None and zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0}
    want = plain_python.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "source", changed)
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.manifest_proofs(spark, odd).collect()} == want
    want = plain_python.importance([(d["doc_id"], d["text"]) for d in docs], [b["text"] for b in tables["benchmark"]], 2024, 1,
                            10_000, 20, 10)
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.importance_sample(spark, odd).collect()} == want


def test_pseudonymized_documents(spark, odd, tables):
    new = {r["doc_id"]: r["text"] for r in queries.pseudonymized_documents(spark, odd).collect()}
    assert len(new) == len(tables["documents"])
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+")
    for d in tables["documents"]:
        text = d["text"]
        assert (new[d["doc_id"]] is None) == (text is None)
        assert all(m.endswith("@example.invalid") for m in mail.findall(new[d["doc_id"]] or ""))
        if text and not re.search("[0-9@]", text):
            assert new[d["doc_id"]] == text


QUERIES = ("shuffled_training_order", "packed_sequences", "benchmark_contamination", "toxicity_scores", "secret_spans",
           "nearest_vectors", "judged_urls", "near_duplicate_documents", "license_notices", "pseudonymized_documents",
           "quality_scores", "importance_sample", "manifest_proofs")


def test_empty_tables(spark, odd, tmp_path):
    for t in ("documents", "benchmark", "pages", "embeddings", "labels"):
        spark.read.parquet(f"{odd}/{t}.parquet").limit(0).write.parquet(f"{tmp_path}/{t}.parquet")
    for query in QUERIES:
        assert getattr(queries, query)(spark, str(tmp_path)).isEmpty(), query
