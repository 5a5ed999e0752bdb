"""Plain Python versions of what the corpus queries return, text by text."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def importance(documents: list[tuple], target: list[str], seed: int, most_words: int, buckets: int, least_words: int,
               percent: int) -> dict:
    """doc_id -> n_features, weight, score, rank."""
    def features(text: str | None) -> list[int]:
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, most_words + 1)
                for i in range(len(w) - n + 1)]

    raw = Counter(b for _, text in documents for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    s, t = sum(raw.values()), sum(wanted.values())
    rows = {}
    for doc_id, text in documents:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((raw[b] + 1) * (t + buckets)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha(f"{seed}:{doc_id}")[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    can_win = sorted((-rows[d][2], d) for d, text in documents if len(words(text)) >= least_words)
    for rank, (_, d) in enumerate(can_win[:len(can_win) * percent // 100], 1):
        rows[d][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def manifest(rows: list[dict], columns: list[str], group: str, changed: dict) -> dict:
    """doc_id -> leaf, subroot, root, proof_sha256, folded_root, verified; `changed` has other texts by doc_id."""
    def leaf(row: dict) -> str:
        values = [None if row[c] is None else str(row[c]) for c in columns]
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    def grow(nodes: list[str], above: list[list]) -> str:
        """`above` has, per node, the (left, right) siblings level by level; returns the root."""
        members = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            groups = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
            for g in groups:
                for i in g:
                    for m in members[i]:
                        above[m].append(("".join(nodes[j] for j in g if j < i), "".join(nodes[j] for j in g if j > i)))
            members = [[m for i in g for m in members[i]] for g in groups]
            nodes = [sha("".join(nodes[i] for i in g)) for g in groups]
        return nodes[0]

    groups = {}
    for row in sorted(rows, key=lambda r: (r[group] is not None, (r[group] or "").encode(), r["doc_id"])):
        groups.setdefault(row[group], []).append(row)
    inner = {g: [[] for _ in own] for g, own in groups.items()}
    subroots = {g: grow([leaf(r) for r in own], inner[g]) for g, own in groups.items()}
    outer = [[] for _ in groups]
    root = grow(list(subroots.values()), outer)
    out = {}
    for g, upper in zip(groups, outer):
        for row, lower in zip(groups[g], inner[g]):
            folded = leaf(row | {"text": changed.get(row["doc_id"], row["text"])})
            for left, right in lower + upper:
                folded = sha(left + folded + right)
            out[row["doc_id"]] = (leaf(row), subroots[g], root, sha("".join(a + b for a, b in lower + upper)), folded,
                                  folded == root)
    return out
