"""Tokenizing, packing and training order, against the tokenizer itself and the written bytes."""

from __future__ import annotations

import glob
import zlib

import numpy as np
import pytest

from corpora import ODD_TEXTS, corpus
from pricetide.llm import packing, training_order
from pricetide.llm.tokens import TokenIds


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[str | None]:
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()
    return ODD_TEXTS + [r["text"] for r in rows]


def plain_ids(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids + [1] for e in Tokenizer.from_file(tokenizer).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


def test_cached_ids_equal_the_tokenizers(tokenizer, texts):
    cached = TokenIds(tokenizer)
    for text, want in zip(texts, plain_ids(tokenizer, texts)):
        assert np.frombuffer(cached.of(text), "<u4").tolist() == want[:-1], repr(text)[:80]


def test_cached_ids_of_letters_before_punctuation(tokenizer):
    texts = [f"a{chr(c)}{end}" for c in range(0x250) if chr(c).isalpha() for end in (".", "!?", "", "'s")]
    cached = TokenIds(tokenizer)
    for text, want in zip(texts, plain_ids(tokenizer, texts)):
        assert np.frombuffer(cached.of(text), "<u4").tolist() == want[:-1], text


def test_packing_places_every_token_once(spark, tokenizer, texts):
    want = dict(enumerate(plain_ids(tokenizer, texts)))
    rows = packing.packed_documents(corpus(spark, texts), tokenizer).collect()
    left = {i: len(w) for i, w in want.items()}
    sequences = {}
    for r in rows:
        own = want[r["doc_id"]]
        piece = own[r["start"]:r["start"] + r["length"]]
        assert len(piece) == r["length"] and len(own) == r["doc_tokens"]
        assert np.array(piece, "<u4").tobytes() == r["ids"]
        left[r["doc_id"]] -= r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert not any(left.values())
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 2048
    assert sum(map(len, want.values())) > 0.97 * 2048 * len(sequences)


def test_packing_of_nothing(spark, tokenizer):
    assert packing.packed_documents(corpus(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize("counts", [{1: 5000}, {2048: 3}, {1040: 7, 16: 1}, {688: 90, 2048: 1, 672: 33, 3: 2}])
def test_plan_uses_every_piece_once(counts):
    used, filled = dict.fromkeys(counts, 0), 0
    for share in packing.plan(counts):
        assert share.first_rank == used[share.size]
        used[share.size] += share.repeats * share.per_sequence
        filled = max(filled, share.first_sequence + share.repeats)
    assert used == counts


def test_permutation_is_one():
    for n in (1, 2, 3, 64, 1000, 4097):
        once = training_order.permuted(np.arange(n), n, 7)
        assert sorted(once) == list(range(n))
    assert (once != training_order.permuted(np.arange(n), n, 8)).any()


def test_shards_hold_every_token_in_slot_order(spark, tokenizer, texts, tmp_path):
    path = str(tmp_path / "shards")
    rows = training_order.training_order(corpus(spark, texts), tokenizer, path, key=3, length=256,
                                         per_shard=700).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    shards = [open(f, "rb").read() for f in sorted(glob.glob(f"{path}/part-*"))]
    counts = np.zeros(1 << 16, np.int64)
    for r in rows:
        record = shards[r["shard"]][r["byte_offset"]:r["byte_offset"] + 512]
        assert r["shard"] == r["slot"] // 700 and zlib.crc32(record) == r["ids_crc32"]
        counts += np.bincount(np.frombuffer(record, "<u2")[:r["n_tokens"]], minlength=1 << 16)
    want = np.bincount([i for ids in plain_ids(tokenizer, texts) for i in ids], minlength=1 << 16)
    assert (counts == want).all()


def test_training_order_of_nothing(spark, tokenizer, tmp_path):
    assert training_order.training_order(corpus(spark, []), tokenizer, str(tmp_path / "none"), 1).collect() == []
