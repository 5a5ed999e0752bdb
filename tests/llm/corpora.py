"""Small corpora with the rows that real ones surprise with; all texts are made up for the tests."""

from __future__ import annotations

#: Columns whose names operators use for themselves.
CLASHING = ("ids", "start", "length", "size", "rank", "part", "segment", "begin", "word", "score", "fingerprint",
            "node", "component", "toxic", "n", "found")


def corpus(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """documents with a row per text, and a null column under each clashing name."""
    ids = list(range(len(texts))) if ids is None else ids
    extra = "".join(f", {c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *[None] * len(CLASHING)) for i, t in zip(ids, texts)],
                                 f"doc_id long, text string{extra}").repartition(3)


ODD_TEXTS = [None, "", " \n\t ", "one", "It's ÉTÉ, naïve co-op!! 12,5 <|endoftext|> \U0001F600", "a b c d",
             "same words in the same order here", "same words in the same order here", "word " * 30_000,
             "don't 'quote' x'll ΣΑΣ İstanbul é", "Ünïcödé ***junk*** &&& a.b,c"]
