"""Named queries over a folder of Parquet tables: documents, labels, benchmark, embeddings and pages.

Each applies one operator with production settings to its whole table.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (decontamination, importance, licenses, merkle, packing, pii, quality, secrets, simhash, topk,
                           toxicity, training_order, url_filter)
from pricetide.session import new_work_dir

#: Shared by everyone who must be able to link pseudonyms. Without one, those of each process stand alone.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def shuffled_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token shards in a shuffled order and returns where each sequence lies."""
    return training_order.training_order(_table(spark, sf_dir, "documents"), tokenizer_path(),
                                         new_work_dir(spark, "training-order"), key=20_240_301)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.packed_documents(_table(spark, sf_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in runs of ten benchmark words, and of which items."""
    found = decontamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, by a classifier that never saw the held-out fifth."""
    documents = _table(spark, sf_dir, "documents")
    model = toxicity.fit(documents, _table(spark, sf_dir, "labels"), ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in each document: known formats, and strings that look random."""
    found = _table(spark, sf_dir, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda m: m["kind"] != "entropy")
    return found.select("doc_id", *map(number, secrets.KNOWN),
                        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, over components times 256."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256)))
        .alias("vector"))
    found = topk.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
    return found.withColumn("score", F.col("score").cast("long"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which site rule."""
    return url_filter.judged(_table(spark, sf_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, F.lit("0")).alias("fingerprint"),
                        "component_id")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan(_table(spark, sf_dir, "documents"))
    base = F.array_distinct("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"), "score")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pii.pseudonymize(_table(spark, sf_dir, "documents"), PSEUDONYM_KEY)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, by a classifier that never saw the held-out fifth."""
    documents = _table(spark, sf_dir, "documents")
    model = quality.fit(documents, _table(spark, sf_dir, "labels"), ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of them that is drawn by it."""
    return importance.resampled(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), seed=2024)


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof in the manifest of all, and whether it still holds after a copy that lost the line feeds
    of about half the texts."""
    documents = _table(spark, sf_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.checked(documents, ["doc_id", "source", "lang", "n_chars", "text"], "source", {"text": copied})
