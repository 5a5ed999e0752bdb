"""From raw documents to packed training sequences, one written table after each stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, personal data becomes pseudonyms, and the rest is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import decontamination, packing, pii, simhash, toxicity
from pricetide.llm.common import stored
from pricetide.llm.queries import PSEUDONYM_KEY, held_out, tokenizer_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return docs.filter(model.score(F.col("text")) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id stay."""
    copies = (simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no run of ten consecutive words of a benchmark item."""
    found = decontamination.phrase_matches(decontamination.build_index(docs),
                                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"), short_items=False)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data in their texts replaced."""
    return pii.pseudonymize(docs, PSEUDONYM_KEY)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids of each piece of each document, and where they lie in which sequence."""
    return packing.packed_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal data", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
