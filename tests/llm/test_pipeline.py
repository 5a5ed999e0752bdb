"""The stages in order: each keeps the columns, and its decisions hold in what the next one gets."""

from __future__ import annotations

import corpus_pipeline
from corpora import corpus
from pricetide.llm import decontamination, simhash
from pricetide.llm.common import stored


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(0, "yes"), (1, "the answer"), (2, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = corpus(spark, ["yes yes yes yes yes yes yes yes yes yes yes", "so the answer is yes", f"see {passage}", "no"])
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in left.select("doc_id").collect()) == [0, 1, 3]


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], odd), "test-stage"))
    *_, distinct, clean, private, packed = kept
    assert all(d.columns == columns for d in kept[:-1])
    assert simhash.near_duplicates(distinct).filter("doc_id <> component_id").isEmpty()
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    assert decontamination.phrase_matches(decontamination.build_index(clean), benchmark).isEmpty()
    assert private.filter("text like '%@mail%'").isEmpty()
    assert 800 < private.count() == clean.count() == packed.select("doc_id").distinct().count()
    assert packed.filter("ids is null or length(ids) <> 4 * length").isEmpty()
