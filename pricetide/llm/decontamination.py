"""Finding benchmark passages in training texts with a positional inverted index.

`build_index` cuts the corpus into segments of a few megabytes and writes, for
every word of a segment, the places where it occurs. `phrase_matches` then looks
up runs of consecutive benchmark words: it starts from the places of a run's
rarest word, shifts them to where the run would begin, and keeps those that the
lists of the other words confirm, rarest first. Segments are searched apart from
each other, so work and memory per task don't depend on the size of the corpus. A run
that many items share, such as a common prompt, is searched for once; its items are
joined to what was found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.common import coded_words, slices, small_batches, split_words, stored

RUN = 10
#: Benchmark words searched for at once; a larger benchmark takes several passes over the index.
WORDS_PER_PASS = 500_000


def build_index(documents: DataFrame) -> DataFrame:
    """The written index: a row per document and per (segment, word).

    Document rows have doc_id, the place of the document's first word in its segment (`begin`) and `n_words`;
    word is null. Word rows have the word's places in the segment as gaps (`places`, little-endian unsigned
    32-bit). A null or empty text has no words; rows that repeat an id stay apart.
    """
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text")):
            words, codes, begins = coded_words(batch["text"])
            order = np.argsort(codes, kind="stable").astype(np.uint32)
            edges = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(words)))])
            gaps = np.diff(order, prepend=np.uint32(0))
            gaps[edges[:-1]] = order[edges[:-1]]
            places = pa.Array.from_buffers(
                pa.binary(), len(words), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(gaps)])
            n, m = batch.num_rows, len(words)
            segment = pa.array(np.full(n + m, (part << 32) + number))
            yield pa.RecordBatch.from_arrays(
                [segment, pa.concat_arrays([pa.nulls(n, pa.string()), words]),
                 pa.concat_arrays([pa.nulls(n, pa.binary()), places]),
                 pa.concat_arrays([batch["doc_id"], pa.nulls(m, batch["doc_id"].type)]),
                 pa.concat_arrays([pa.array(begins[:-1]), pa.nulls(m, pa.int64())]),
                 pa.concat_arrays([pa.array(np.diff(begins)), pa.nulls(m, pa.int64())])],
                ["segment", "word", "places", "doc_id", "begin", "n_words"])

    with small_batches(documents.sparkSession):
        return stored(docs.mapInArrow(
            index, f"segment long, word string, places binary, doc_id {kind}, begin long, n_words long"),
            "phrase-index")


def _passes(benchmark: DataFrame, run: int, most: int, short_items: bool) -> Iterator[tuple[pa.Table, list[str], np.ndarray]]:
    """Parts of the benchmark of about `most` words: sets of items, distinct words, and a row per distinct run of words.

    A row holds the number of the set of items that have the run, and the run's `run` words, padded with -1. The sets
    are rows of `items` (their number) and item_id, together no more than there are words.
    """
    ids, texts, size = [], [], 0
    id_type = _arrow_type(benchmark, "item_id")

    def runs() -> tuple[pa.Table, list[str], np.ndarray]:
        words, codes, begins = coded_words(pa.array(texts, pa.string()))
        rows = [np.zeros((0, run + 1), np.int64)]
        for item, (a, b) in enumerate(zip(begins, begins[1:])):
            own = codes[a:b]
            if len(own) < run and not short_items:
                continue
            if 0 < len(own) < run:
                own = np.concatenate([own, np.full(run - len(own), -1)])
            if len(own):
                windows = np.lib.stride_tricks.sliding_window_view(own, run)
                rows.append(np.column_stack([windows, np.full(len(windows), item)]))
        # Sorted by words and then item, so that the items of a run lie together.
        rows = np.unique(np.concatenate(rows), axis=0)
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :-1] != rows[:-1, :-1]).any(1)
        at = np.flatnonzero(new)
        sets: dict[bytes, int] = {}
        items = np.ascontiguousarray(rows[:, -1])
        of = [sets.setdefault(items[a:b].tobytes(), len(sets)) for a, b in zip(at, np.append(at[1:], len(rows)))]
        members = [np.frombuffer(key, np.int64) for key in sets]
        listed = pa.table({
            "items": pa.array(np.repeat(np.arange(len(members)), [len(m) for m in members]), pa.int64()),
            "item_id": pa.array(ids, id_type).take(pa.array(np.concatenate([np.zeros(0, np.int64), *members])))})
        return listed, words.to_pylist(), np.column_stack([np.array(of, np.int64), rows[at, :-1]])

    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(split_words(pa.array(texts[-1:], pa.string()))[0])
        if size >= most:
            yield runs()
            ids, texts, size = [], [], 0
    if ids:
        yield runs()


def _search(words: list[str], lists: list[bytes], vocabulary: list[str], runs: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs found in one segment: row of `runs`, place of the first word, whether the words are consecutive."""
    code = {w: i for i, w in enumerate(vocabulary)}
    count = np.zeros(len(vocabulary) + 1, np.int64)
    keys = []
    for w, packed in sorted(zip(map(code.__getitem__, words), lists)):
        places = np.cumsum(np.frombuffer(packed, "<u4").astype(np.int64))
        count[w] = len(places)
        keys.append((w << 34) + places)
    keys = np.concatenate([*keys, [np.iinfo(np.int64).max]])
    first = np.searchsorted(keys, np.arange(len(vocabulary), dtype=np.int64) << 34)
    count[-1] = np.iinfo(np.int64).max  # padding comes last
    terms = runs[:, 1:]
    order = np.argsort(count[terms], axis=1, kind="stable")
    rarest = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
    n = count[rarest]
    run = np.repeat(np.arange(len(runs)), n)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = (keys[first[rarest[run]] + within] & ((1 << 34) - 1)) - order[run, 0]
    exact = np.ones(len(run), bool)
    for k in range(1, terms.shape[1]):
        shift = order[run, k]
        term = terms[run, shift]
        want = (term.astype(np.int64) << 34) + begin + shift
        near = np.searchsorted(keys, want - slop)
        real = term >= 0
        keep = ~real | (keys[near] <= want + slop)
        if slop:
            exact &= ~real | (keys[np.searchsorted(keys, want)] == want)
        run, begin, exact = run[keep], begin[keep], exact[keep]
    return run, begin, exact


def _searcher(sent: Broadcast, slop: int, first_set: int) -> Callable[[pa.Table], pa.Table]:
    def search(segment: pa.Table) -> pa.Table:
        vocabulary, runs = sent.value
        segment = segment.combine_chunks()
        is_doc = pc.is_null(segment["word"])
        docs, words = segment.filter(is_doc).sort_by("begin"), segment.filter(pc.invert(is_doc))
        docs = docs.filter(pc.greater(docs["n_words"], 0))
        begins, lengths = docs["begin"].to_numpy(), docs["n_words"].to_numpy()
        if len(docs) and len(words):
            hit, begin, exact = _search(words["word"].to_pylist(), words["places"].to_pylist(),
                                        vocabulary, runs, slop)
        else:
            hit, begin, exact = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        length = (runs[hit, 1:] >= 0).sum(1)
        row = np.searchsorted(begins, begin, "right") - 1
        inside = (row >= 0) & (begin >= 0)
        inside[inside] &= (begin + length <= begins[row] + lengths[row])[inside]
        row, begin, length, exact, of = (x[inside] for x in (row, begin, length, exact, runs[hit, 0]))
        order = np.lexsort((begin, exact, of, row))
        row, begin, length, exact, of = (x[order] for x in (row, begin, length, exact, of))
        end = begin + length
        new = np.ones(len(row), bool)
        new[1:] = ((row[1:] != row[:-1]) | (of[1:] != of[:-1]) | (exact[1:] != exact[:-1])
                   | (begin[1:] > end[:-1]))
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(row))[:len(at)] - 1
        row, of = row[at], of[at]
        return pa.table({
            "segment": pa.array(np.full(len(at), segment["segment"][0].as_py()), pa.int64()),
            "begin": begins[row] if len(at) else pa.array([], pa.int64()),
            "doc_id": docs["doc_id"].take(pa.array(row)),
            "items": (of + first_set).astype(np.int64),
            "start": begin[at] - begins[row] if len(at) else pa.array([], pa.int64()),
            "n_words": (end[last] - begin[at]).astype(np.int64),
            "exact": exact[at]})

    return search


def _stretches(index: DataFrame, benchmark: DataFrame, run: int, slop: int, words_per_pass: int,
               short_items: bool) -> tuple[DataFrame, DataFrame]:
    """Where benchmark runs occur, by sets of items that share them, and the item_id of each set's members."""
    spark = index.sparkSession
    doc = index.schema["doc_id"].dataType.simpleString()
    schema = f"segment long, begin long, doc_id {doc}, items long, start long, n_words long, exact boolean"
    found = spark.createDataFrame([], schema)
    sets = spark.createDataFrame([], f"items long, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
    n_sets = 0
    for listed, vocabulary, runs in _passes(benchmark, run, words_per_pass, short_items):
        sent = spark.sparkContext.broadcast((vocabulary, runs))
        wanted = spark.createDataFrame([(w,) for w in vocabulary], "word string")

        # A pass has at most WORDS_PER_PASS distinct words and one item's more, a few megabytes.
        needed = index.join(F.broadcast(wanted), "word", "left_semi").select(*index.columns)
        found = found.unionByName(needed.unionByName(index.filter("word is null")).groupBy("segment").applyInArrow(
            _searcher(sent, slop, n_sets), schema))
        sets = sets.unionByName(spark.createDataFrame(listed, sets.schema).withColumn("items", F.col("items") + n_sets))
        n_sets += len(runs)
    return stored(found, "phrase-matches"), sets


def phrase_matches(index: DataFrame, benchmark: DataFrame, run: int = RUN, slop: int = 0,
                   words_per_pass: int = WORDS_PER_PASS, short_items: bool = True) -> DataFrame:
    """Where runs of `run` consecutive words of benchmark items occur in the indexed documents.

    An item of fewer words is one run, or none without `short_items`; one without words has none. Returns segment,
    begin (both name the document's row in the index), doc_id, item_id, start, n_words and exact: one row per item and
    stretch of words matched by runs that the same items share, start counted from the document's first word. With
    `slop`, a run also matches where each of its words lies within that many words of its place beside the rarest one;
    `exact` tells such rows apart.
    """
    found, sets = _stretches(index, benchmark, run, slop, words_per_pass, short_items)
    return found.join(sets, "items").select("segment", "begin", "doc_id", "item_id", "start", "n_words", "exact")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def contamination(documents: DataFrame, benchmark: DataFrame, run: int = RUN) -> DataFrame:
    """How much of each document lies inside benchmark runs: doc_id, n_words, n_hit, and the sorted `items` found."""
    index = build_index(documents)
    spans, sets = _stretches(index, benchmark, run, 0, WORDS_PER_PASS, True)
    docs = index.filter("word is null").select("segment", "begin", "n_words", "doc_id")
    reached = F.max(F.col("start") + F.col("length")).over(
        Window.partitionBy("segment", "begin").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    hits = (spans.withColumnRenamed("n_words", "length").withColumn("reached", F.coalesce(reached, F.lit(0)))
            .withColumn("new", F.greatest(F.lit(0), F.col("start") + F.col("length")
                                          - F.greatest("start", "reached")))
            .groupBy("segment", "begin")
            .agg(F.sum("new").alias("n_hit"), F.collect_set("items").alias("sets")))
    named = (hits.select("segment", "begin", F.explode("sets").alias("items")).join(sets, "items")
             .groupBy("segment", "begin").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    hits = hits.drop("sets").join(named, ["segment", "begin"]).withColumn("found", F.lit(True))
    # Texts without words share their place with the next text, so only texts with words take hits.
    joined = docs.join(hits, ["segment", "begin"], "left")
    real = F.col("found") & (F.col("n_words") > 0)
    return joined.select("doc_id", "n_words", F.when(real, F.col("n_hit")).otherwise(F.lit(0)).alias("n_hit"),
                         F.when(real, F.array_sort("items")).otherwise(F.array().cast("array<string>"))
                         .alias("items"))
