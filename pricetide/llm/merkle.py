"""A manifest of a dataset that proves, row by row, what it contained.

Every row is hashed, the hashes of each group of rows form a tree, and the roots of
these trees form another one. Trees grow by blocks: a block of a few thousand
neighbours is folded inside one row of Spark's, then the tops of the blocks are, so
that no task ever holds a whole group. To check rows, each task takes a stretch of
leaves, lists the few nodes that it can neither hash from its own leaves nor spare,
fetches these once, and works out every proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.common import stored
from pricetide.operators.keys import assign_keys

FAN = 3  # children of a node
LEVELS = 7  # folded at once
BLOCK = FAN ** LEVELS
#: Leaves checked by one task at a time, at most three times as many; a power of FAN and a multiple of BLOCK.
STRETCH = FAN ** 9
#: The tree of the groups' roots; the groups' own trees are numbered from 0.
TOP = -1


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row as 64 hex digits: each value's byte count, a colon and the value as text; - for null."""
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def _folded(nodes: Column, width: Column) -> Column:
    """All levels above a block of nodes, itself first: up to its tree's root, or LEVELS high in a wider tree."""
    height = sum((width > FAN ** k).cast("int") for k in range(LEVELS))

    def above(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")),
                           lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, FAN), "").cast("binary"), 256))

    return F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), F.array(nodes),
                       lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1))))


def _grown(leaves: DataFrame, keep_leaves: bool) -> tuple[DataFrame, DataFrame]:
    """Inner nodes (tree, level, place, digest) and roots (tree, digest) of trees given as tree, place, digest, width.

    Nodes below the first LEVELS levels are left out unless `keep_leaves`; who has the leaves can hash them again.
    """
    nodes, roots, level = None, None, 0
    while True:
        blocks = (leaves.groupBy("tree", "width", F.floor(F.col("place") / BLOCK).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("found"))
                  .select("tree", "width", "block", _folded(F.col("found.digest"), F.col("width")).alias("levels")))
        if level or keep_leaves:
            blocks = stored(blocks, "merkle-blocks")
            kept = (blocks.select("tree", "block", F.posexplode("levels").alias("up", "digests"))
                    .select("tree", "block", "up", F.posexplode("digests").alias("at", "digest"))
                    .filter(F.col("up") < LEVELS)  # the next round keeps the tops
                    .select("tree", (F.col("up") + level).alias("level"),
                            (F.col("block") * F.pow(F.lit(FAN), LEVELS - F.col("up")).cast("long") + F.col("at"))
                            .alias("place"), "digest"))
            nodes = kept if nodes is None else nodes.unionByName(kept)
        tops = blocks.select("tree", "width", F.col("block").alias("place"),
                             F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        if not (level or keep_leaves):
            tops = stored(tops, "merkle-blocks")
        done = tops.filter(F.col("width") <= BLOCK).select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        leaves = tops.filter(F.col("width") > BLOCK).withColumn("width", F.ceil(F.col("width") / BLOCK))
        level += LEVELS
        if leaves.isEmpty():
            if nodes is None:
                nodes = leaves.select("tree", F.lit(level).alias("level"), "place", "digest")
            return nodes, roots


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def missing_nodes(known: dict[int, tuple[int, int]], widths: dict[int, int]) -> list[tuple[int, int, int]]:
    """The fewest nodes (tree, level, place) from which, with its own leaves, a task can work out all proofs.

    `known` has the first and last leaf of each tree that the task holds without gaps, `widths` the trees' leaves.
    """
    out = []
    for tree, (first, last) in known.items():
        width, level = widths[tree], 0
        while width > 1:
            begin, end = first // FAN * FAN, min(width, (last // FAN + 1) * FAN)
            out += [(tree, level, place) for place in (*range(begin, first), *range(last + 1, end))]
            first, last, width, level = first // FAN, last // FAN, -(-width // FAN), level + 1
    return out


class _Trees:
    """The nodes that a task knows, and the way from each to the root of all trees."""

    def __init__(self, nodes: dict[tuple[int, int, int], str], widths: dict[int, int]):
        self.nodes, self.widths, self.ways = nodes, widths, {}

    def fold(self, tree: int, places: Iterable[int]) -> str:
        """Hashes all nodes above `places`, sorted leaves of one tree; returns its root."""
        width, level = self.widths[tree], 0
        while width > 1:
            places = list(dict.fromkeys(p // FAN for p in places))
            for p in places:
                self.nodes[tree, level + 1, p] = _digest("".join(
                    self.nodes[tree, level, c] for c in range(p * FAN, min(width, (p + 1) * FAN))))
            width, level = -(-width // FAN), level + 1
        return self.nodes[tree, level, 0]

    def way(self, tree: int, level: int, place: int, width: int) -> tuple | None:
        """(digests on the left, on the right, way of the parent) of a node; None for the root of all."""
        if width == 1:
            return None if tree == TOP else self.way(TOP, 0, tree, self.widths[TOP])
        key = tree, level, place
        if key not in self.ways:
            begin = place // FAN * FAN
            left, right = ("".join(self.nodes[tree, level, c] for c in around) for around in (
                range(begin, place), range(place + 1, min(width, begin + FAN))))
            self.ways[key] = left, right, self.way(tree, level + 1, place // FAN, -(-width // FAN))
        return self.ways[key]


def _checked(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proofs of one stretch of leaves, given the missing nodes."""
    leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
    tree, place, leaf, found = (leaves[c].to_pylist() for c in ("tree", "place", "leaf", "found"))
    widths = dict(zip(tree, leaves["width"].to_pylist()))
    if tree:
        widths[TOP] = leaves["trees"][0].as_py()
    nodes = {(t, v, p): d for t, v, p, d in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")))}
    nodes |= {(t, 0, p): d for t, p, d in zip(tree, place, leaf)}
    known, places = _Trees(nodes, widths), {}
    for t, p in zip(tree, place):
        places.setdefault(t, []).append(p)
    subroots = {t: known.fold(t, own) for t, own in places.items()}
    nodes |= {(TOP, 0, t): d for t, d in subroots.items()}
    root = known.fold(TOP, sorted(subroots)) if subroots else None
    proofs, folded = [], []
    for t, p, digest in zip(tree, place, found):
        way, siblings = known.way(t, 0, p, widths[t]), []
        while way:
            left, right, way = way
            siblings.append(left + right)
            digest = _digest(left + digest + right)
        proofs.append(_digest("".join(siblings)))
        folded.append(digest)
    n = len(leaves)
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": pa.array([subroots[t] for t in tree], pa.string()),
        "root": pa.array([root] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(folded, pa.string())})


def checked(documents: DataFrame, columns: list[str], group: str, found: dict[str, Column]) -> DataFrame:
    """Every row's place in the manifest of `documents`, and whether the row as it is found now still fits there.

    A row's leaf hashes `columns`; rows of one `group` form a tree, ordered by doc_id (null first), then leaf. `found`
    gives today's value of columns that may have changed since. Returns doc_id, leaf, subroot (of the group), root,
    proof_sha256 (of the digests beside the way to the root), folded_root (what the row as found leads to) and
    verified. Null is a group of its own; repeated rows each have a leaf; an empty table has no rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(documents.select(
        "doc_id", F.col(group).alias("owner"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([found.get(c, F.col(c)) for c in columns]).alias("found")), "merkle-leaves")
    numbered = assign_keys(rows, "number", ["owner", "doc_id", "leaf"], base=-1)
    groups = numbered.groupBy("owner").agg(F.min("number").alias("begin"), F.count(F.lit(1)).alias("width"))
    groups = stored(assign_keys(groups, "tree", ["begin"], base=-1).withColumnRenamed("owner", "_owner"), "merkle-groups")
    trees = groups.count()
    place = F.col("number") - F.col("begin")
    # Narrow groups share a stretch with their neighbours; wide ones are cut where blocks of nodes end.
    first = F.when(F.col("width") <= STRETCH, F.col("begin") - F.col("begin") % STRETCH).otherwise(
        F.col("number") - place % STRETCH)
    leaves = numbered.join(groups, F.col("owner").eqNullSafe(F.col("_owner"))).select(
        "doc_id", "leaf", "found", "tree", place.alias("place"), "width", F.lit(trees).alias("trees"),
        first.alias("stretch"))
    nodes, subroots = _grown(leaves.select("tree", "place", F.col("leaf").alias("digest"), "width"), False)
    tops, _ = _grown(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                     F.lit(trees).cast("long").alias("width")), True)

    @F.udf("array<struct<tree: long, level: int, place: long>>")
    def needed(spans):
        known = {s["tree"]: (s["first"], s["last"]) for s in spans}
        widths = {s["tree"]: s["width"] for s in spans} | {TOP: trees}
        return missing_nodes(known | {TOP: (min(known), max(known))}, widths)

    spans = leaves.groupBy("stretch", "tree", "width").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    wanted = (spans.groupBy("stretch").agg(F.collect_list(F.struct("tree", "first", "last", "width")).alias("spans"))
              .select(F.col("stretch").alias("asked_by"), F.explode(needed("spans")).alias("node"))
              .select("asked_by", "node.*"))
    fetched = wanted.join(nodes.unionByName(tops), ["tree", "level", "place"])
    proofs = leaves.groupBy("stretch").cogroup(fetched.groupBy("asked_by")).applyInArrow(
        _checked, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
