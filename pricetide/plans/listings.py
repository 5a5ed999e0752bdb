"""Products that a catalog lists under several ids, judged by the words of their titles.

Two titles are alike when they share at least a given part of all their words.
Of a title's words, ordered from rare to common, so few can be missing from a
title alike that some of the first ones are in both.  Only titles that meet
there are compared.  Catalogs use the same few words over and over, so most
titles meet in three of their first words at once; long titles, which have too
many such threes, meet in one.  Products with the same set of words are compared
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.groups import connected
from pricetide.session import ensure_checkpoint_dir

ALIKE = 80  # percent
FEW = 3  # titles that can miss more words than this meet in single words


def title_words(title: Column) -> Column:
    """Sorted distinct words of a title in lower case: runs of Unicode letters and digits."""
    words = F.transform(F.regexp_extract_all(title, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), lambda w: F.lower(w))
    return F.array_sort(F.array_distinct(words))


def _missing(size: Column, alike: int) -> Column:
    """How many of a title's words a title alike can lack."""
    return F.floor(size * (100 - alike) / 100).cast("int")


def meeting_places(words: Column, size: Column, alike: int) -> Column:
    """Hashes of words, ordered from rare to common, of which any two titles alike have at least one in common.

    Titles alike share `size - missing` words of either. If that is three or more, the first three that they share are
    among the first `missing + 3` of both.
    """
    missing = _missing(size, alike)
    first = F.slice(words, F.lit(1), missing + 3)
    threes = F.flatten(F.transform(first, lambda a, i: F.flatten(F.transform(
        F.slice(first, i + 2, F.size(first)), lambda b, j: F.transform(
            F.slice(first, i + j + 3, F.size(first)), lambda c: F.xxhash64(a, b, c))))))
    ones = F.transform(F.slice(words, F.lit(1), missing + 1), lambda a: F.xxhash64(a))
    # The longest title alike decides whether the two can meet in three words.
    longest = F.floor(size * 100 / alike)
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(missing <= FEW, threes).otherwise(none),
                    F.when((size - missing < 3) | (_missing(longest, alike) > FEW), ones).otherwise(none))


def alike_pairs(titles: DataFrame, alike: int) -> DataFrame:
    """a and b, the smaller first, of any two titles alike; `titles` has title and words, every set of words once."""
    common = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = (titles.select("title", F.explode("words").alias("word")).join(common, "word").groupBy("title")
               .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
               .select("title", F.col("ranked.word").alias("words"), F.size("ranked").alias("size")))
    # Each word flips one of 64 bits, so two titles differ in at least as many words as bits.
    bits = F.expr("aggregate(words, 0L, (found, word) -> found ^ shiftleft(1L, int(xxhash64(word) & 63)))")
    one = ordered.select("*", bits.alias("bits"), F.explode(F.array_distinct(
        meeting_places(F.col("words"), F.col("size"), alike))).alias("place"))
    other = one.withColumnsRenamed({"title": "other", "words": "other_words", "size": "other_size", "bits": "other_bits"})
    both, sizes = F.size(F.array_intersect("words", "other_words")), F.col("size") + F.col("other_size")
    differ = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    return (one.join(other, "place")
            .filter((F.col("title") < F.col("other")) & (differ * (100 + alike) <= sizes * (100 - alike))
                    & (both * (100 + alike) >= sizes * alike))
            .select(F.col("title").alias("a"), F.col("other").alias("b")))


def duplicate_listings(products: DataFrame, alike: int = ALIKE) -> DataFrame:
    """product_id, group_id and group_size of every product in a group of two or more.

    Products alike by at least `alike` percent of their words are in one group, and so are those that others tie
    together. Titles without words are like no other.
    """
    ensure_checkpoint_dir(products.sparkSession)
    worded = products.select("product_id", title_words(F.col("product_name")).alias("words")).filter(F.size("words") > 0)
    titles = worded.groupBy("words").agg(F.min("product_id").alias("title")).checkpoint(eager=True)
    groups = connected(alike_pairs(titles, alike)).withColumnRenamed("node", "title")
    members = (worded.join(titles, "words").join(groups, "title", "left")
               .select("product_id", F.coalesce("group_id", "title").alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return members.join(sizes, "group_id").select("product_id", "group_id", "group_size")
