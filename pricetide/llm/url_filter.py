"""Allowing and blocking web addresses by long lists of pattern rules.

Every rule has literal words that its regular expression can't match without.
Rules are indexed by the rarest of them among the addresses at hand; an address
fetches rules by its own words, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """`pattern` is searched for in host and path; `words` are letters or digits that stand apart wherever it matches.

    Of matching rules of one rank the longest name decides; rules of rank 1 come before those of rank 0.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int = 0


def site(address: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and the paths that begin like that of `address` (host/path)."""
    return Rule(address, f"^(?:[^/]*\\.)?{re.escape(address)}", tuple(re.findall("[A-Za-z0-9]+", address)), verdict, 1)


def host_word(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that have `word` between dots or hyphens."""
    return Rule(word, f"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), verdict)


SITES = (site("net/", "block"), site("example.net/en/", "allow"), site("example.com/de/", "block"),
         site("org/fr/", "allow"))
#: Words that hosts of advertising, gambling and unsolicited offers carry.
HOST_WORDS = tuple(map(host_word, ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")))

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first :// up to the path, query or fragment, lower-cased, and the path; else empty."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), _CAPITALS, _SMALL), part(2)


def judged(pages: DataFrame, rules: Iterable[Rule] = SITES + HOST_WORDS, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule (the deciding site rule's name or null) and verdict, for every row of `pages`.

    Null addresses and those without :// have no host and get the default verdict, like all that no rule matches.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"),
                        path.alias("path"))
    words = F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))
    worded = rows.select("*", F.explode(words).alias("word"))
    listed = spark.createDataFrame(
        list(rules), "name string, pattern string, words array<string>, verdict string, rank int")
    by_word = listed.select("name", "pattern", "verdict", "rank", F.explode("words").alias("word"))
    common = (worded.select("word").join(by_word.select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    index = (by_word.join(common, "word", "left").groupBy("name", "pattern", "verdict", "rank")
             .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")))
    matches = F.regexp(F.concat("host", "path"), F.col("pattern"))
    hit = F.when(matches, F.struct("rank", F.length("name").alias("size"), "name", "verdict"))
    best = (worded.join(index, "word", "left").groupBy("row")
            .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
                 F.max(hit).alias("best")))
    return best.select("page_id", "host", "path", F.when(F.col("best.rank") == 1, F.col("best.name")).alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
