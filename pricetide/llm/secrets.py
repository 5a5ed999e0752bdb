"""Secrets in texts: patterns of known formats, and strings that look random for their alphabet.

Everything is column expressions. Known formats are assignments to names like
password, access keys with a fixed prefix, and long hexadecimal strings. Other
long strings are judged by the Shannon entropy of a sliding window of their
characters, kept up to date from running counts as the window moves, against
what random text over the same alphabet reaches. Strings on an allow-list
(version and template names, placeholders) are passed over, and of paths only
the segments that don't read like words are judged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: kind: pattern, what follows up to the value, and the value's least length. Matches don't overlap within a kind.
KNOWN = {
    "assign": ("(?i:(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)([A-Za-z0-9+/_.=-]+)",
               "^(?i:(?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)", 6),
    "access": ("AKIA[A-Z0-9]{16,}", "^", 20),
    "hex": ("[0-9a-f]{24,}", "^", 24),
}
#: What each pattern needs to match at all; looked for first.
HINTS = {"assign": "(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"']?\\x20*[:=]", "access": "AKIA[A-Z0-9]{16}",
         "hex": "[0-9a-f]{24}"}

WINDOW = 20
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: A candidate has a digit and a letter within its first characters that fit a window.
CANDIDATE_HINT = "[A-Za-z0-9+/_=-]{20}"
#: Alphabets from small to large, and the share of the entropy of `WINDOW` random characters that is suspect.
CLASSES = {"hex": ("^[0-9a-fA-F]+$", 16), "base36": ("^(?:[0-9a-z]+|[0-9A-Z]+)$", 36), "base64": ("^.+$", 64)}
SUSPECT = 0.9
ALLOWED = ("^[0-9+/_=-]*$", "^[A-Za-z+/_=-]*$", f"^(?:[a-z]++[-_/])++[a-z0-9]{{0,{WINDOW - 1}}}$",
           "(?i)example|placeholder|lorem|x{6}|0{8}|1234567")
# Repeated groups are possessive: others take a stack frame per repetition, which long strings exhaust.
_WORD = "(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]{1,8})"
#: A path segment of words and short numbers; a path begins with two of them.
SEGMENT = f"_*+{_WORD}(?:[_-]++{_WORD})*+_*+"
PATH = f"^/?(?:{SEGMENT}/){{2}}"


def located(text: Column, pattern: str) -> Column:
    """array of struct(start, value) of a pattern's matches, in code points; patterns match at least one character."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern), values, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.coalesce(value, F.lit("")).alias("value")))
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>")
                                       .alias("found")),
                       lambda s, x: F.struct(
                           (s["at"] + x["gap"] + F.length(x["value"])).alias("at"),
                           F.when(x["value"] == "", s["found"]).otherwise(F.array_append(s["found"], F.struct(
                               (s["at"] + x["gap"]).alias("start"), x["value"].alias("value")))).alias("found")),
                       lambda s: s["found"])


def random_entropy(letters: int, window: int = WINDOW) -> float:
    """Expected Shannon entropy, in bits, of `window` characters drawn evenly from `letters`."""
    p = 1 / letters
    return -sum(math.comb(window, k) * p ** k * (1 - p) ** (window - k) * k / window * math.log2(k / window)
                for k in range(1, window + 1)) * letters


def most_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any `window` consecutive characters of a string of ASCII characters.

    `held` counts the characters in the window, one letter of it per character: @ for none, A for one and so on. A
    step changes two of these counts and, with them, the sum of n log2 n from which the entropy follows.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(held: Column, code: Column) -> Column:
        return F.ascii(F.substr(held, code, F.lit(1))) - 64

    def counted(held: Column, code: Column, n: Column) -> Column:
        return F.overlay(held, F.char(n + 64), code, F.lit(1))

    def most(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.get(codes, i - window)
            n = count(s["held"], enters)
            more, total = counted(s["held"], enters, n + 1), s["sum"] + weight(n + 1) - weight(n)
            m = count(more, leaves)
            full = i >= window
            return F.struct(F.when(full, counted(more, leaves, m - 1)).otherwise(more).alias("held"),
                            F.when(full, total + weight(m - 1) - weight(m)).otherwise(total).alias("sum"))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            F.struct(F.repeat(F.lit("@"), 127).alias("held"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most")),
            lambda s, i: F.transform(F.array(step(s, i)), lambda now: F.struct(
                now["held"], now["sum"], F.when(i >= window - 1, F.greatest(
                    s["most"], math.log2(window) - now["sum"] / window)).otherwise(s["most"]).alias("most")))[0],
            lambda s: s["most"])

    # The characters' codes are a variable of `most`, so they are listed once and not at every step.
    return F.transform(F.array(F.transform(F.split(value, ""), lambda c: F.ascii(c))), most)[0]


def looks_random(value: Column) -> Column:
    """Whether a long string reaches nearly the entropy of random text over its alphabet and isn't on the allow-list.

    A path is judged without its segments of words.
    """
    def judged(value: Column) -> Column:
        limit = F.lit(None).cast("double")
        for pattern, letters in reversed(CLASSES.values()):
            limit = F.when(value.rlike(pattern), SUSPECT * random_entropy(letters)).otherwise(limit)
        allowed = F.length(value) < WINDOW
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        return ~allowed & (most_entropy(value) >= limit)

    rest = F.when(value.rlike(PATH), F.regexp_replace(value, f"(?<![^/]){SEGMENT}(?:/|$)", "")).otherwise(value)
    return F.exists(F.array(rest), judged)


def _spans(text: Column, hint: str, pattern: str, is_secret: Callable[[Column], Column], kind: str,
           rank: int) -> Column:
    kept = F.filter(located(text, pattern), lambda m: is_secret(m["value"]))
    spans = F.transform(kept, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        (m["start"] + F.length(m["value"])).alias("end")))
    return F.when(text.rlike(hint), spans).otherwise(
        F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))


def _long_enough(lead: str, least: int) -> Callable[[Column], Column]:
    return lambda value: F.length(F.regexp_replace(value, lead, "")) >= least


def secrets(text: Column) -> Column:
    """array of struct(start, rank, kind, end), sorted: what is secret in a text, in code points, end exclusive.

    Kinds are those of KNOWN and `entropy`, ranked in this order. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    known = [_spans(text, HINTS[kind], pattern, _long_enough(lead, least), kind, rank)
             for rank, (kind, (pattern, lead, least)) in enumerate(KNOWN.items())]
    return F.array_sort(F.concat(
        *known, _spans(text, CANDIDATE_HINT, CANDIDATE, looks_random, "entropy", len(KNOWN))))
