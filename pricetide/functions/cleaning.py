"""Column expressions that turn catalog text into typed values.

Everything here is a built-in Spark expression, so cleaning runs inside
whole-stage code generation next to the Parquet scan; there is no Python
evaluation per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Missing-value tokens: a field exactly equal to one of these (case and
# spaces count) is read as NULL.  These are the pandas CSV reader's defaults.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Leading/trailing Unicode white space, as Python's str.strip() sees it:
# Java's Unicode \s plus the four ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Plain decimal number syntax: sign, digits with an optional point, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"

RUPEE = "₹"
MONEY_SYMBOLS = RUPEE + ","


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """NULL when the value is a missing-value token; otherwise unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def cut(c: Column | str, n: int) -> Column:
    """At most n characters, counted in code points; NULL stays NULL."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.substring(c, 1, n))


def main_category(category: Column | str) -> Column:
    """Text before the first pipe of a category path, stripped."""
    return strip(F.substring_index(col_of(category), "|", 1))


class Parsed:
    """A parsed number: its value and why it failed, if it did.

    value    -- the typed value, or NULL
    junk     -- non-empty text that is not a number
    overflow -- a number that does not fit the type
    """

    def __init__(self, value: Column, junk: Column, overflow: Column):
        self.value = value
        self.junk = junk
        self.overflow = overflow


def number_text(text: Column | str, drop_chars: str = "") -> Column:
    """The text a number is read from: `drop_chars` removed, then stripped."""
    s = col_of(text)
    if drop_chars:
        s = F.translate(s, drop_chars, "")
    return strip(s)


def parse_number_text(s: Column | str, dtype: DataType) -> Parsed:
    """Parse stripped text as a decimal rounded half up to the type's scale.

    Empty text is NULL without being junk.
    """
    s = col_of(s)
    is_number = s.rlike(NUMBER_PATTERN)
    value = F.when(is_number, s.try_cast(dtype))
    junk = s.isNotNull() & (s != "") & ~is_number
    overflow = is_number & value.isNull()
    return Parsed(value, F.coalesce(junk, F.lit(False)), F.coalesce(overflow, F.lit(False)))


def parse_count_text(s: Column | str) -> Parsed:
    """Parse stripped count text: ASCII digits only, within int range."""
    s = col_of(s)
    digits = s.rlike(DIGITS_PATTERN)
    value = F.when(digits, s.try_cast(IntegerType()))
    overflow = digits & value.isNull()
    return Parsed(value, F.lit(False), F.coalesce(overflow, F.lit(False)))


def parse_decimal(text: Column | str, dtype: DataType, drop_chars: str = "") -> Parsed:
    """Parse text as a decimal: `drop_chars` removed, stripped, rounded half up."""
    return parse_number_text(number_text(text, drop_chars), dtype)


def parse_count(text: Column | str) -> Parsed:
    """Parse a count: commas removed, ASCII digits only, within int range."""
    return parse_count_text(number_text(text, ","))


def money(text: Column | str, dtype: DataType) -> Parsed:
    return parse_decimal(text, dtype, MONEY_SYMBOLS)


def percent(text: Column | str, dtype: DataType) -> Parsed:
    return parse_decimal(text, dtype, "%")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar columns of a date; day_of_week counts Sunday as 0."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d) - 1,
    }
