"""Numbers packed as bits, so that long rows are picked out where they lie.

A join sends every row to the task of its key, long texts included.  Marks
hold 64 neighbouring numbers in one row: for dense numbers, such as line
numbers and surrogate keys, a few bits each.  Spark sends a table that small
to the rows instead; should sparse numbers make it large, both sides are
joined as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import written

_WORD, _BITS, _SLOT = "_word", "_bits", "_slot"


def _word(number: str) -> Column:
    return F.shiftright(F.col(number).cast("long"), 6)


def marks(numbers: DataFrame, number: str) -> DataFrame:
    """The non-null values of an integer column, packed and written, so that their real size is known."""
    bit = F.expr(f"shiftleft(1L, int({number} & 63))")
    return written(numbers.filter(F.col(number).isNotNull()).groupBy(_word(number).alias(_WORD))
                   .agg(F.bit_or(bit).alias(_BITS)), "marks")


def flag_marked(df: DataFrame, number: str, marked: DataFrame, flag: str) -> DataFrame:
    """Add the boolean `flag`: whether the row's number is marked."""
    here = F.expr(f"coalesce(getbit({_BITS}, int({number} & 63)) = 1, false)")
    return (df.withColumn(_WORD, _word(number)).join(marked, _WORD, "left")
            .select(*df.columns, here.alias(flag)))


def keep_marked(df: DataFrame, number: str, marked: DataFrame) -> DataFrame:
    """Rows whose number is marked."""
    return (df.withColumn(_WORD, _word(number)).join(marked, _WORD)
            .filter(F.expr(f"getbit({_BITS}, int({number} & 63)) = 1")).select(*df.columns))


def join_few(df: DataFrame, few: DataFrame, key: str, count: int) -> DataFrame:
    """`df` joined with the `count` rows of `few` on `key`.

    Rows whose key hashes to none of the marked slots cannot match and are
    left out before the join, so the others' texts need not travel.
    """
    slots = 1 << max(count * 16, 64).bit_length()
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    near = keep_marked(df.withColumn(_SLOT, slot), _SLOT, marks(few.select(slot.alias(_SLOT)), _SLOT))
    return near.drop(_SLOT).join(few, key)
