"""A Bloom filter as a small table, so that most rows without a partner never reach a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a filter.  It never has more rows than this, so it is safe to broadcast.
WORDS = 1 << 20
#: Bits that each key sets in its word.
BITS = 4


def _place(key: str) -> tuple[Column, Column]:
    """The key's word, and the bits that it sets there."""
    spread = F.xxhash64(key, F.lit(1))
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int") for i in range(BITS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(F.xxhash64(key), F.lit(WORDS)), reduce(Column.bitwiseOR, bits)


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is one of ``wanted``'s, and a few others; rows without a key go.

    With 8 million keys about one row in forty passes wrongly.  With many more, the
    filter fills up and lets most rows through, which an exact join afterwards sorts out.
    """
    word, bits = _place(key)
    members = wanted.where(F.col(key).isNotNull()).select(word.alias("_word"), bits.alias("_bits"))
    members = members.groupBy("_word").agg(F.bit_or("_bits").alias("_members"))
    placed = rows.where(F.col(key).isNotNull()).select("*", word.alias("_word"), bits.alias("_bits"))
    found = placed.join(F.broadcast(members), "_word").where(F.col("_members").bitwiseAND(F.col("_bits")) == F.col("_bits"))
    return found.select(*rows.columns)
