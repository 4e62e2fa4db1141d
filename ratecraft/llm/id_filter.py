"""Telling rows on a list from others without shuffling them.

The list's keys fill a blocked Bloom filter: rows of one 64-bit word, with four
bits set per key. A row whose bits are not all set is surely not listed. Only the
others need an exact join, so their texts are the only ones that move.

The filter has about one word for four keys, and at most ``MOST_WORDS``. With a
longer list more rows go through the exact join; results stay the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, MOST_WORDS = 1 << 8, 1 << 20


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(words))


def _mask(key: Column) -> Column:
    h, one = F.xxhash64(key, F.lit(2)), F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def mark_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``maybe_listed``: false only if the key is surely not in ``listed``, a stored table."""
    words = min(MOST_WORDS, max(LEAST_WORDS, 1 << (listed.count() // 4).bit_length()))
    bloom = (listed.select(_word(F.col(key), words).alias("_word"), _mask(F.col(key)).alias("_mask"))
             .groupBy("_word").agg(F.bit_or("_mask").alias("_bits")))
    return (rows.withColumns({"_word": _word(F.col(key), words), "_mask": _mask(F.col(key))})
            .join(F.broadcast(bloom), "_word", "left")
            .withColumn("maybe_listed", F.coalesce(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)))
            .drop("_word", "_mask", "_bits"))


def without(docs: DataFrame, listed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in ``listed``, a stored table. Rows with a null key stay."""
    marked = mark_listed(docs, key, listed)
    return (marked.filter("not maybe_listed").select(docs.columns)
            .unionByName(marked.filter("maybe_listed").join(listed, key, "left_anti").select(docs.columns)))
