"""A Bloom filter stored as a table, so that it can exceed a single machine's memory.

Each value sets a few bits in one 64-bit word (a blocked filter; Putze, Sanders and Singler, 2007).
It is built with an aggregation and probed with a join. It uses about 21 bits per value, has no
false negatives, and has a false positive rate of about 0.2%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join

_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 6


def build_filter(df: DataFrame, value_col: str, min_capacity: int = 0) -> DataFrame:
    """Build a Bloom filter over a column, returning ``word_no``, its ``bits``, and the filter's size in ``words``.

    It is sized for the column's approximate distinct count or ``min_capacity``, whichever is larger.
    """
    num_words = (
        max(df.select(F.approx_count_distinct(value_col)).first()[0], min_capacity)
        // _VALUES_PER_WORD
        + 1
    )
    return _merge_entries(_build_entries(df, value_col, num_words))


def extend_filter(bloom_filter: DataFrame, df: DataFrame, value_col: str) -> DataFrame:
    """Add a column's values to the filter. It is not resized, so exceeding its capacity raises the false positive rate."""
    num_words = bloom_filter.select(F.max("words")).first()[0]
    return (
        _merge_entries(
            bloom_filter.unionByName(_build_entries(df, value_col, num_words))
        )
        if num_words
        else build_filter(df, value_col)
    )


def might_contain(
    df: DataFrame, value_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the flag ``output_col``: whether the value may be in the filter. False positives can occur."""
    num_words = bloom_filter.select(F.max("words")).scalar()
    words = bloom_filter.selectExpr("word_no as _word_no", "bits as _bits")
    probed = lookup_join(
        df.withColumn("_word_no", _word_no(value_col, num_words)), words, ["_word_no"]
    )
    all_bits_set = (
        F.col("_bits").bitwiseAND(_bits(value_col)).eqNullSafe(_bits(value_col))
    )
    return probed.withColumn(output_col, all_bits_set).drop("_word_no", "_bits")


def _build_entries(df: DataFrame, value_col: str, num_words: int) -> DataFrame:
    size = F.lit(num_words).cast("bigint")
    return df.select(
        _word_no(value_col, size).alias("word_no"),
        _bits(value_col).alias("bits"),
        size.alias("words"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("word_no").agg(
        F.bit_or("bits").alias("bits"), F.max("words").alias("words")
    )


def _word_no(value_col: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(value_col), num_words)


def _bits(value_col: str) -> Column:
    """Build a mask with one bit per six bits of a second hash; a shift uses only the low six bits of its distance."""
    second_hash = F.xxhash64(F.lit(1), value_col)
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.shiftright(second_hash, 6 * n) % 64)
        for n in range(_BITS_PER_VALUE)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
