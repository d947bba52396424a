"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key fall in one
64-bit word. Building it takes a ``bit_or`` per word, and probing it takes a single equi-join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together these give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter over non-null ``key`` values, with columns ``word``, ``bits``, ``words``."""
    non_null_df = df.filter(F.col(key).isNotNull())
    num_words = F.lit(
        non_null_df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1
    )
    return (
        non_null_df.groupBy(_word(key, num_words).alias("word"))
        .agg(F.bit_or(_bits(key)).alias("bits"))
        .withColumn("words", num_words.cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Keep the rows whose unique ``key`` is definitely not in ``bloom_filter``."""
    size_row = bloom_filter.select("words").first()
    if size_row is None:
        return df
    filter_words = bloom_filter.select(
        F.col("word").alias("_word"), F.col("bits").alias("_bits")
    )
    probed = df.join(
        filter_words, _word(key, F.lit(size_row.words)) == F.col("_word"), "left"
    )
    might_contain = F.col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
    return probed.filter(~might_contain).drop("_word", "_bits")


def _hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key).cast("long"))


def _word(key: str, num_words: Column) -> Column:
    return F.pmod(_hash(key, 0), num_words)


def _bits(key: str) -> Column:
    """Return the key's bit mask. Each 6-bit chunk of a second hash selects one bit of the word."""
    positions = (
        F.shiftright(_hash(key, 1), 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
