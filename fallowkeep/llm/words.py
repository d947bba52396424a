"""Column expressions for word-level text processing.

In Java regular expressions, ``\\s`` matches only ASCII whitespace: space and codes 9 to 13.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each element of an array that ``body`` iterates over.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, exclusive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def words(text: Column) -> Column:
    """Split a text into words on whitespace, without normalising them."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate a text after its first ``count`` words. It must have at least that many."""
    pattern = F.concat(F.lit(r"^(?:\s*+\S++){"), count.cast("string"), F.lit("}+"))
    return F.regexp_substr(text, pattern)


def digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256: cheap to shuffle and unlikely to collide."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
