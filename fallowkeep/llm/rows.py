"""Helpers for isolating input columns from an operator's working columns and joining results back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fallowkeep.functions.columns import is_true, named
from fallowkeep.operators.grouping import first_row_per_group
from fallowkeep.operators.skew import fits_broadcast

SIEVE_WORDS = 1 << 19


def to_working_frame(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` to ``df``, aliasing its input columns to avoid name collisions."""
    aliased_cols = (
        named(name).alias(_input_alias(i)) for i, name in enumerate(df.columns)
    )
    return df.select(
        *aliased_cols, *(col.alias(name) for name, col in working_cols.items())
    )


def restored(
    working_df: DataFrame, input_df: DataFrame, result_cols: dict[str, Column]
) -> DataFrame:
    """Restore the columns aliased by ``to_working_frame``, then add or overwrite ``result_cols``."""
    input_cols = {
        name: F.col(_input_alias(i)) for i, name in enumerate(input_df.columns)
    }
    canonical_names = {name.lower(): name for name in result_cols}
    columns = {
        canonical_names.get(name.lower(), name): col for name, col in input_cols.items()
    }
    return working_df.select(
        *(col.alias(name) for name, col in (columns | result_cols).items())
    )


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its working column, for use as a result column."""
    return {name: F.col(name) for name in names}


def integer_id(df: DataFrame, id_col: str) -> Column:
    """Cast the id column to long. Non-integer types are rejected, as casting could merge ids."""
    if not isinstance(df.select(named(id_col)).schema[0].dataType, IntegralType):
        raise TypeError(f"the id column {id_col} must hold integers")
    return named(id_col).cast("long")


def deduplicate_by_id(df: DataFrame, order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each ``id``, with nulls sorted last.

    Rows with a null id are all kept. Full rows are shuffled only if there are duplicate ids.
    """
    non_null_df = df.filter("id IS NOT NULL")
    if not non_null_df.groupBy("id").count().filter("count > 1").count():
        return df
    return first_row_per_group(non_null_df, ["id"], [order_col]).unionByName(
        df.filter("id IS NULL")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``id`` may be in ``keys_df`` and rows whose id definitely is not.

    Only the former need to be shuffled for a join. The filter is a broadcast bitmap of hashed ids
    with at most ``SIEVE_WORDS`` rows. Its false positive rate grows with the number of keys.
    """
    slot = F.pmod(F.xxhash64("id"), 64 * SIEVE_WORDS)
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    mask = F.call_function("shiftleft", F.expr("1L"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    might_match = F.col("id").isNotNull() & is_true(F.bit_get("_bits", bit_index) == 1)
    return probed_df.filter(might_match).select(df.columns), probed_df.filter(
        ~might_match
    ).select(df.columns)


def join_results(working_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join ``results_df`` to the output of ``deduplicate_by_id``, shuffling few unmatched rows."""
    if fits_broadcast(results_df):
        return working_df.join(results_df, "id", "left")
    candidates_df, unmatched_df = split_by_bloom_filter(working_df, results_df)
    return candidates_df.join(results_df, "id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _input_alias(index: int) -> str:
    return f"_input_{index}"
