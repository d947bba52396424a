"""Select and delete rows by key.

A key set is a single-column DataFrame that may contain duplicates. Passing ``unique=True``
declares that the filtered column has no duplicates, which skips hot key detection.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.operators.grouping import union_all
from fallowkeep.operators.skew import NO_HOT_KEYS, fits_broadcast, lookup_join
from fallowkeep.policy import NullRule, validate_choice

KeyColumn = tuple[DataFrame, str]


def account_ids(accounts: DataFrame) -> DataFrame:
    """Return the ids of ``accounts`` as a key set, using the foreign key name ``account_id``."""
    return accounts.select(F.col("id").alias("account_id"))


def join_parent(
    child: DataFrame, parent: DataFrame, foreign_key: str, key: str
) -> DataFrame:
    """Inner join each ``child`` row to its ``parent`` row, adding the parent's columns."""
    return lookup_join(child, foreign_key, parent, key, "inner")


def drop_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: str, key: str
) -> DataFrame:
    """Remove the ``child`` rows whose foreign key is null or missing from ``parent``."""
    return lookup_join(child, foreign_key, parent.select(key), key, "left_semi")


def flag_has_owner(
    child: DataFrame, parent: DataFrame, foreign_key: str, key: str
) -> DataFrame:
    """Add a ``has_owner`` flag that is true if ``drop_orphans`` would keep the row."""
    parent_keys = parent.select(key, F.lit(True).alias("has_owner"))
    return lookup_join(child, foreign_key, parent_keys, key, "left").fillna(
        {"has_owner": False}
    )


def flag_key_matches(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, which is true if the row matches ``keys`` on all key columns.

    Intended for a ``df`` that is already aggregated and therefore has no hot keys.
    """
    flagged_keys = keys.distinct().withColumn(flag_column, F.lit(True))
    return df.join(flagged_keys, keys.columns, "left").fillna({flag_column: False})


def select_by_keys(
    df: DataFrame, column: str, keys: DataFrame, unique: bool = False
) -> DataFrame:
    """Keep the rows whose ``column`` is in ``keys``, without adding or removing duplicates."""
    hot_keys = NO_HOT_KEYS if unique else None
    return lookup_join(
        df, column, keys.distinct(), _single_column_name(keys), "left_semi", hot_keys
    )


def delete_by_keys(
    df: DataFrame, column: str, keys: DataFrame, unique: bool = False
) -> DataFrame:
    """Remove the rows whose ``column`` is in ``keys``. Nulls never match, so they are kept."""
    hot_keys = NO_HOT_KEYS if unique else None
    return lookup_join(
        df, column, keys.distinct(), _single_column_name(keys), "left_anti", hot_keys
    )


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose unique ``key`` is not in ``existing_df``.

    An anti join cannot broadcast its left side. When a small batch is checked against a large
    table, as in streaming, a semi join first filters that table, scanning it without a shuffle.
    """
    incoming_keys = df.select(key)
    existing_keys = existing_df.select(key)
    if fits_broadcast(incoming_keys) and not fits_broadcast(existing_keys):
        existing_keys = existing_keys.join(incoming_keys, key, "left_semi")
    return df.join(existing_keys.distinct(), key, "left_anti").select(
        *map(named, df.columns)
    )


def exclude_keys(
    df: DataFrame, column: str, keys: DataFrame, nulls: NullRule = "sql"
) -> DataFrame:
    """Keep the rows whose ``column`` is known not to be in ``keys``.

    ``nulls="sql"`` follows ``NOT IN`` semantics: a null in ``keys`` gives an empty result. Unlike
    Spark's built-in ``NOT IN``, this does not force a broadcast of the keys regardless of size.
    """
    return delete_by_keys(
        df.filter(_not_in_is_known(column, keys, nulls)), column, keys
    )


def referenced_keys(guards: Iterable[KeyColumn]) -> DataFrame:
    """Return the distinct values of all guard columns, including null, as ``account_id``."""
    return _union_guard_values(guards).distinct()


def exclude_referenced(
    df: DataFrame, key: str, guards: Iterable[KeyColumn], nulls: NullRule = "sql"
) -> DataFrame:
    """Keep the rows whose unique ``key`` no guard references, using a single anti join."""
    guards = list(guards)
    referenced = referenced_keys(guards).toDF("_referenced")
    return df.filter(_not_in_is_known(key, _union_guard_values(guards), nulls)).join(
        referenced, F.col(key) == F.col("_referenced"), "left_anti"
    )


def _union_guard_values(guards: Iterable[KeyColumn]) -> DataFrame:
    return union_all(
        df.select(F.col(column).alias("account_id")) for df, column in guards
    )


def _not_in_is_known(column: str, keys: DataFrame, nulls: NullRule) -> Column:
    """Return false where ``NOT IN`` would be null. Each subquery stops at its first row."""
    validate_choice(nulls, NullRule)
    if nulls == "ignore":
        return F.lit(True)
    has_null = keys.filter(F.col(_single_column_name(keys)).isNull()).exists()
    return ~has_null & (F.col(column).isNotNull() | ~keys.exists())


def _single_column_name(keys: DataFrame) -> str:
    if len(keys.columns) != 1:
        raise ValueError(f"a key set has exactly one column, got {keys.columns}")
    return keys.columns[0]
