"""Delete rows by condition. Each function returns the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import is_true
from fallowkeep.functions.times import Time, cutoff, moment
from fallowkeep.policy import Age


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove the rows where ``key`` is null."""
    return df.filter(F.col(key).isNotNull())


def drop_expired(df: DataFrame, column: str, as_of: Time) -> DataFrame:
    """Remove the rows with a timestamp strictly before ``as_of``. Null timestamps are kept."""
    # Avoid delete_where here so that predicate pushdown can skip expired row groups.
    return df.filter((F.col(column) >= moment(as_of)) | F.col(column).isNull())


def drop_older_than(df: DataFrame, column: str, age: Age, as_of: Time) -> DataFrame:
    """Remove the rows older than ``age`` at ``as_of``. Null timestamps are kept."""
    return drop_expired(df, column, cutoff(as_of, age))


def keep_unaffiliated(accounts: DataFrame, column: str) -> DataFrame:
    """Keep the accounts that belong to no group, i.e. where ``column`` is null."""
    return accounts.filter(F.col(column).isNull())
