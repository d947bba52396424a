"""Aggregations that combine rows map-side, so that a skewed group cannot overload a task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named, sum_or_zero


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. If ``pad`` is set, fill missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union ``dfs``, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def sum_by_key(keys: Sequence[str], dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum every non-key column by ``keys`` across all ``dfs``, defaulting to 0.

    This needs one shuffle, whereas aggregating separately and joining needs one per DataFrame.
    """
    combined_df = union_all(dfs, pad=True)
    sums = (
        sum_or_zero(name).alias(name)
        for name in combined_df.columns
        if name not in keys
    )
    return combined_df.groupBy(*keys).agg(*sums)


def count_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count rows by ``keys`` across all ``dfs``, with one count column per DataFrame."""
    indicator_dfs = (df.select(*keys, F.lit(1).alias(name)) for name, df in dfs.items())
    return sum_by_key(keys, indicator_dfs)


def with_total_group(df: DataFrame, column: str) -> DataFrame:
    """Duplicate each row with ``column`` set to "all", so that grouping also yields a total."""
    return df.withColumn(column, F.explode(F.array(column, F.lit("all"))))


def fill_missing_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join ``groups`` to ``counts``, filling missing counts with zero."""
    keys = [name for name in counts.columns if name in groups.columns]
    count_columns = [name for name in counts.columns if name not in keys]
    return groups.join(counts, keys, "left").fillna(0, count_columns)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in ascending ``order_by`` order, nulls last."""
    nulls_last = (
        (named(name).isNull().alias(f"{name} is null"), named(name))
        for name in order_by
    )
    sort_key = F.struct(*chain.from_iterable(nulls_last))
    aggregates = {"_ranked": F.min(sort_key)}
    if other_columns := [
        named(name) for name in df.columns if name not in (*keys, *order_by)
    ]:
        aggregates["_others"] = F.min_by(F.struct(*other_columns), sort_key)
    return (
        df.groupBy(*keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*keys, *(f"{name}.*" for name in aggregates))
        .select(*map(named, df.columns))
    )
