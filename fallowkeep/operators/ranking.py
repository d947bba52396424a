"""Compute ranks and running totals without sorting a whole table or group in a single task.

Rows are range-partitioned into partitions of similar size. Each partition is numbered independently
and then offset by the total of the preceding partitions. Only one summary row per shuffle
partition is ever collected or broadcast.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.operators.keys import join_parent
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.tables import create_small_df


def with_rank(df: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank`` and also return the row count. ``order_by`` must have no ties."""
    sorted_df = _range_partition(df, *map(F.col, order_by)).sortWithinPartitions(
        *order_by
    )
    numbered = Materialized(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_stats = sorted(
        numbered.rows.groupBy("_slice").agg(F.count("*"), F.min("_row")).collect()
    )
    start_ranks = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, _, min_id), start in zip(partition_stats, start_ranks)
    }
    ranked_df = _join_partition_offsets(numbered.rows, offsets).withColumn(
        "rank", F.col("_offset") + F.col("_row")
    )
    return ranked_df.select(*df.columns, "rank"), numbered.count


def with_running_total(df: DataFrame, key: str, weight: str) -> tuple[DataFrame, int]:
    """Add ``weight_before``, the sum of ``weight`` over lower keys, and also return the total.

    ``key`` must be unique and is sorted nulls last. ``weight`` must be a non-null integer column.
    """
    sort_order = F.col(key).asc_nulls_last()
    partitioned_df = Materialized(_range_partition(df, sort_order)).rows
    subtotals = dict(
        sorted(partitioned_df.groupBy("_slice").agg(F.sum(weight)).collect())
    )
    *offsets, total = accumulate(subtotals.values(), initial=0)
    window = (
        Window.partitionBy("_slice")
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = (
        _join_partition_offsets(partitioned_df, dict(zip(subtotals, offsets)))
        .repartitionById(max(subtotals, default=0) + 1, "_slice")
        .withColumn(
            "weight_before",
            F.col("_offset") + F.sum(weight).over(window) - F.col(weight),
        )
    )
    return cumulative_df.select(*df.columns, "weight_before"), total


def with_position_in_group(df: DataFrame, group_key: str, key: str) -> DataFrame:
    """Add ``group_size`` and a zero-based ``position`` in the group, ordered by the unique ``key``.

    The position is the row's global rank minus the group's lowest rank, so no group has to be
    processed by a single task. ``group_key`` must not contain nulls.
    """
    ranked_df, _ = with_rank(df, group_key, key)
    group_stats = ranked_df.groupBy(group_key).agg(F.min("rank"), F.count("*"))
    joined_df = join_parent(
        ranked_df,
        group_stats.toDF(group_key, "first_rank", "group_size"),
        group_key,
        group_key,
    )
    position = (F.col("rank") - F.col("first_rank")).alias("position")
    return joined_df.select(*df.columns, position, "group_size")


def _range_partition(df: DataFrame, *order_by: Column) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so materialize the result before using it."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _join_partition_offsets(
    partitioned_df: DataFrame, offsets: dict[int, int]
) -> DataFrame:
    offsets_df = create_small_df(
        partitioned_df.sparkSession, offsets.items(), "_slice int, _offset bigint"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_slice")
