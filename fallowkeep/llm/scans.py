"""Distributed prefix scans for data too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.operators.skew import fits_broadcast
from fallowkeep.sources.scratch import Materialized

Scan = tuple[Callable[[str], Column], str]


def prefix_scan(
    rows: DataFrame, order_by: Sequence[str], within: str | None = None, **scans: Scan
) -> DataFrame:
    """Add a running aggregate of all preceding rows for each of ``scans``, or 0 if there are none.

    Rows are range-partitioned into partitions of similar size, so one group may span many tasks.
    The partition subtotals are scanned first, and each result is prepended to its partition as a
    carry-in row. Range partitioning reads ``rows`` twice. Input small enough to broadcast is
    processed as a single partition.

    Args:
        order_by: Columns to sort by. Tied rows go to the same partition.
        within: Optional grouping column. Each group is scanned independently.
        scans: Maps each output name to its function (``F.sum`` or ``F.max``) and input column.
    """
    grouped_df = rows.withColumn("_group", F.col(within) if within else F.lit(0))
    if fits_broadcast(rows):
        partitioned_df = grouped_df.coalesce(1).withColumn("_slice", F.lit(0))
    else:
        ranged_df = grouped_df.repartitionByRange("_group", *order_by)
        partitioned_df = Materialized(
            ranged_df.withColumn("_slice", F.spark_partition_id())
        ).rows
    partitioned_df = partitioned_df.withColumns(
        {name: F.col(column) for name, (_, column) in scans.items()}
    )

    def apply_scans(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in scans.items()}
        )

    subtotals_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in scans.items())
    )
    carry_df = apply_scans(subtotals_df, ["_group"], ["_slice"]).withColumn(
        "_real", F.lit(False)
    )
    combined_df = partitioned_df.withColumn("_real", F.lit(True)).unionByName(
        carry_df, allowMissingColumns=True
    )
    return (
        apply_scans(combined_df, ["_group", "_slice"], ["_real", *order_by])
        .filter("_real")
        .select(
            *rows.columns, *(F.coalesce(name, F.lit(0)).alias(name) for name in scans)
        )
    )
