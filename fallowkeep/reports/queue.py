"""Reports on the contents of the purge queue and the impact of purging it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from fallowkeep.functions.columns import first_match, named, sum_or_zero
from fallowkeep.operators.candidates import build_account_facts, tier_name
from fallowkeep.operators.grouping import (
    count_by_key,
    fill_missing_groups,
    sum_by_key,
    union_labelled,
)
from fallowkeep.operators.keys import account_ids, flag_key_matches
from fallowkeep.operators.ranking import with_running_total
from fallowkeep.policy import Policy, Tier
from fallowkeep.sources.schemas import DEPENDENT_TABLES, QUEUE, owner_column
from fallowkeep.sources.tables import Tables, create_small_df

_IMPACT_COLUMNS = {
    "logons": "logon_rows",
    "wallets": "wallet_rows",
    "inventory": "inventory_rows",
    "auth_keys": "auth_key_rows",
    "ip_log": "ip_rows",
}


def queue_status(tables: Tables, policy: Policy, as_of: datetime) -> DataFrame:
    """Return the first reason each queued ID no longer qualifies for purging, or ``eligible``.

    Any recent logon disqualifies an account, regardless of the policy's activity mode.
    """
    reasons = {
        "deleted": F.col("in_clan").isNull(),
        "no_tier": F.col("tier").isNull(),
        "in_clan": F.col("in_clan"),
        "protected": F.col("protected"),
        "never_seen": F.col("last_seen_at").isNull(),
        "active": F.col("last_seen_at") >= F.col("cutoff"),
    }
    return (
        count_by_key(["account_id"], queue_rows=tables[QUEUE])
        .join(build_account_facts(tables, policy, as_of), "account_id", "left")
        .select(
            "account_id", "queue_rows", first_match(reasons, "eligible").alias("status")
        )
    )


def purge_impact(tables: Tables) -> DataFrame:
    """Return each queued ID's row count in every dependent table and its total inventory value."""
    metrics = {
        table: [F.lit(1).alias(column)] for table, column in _IMPACT_COLUMNS.items()
    }
    metrics["inventory"].append((F.col("quantity") * F.col("price")).alias("worth"))
    metrics[QUEUE] = [F.lit(1).alias("queued")]
    metric_dfs = [
        tables[table].select("account_id", *columns)
        for table, columns in metrics.items()
    ]
    accounts_df = account_ids(tables["accounts"]).withColumn("accounts", F.lit(1))
    return (
        sum_by_key(["account_id"], [*metric_dfs, accounts_df])
        .filter("queued > 0")
        .select(
            "account_id",
            (F.col("accounts") > 0).alias("live"),
            *_IMPACT_COLUMNS.values(),
            F.col("worth").cast("decimal(38,2)").alias("inventory_value"),
        )
    )


def purge_batches_by_weight(
    tables: Tables,
    num_batches: int,
    weight_tables: Sequence[str] = ("logons", "wallets", "inventory"),
) -> DataFrame:
    """Split the sorted queued IDs into ``num_batches`` batches balanced by rows to delete.

    An ID's weight is 1 plus its row count in ``weight_tables``. An ID never spans batches.
    """
    row_dfs = [
        tables[name].select("account_id", F.lit(1).alias("rows"))
        for name in weight_tables
    ]
    queued_df = tables[QUEUE].select("account_id", F.lit(1).alias("queued"))
    weights_df = (
        sum_by_key(["account_id"], [queued_df, *row_dfs])
        .filter("queued > 0")
        .select("account_id", (F.col("rows") + 1).alias("weight"))
    )
    cumulative_df, total_weight = with_running_total(weights_df, "account_id", "weight")
    batch_no = F.expr(f"{num_batches:d} * weight_before div {max(total_weight, 1)} + 1")
    return cumulative_df.withColumn("batch_no", batch_no.cast("int"))


def purge_review_sample(
    tables: Tables, tiers: Sequence[Tier], sample_size: int = 25, salt: str = "review:"
) -> DataFrame:
    """Sample up to ``sample_size`` queued accounts per tier, deterministically by salted hash.

    Spark applies the limit in each task before the shuffle, so no task receives an entire tier.
    """
    queued_df = (
        tables["accounts"]
        .select(F.col("id").alias("account_id"), tier_name(tiers, "none").alias("tier"))
        .join(tables[QUEUE].select("account_id").distinct(), "account_id", "left_semi")
    )
    digest = F.sha2(F.concat(F.lit(salt), F.col("account_id").cast("string")), 256)
    row_num = F.row_number().over(Window.partitionBy("tier").orderBy(digest))
    sample_df = queued_df.withColumn("place", row_num).filter(
        F.col("place") <= sample_size
    )
    tier_sizes_df = count_by_key(["tier"], tier_size=queued_df)
    return sample_df.join(F.broadcast(tier_sizes_df), "tier").select(
        "tier", "place", "account_id", "tier_size"
    )


def storage_reclaim_estimate(
    tables: Tables, table_names: Sequence[str] = ("accounts", *DEPENDENT_TABLES)
) -> DataFrame:
    """Estimate the bytes that purging the queue would free and rewrite per file-backed table.

    Each file's actual size is allocated to its rows in proportion to their estimated width. Bytes
    allocated to queued rows are freed; the rest of any file containing them must be rewritten.
    """
    account_stats_df = (
        union_labelled(
            {
                name: _get_row_storage_stats(tables[name], owner_column(name))
                for name in table_names
            }
        )
        .groupBy("table_name", "file", "size", "account_id")
        .agg(F.count("*").alias("rows"), F.sum("width").alias("width"))
    )
    is_purged = F.col("purged")
    file_stats_df = (
        flag_key_matches(account_stats_df, tables[QUEUE].select("account_id"), "purged")
        .groupBy("table_name", "file", "size")
        .agg(
            F.sum("rows").alias("rows"),
            sum_or_zero("rows", is_purged).alias("purged_rows"),
            (sum_or_zero("width", is_purged) / F.sum("width")).alias("purged_share"),
        )
    )
    has_purged_rows = F.col("purged_rows") > 0
    freed_bytes = F.round(F.col("size") * F.col("purged_share")).cast("long")
    totals_df = file_stats_df.groupBy("table_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("purged_rows").alias("purged_rows"),
        F.count("*").alias("files"),
        F.count_if(has_purged_rows).alias("files_touched"),
        F.sum("size").alias("stored_bytes"),
        F.sum(freed_bytes).alias("freed_bytes"),
        sum_or_zero(F.col("size") - freed_bytes, has_purged_rows).alias(
            "rewritten_bytes"
        ),
    )
    all_groups_df = create_small_df(
        totals_df.sparkSession, ((name,) for name in table_names), "table_name string"
    )
    return fill_missing_groups(totals_df, all_groups_df)


def _get_row_storage_stats(df: DataFrame, owner_col: str) -> DataFrame:
    """Return each row's ``account_id``, estimated ``width``, and source file hash and size."""
    return df.select(
        F.col(owner_col).alias("account_id"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        sum(map(_estimate_byte_size, df.schema), F.lit(1)).alias("width"),
    )


def _estimate_byte_size(column: StructField) -> Column:
    """Estimate the uncompressed size in bytes of each value in ``column``."""
    value = named(column.name)
    if isinstance(column.dataType, StringType | BinaryType):
        byte_size = F.octet_length(value)
    elif isinstance(column.dataType, AtomicType):
        byte_size = F.lit(
            {"boolean": 1, "int": 4, "date": 4}.get(column.dataType.simpleString(), 8)
        )
    else:
        byte_size = F.octet_length(value.cast("string"))
    return F.when(value.isNull(), 0).otherwise(byte_size)
