"""Clean up the orphaned rows left by purges, which do not cascade to dependent tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.operators.archive import flag_archived
from fallowkeep.operators.graph import follow_chains
from fallowkeep.operators.grouping import count_by_key, union_labelled
from fallowkeep.operators.keys import (
    account_ids,
    flag_has_owner,
    referenced_keys,
    select_by_keys,
)
from fallowkeep.operators.skew import detect_hot_keys, lookup_join
from fallowkeep.plans.backup import archive_related_rows, archive_table
from fallowkeep.policy import INVENTORY, WALLETS, Collection
from fallowkeep.session import run_concurrently
from fallowkeep.sources.scratch import Materialized, settled
from fallowkeep.sources.store import Store


@settled
def archive_and_sweep_orphans(
    store: Store,
    as_of: datetime,
    collections: Sequence[Collection] = (INVENTORY, WALLETS),
) -> DataFrame:
    """Archive, then delete, the rows whose owner no longer exists. Rows with a null owner are kept.

    Returns one row per document, with whether this run ``added`` it and its ``rows_deleted`` count.
    """
    owner_columns = {c.name: c.owner_column for c in collections}
    owners = referenced_keys(
        (store[name], column) for name, column in owner_columns.items()
    )
    unmatched_owners = owners.dropna().join(
        account_ids(store["accounts"]), "account_id", "left_anti"
    )
    archive = archive_table(store)
    archive_snapshot = archive.read()

    with Materialized(unmatched_owners) as missing_ids:

        def find_orphans(name: str) -> tuple[str, DataFrame]:
            return (
                name,
                Materialized(
                    select_by_keys(store[name], owner_columns[name], missing_ids)
                ).rows,
            )

        def delete_orphans(name: str) -> int:
            return store.table(name).delete_by_keys(owner_columns[name], missing_ids)

        orphan_dfs = dict(run_concurrently(store.spark, find_orphans, owner_columns))
        archive_related_rows(orphan_dfs, missing_ids, archive, as_of, collections)
        run_concurrently(store.spark, delete_orphans, owner_columns)

    keys_by_collection = {
        c.name: orphan_dfs[c.name].selectExpr(
            f"{c.id_column} AS doc_id", f"{c.owner_column} AS account_id"
        )
        for c in collections
    }
    deleted_df = union_labelled(keys_by_collection, "collection")
    documents = flag_archived(
        count_by_key(deleted_df.columns, rows_deleted=deleted_df), archive_snapshot
    )
    return documents.select(
        *deleted_df.columns, (~F.col("archived")).alias("added"), "rows_deleted"
    )


@settled
def sweep_orphan_chains(store: Store) -> DataFrame:
    """Delete inventory items whose owner or container is missing, cascading to nested items.

    Returns each deleted ``id`` with its ``reason`` and ``pass_no``, the iteration in which repeated
    orphan deletion would remove it. The table is rewritten once, regardless of nesting depth.
    """
    inventory = store.table("inventory")
    items = _with_orphan_reason(inventory.read(), store["accounts"])
    # Each chain ends at an orphaned item. Valid top-level items are filtered out, so any chain
    # that leads to one drops out of the traversal.
    candidates = Materialized(
        items.filter("fault IS NOT NULL OR container_id IS NOT NULL")
    ).rows
    parent_id = F.when(F.col("fault").isNull(), F.col("container_id"))
    chains = follow_chains(
        candidates.select(F.col("id").alias("node"), parent_id.alias("next"))
    )
    to_delete_df = chains.selectExpr("node AS id", "int(steps + 1) AS pass_no")
    inventory.delete_by_keys("id", to_delete_df.select("id"), unique=True)

    reasons_df = candidates.selectExpr("id", "fault AS reason").dropna()
    return to_delete_df.join(reasons_df, "id", "left").fillna({"reason": "container"})


def _with_orphan_reason(inventory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each item's ``id``, ``container_id`` and ``fault`` (its missing reference, if any)."""
    items = inventory.select("id", "account_id", "container_id")
    containers = items.select(F.col("container_id").alias("id")).dropna().distinct()
    missing_containers = containers.join(items, "id", "left_anti").withColumn(
        "lost", F.lit(True)
    )
    flagged_df = flag_has_owner(items, accounts, "account_id", "id")
    hot_keys = detect_hot_keys(items, "container_id")
    joined_df = lookup_join(
        flagged_df,
        "container_id",
        Materialized(missing_containers).rows,
        "id",
        "left",
        hot_keys,
    )
    reason = first_match({"owner": ~F.col("has_owner"), "container": F.col("lost")})
    return joined_df.select("id", "container_id", reason.alias("fault"))
