"""Jobs that restore purged accounts from the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.operators.archive import (
    first_versions,
    filter_by_collection,
    decode_archived_rows,
)
from fallowkeep.operators.candidates import first_and_last_logons
from fallowkeep.operators.keys import account_ids, flag_key_matches, select_by_keys
from fallowkeep.plans.backup import archive_table
from fallowkeep.policy import ACCOUNTS, DEFAULT_COLLECTIONS, Collection
from fallowkeep.session import run_concurrently
from fallowkeep.sources.scratch import Materialized, settled
from fallowkeep.sources.store import Store


def find_returning_players(store: Store) -> DataFrame:
    """Return the ``account_id`` of each purged account with a logon after it was first archived."""
    first_archived_df = (
        filter_by_collection(archive_table(store).read(), ACCOUNTS.name)
        .groupBy(F.col("doc_id").alias("account_id"))
        .agg(F.min("archived_at").alias("archived_at"))
    )
    return (
        first_archived_df.join(
            account_ids(store["accounts"]), "account_id", "left_anti"
        )
        .join(first_and_last_logons(store["logons"]), "account_id")
        .filter(F.col("last_seen_at") > F.col("archived_at"))
        .select("account_id")
    )


def restore_accounts(
    store: Store,
    owners: DataFrame,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> dict[str, DataFrame]:
    """Restore the first version of each document belonging to ``owners`` to its source table.

    Live rows are never modified, and unreadable documents are quarantined under
    ``<table>_restore``. Accounts are restored last, so rerunning an interrupted job finds the same
    returning players.

    Returns:
        A mapping from collection name to its documents, with their ``outcome`` (present,
        unreadable or restored) and the restored ``row``.
    """
    collection_names = [collection.name for collection in collections]
    documents_df = _get_owner_documents(
        filter_by_collection(archive_table(store).read(), *collection_names), owners
    )

    def restore_collection(collection: Collection) -> tuple[str, DataFrame]:
        table = store.table(collection.name)
        outcomes_df = Materialized(
            _with_restore_outcome(documents_df, collection, table.read())
        ).rows
        unreadable_df = outcomes_df.filter(F.col("outcome") == "unreadable")
        quarantine = store.quarantine(
            f"{collection.name}_restore", empty=documents_df.schema
        )
        quarantine.append_rows(
            unreadable_df.select(documents_df.columns).join(
                quarantine.read(), "doc_id", "left_anti"
            )
        )
        table.append_rows(
            outcomes_df.filter(F.col("outcome") == "restored").select("row.*")
        )
        return collection.name, outcomes_df

    dependents = [
        collection for collection in collections if collection.name != ACCOUNTS.name
    ]
    accounts = [
        collection for collection in collections if collection.name == ACCOUNTS.name
    ]
    return dict(
        [
            *run_concurrently(store.spark, restore_collection, dependents),
            *map(restore_collection, accounts),
        ]
    )


@settled
def _get_owner_documents(archive: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the first versions belonging to ``owners``, without ranking unrelated documents.

    Versions of a document may have different owners, so all its versions are retained until the
    first one has been identified.
    """
    owners = Materialized(owners).rows
    owned_df = select_by_keys(archive, "account_id", owners)
    with Materialized(owned_df.select("doc_id").distinct()) as doc_ids:
        first_versions_df = Materialized(
            first_versions(select_by_keys(archive, "doc_id", doc_ids))
        ).rows
    return select_by_keys(first_versions_df, "account_id", owners)


def _with_restore_outcome(
    documents_df: DataFrame, collection: Collection, live_df: DataFrame
) -> DataFrame:
    decoded_df = decode_archived_rows(
        filter_by_collection(documents_df, collection.name), collection, live_df.schema
    )
    skip_conditions = {
        "present": F.col("present"),
        "unreadable": F.col("status") != "ok",
    }
    return (
        flag_key_matches(
            decoded_df, live_df.select(collection.id_column).toDF("doc_id"), "present"
        )
        .withColumn("outcome", first_match(skip_conditions, "restored"))
        .withColumn("row", F.when(~F.col("present"), F.col("row")))
        .select(*documents_df.columns, "outcome", "row")
    )
