"""Archive maintenance: merge, refresh, compaction, expiry and reads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.functions.columns import is_true
from fallowkeep.functions.times import cutoff
from fallowkeep.operators.archive import (
    DOCUMENT_KEY,
    archive_rows,
    archived_ids,
    select_queued_document_rows,
    first_versions,
    filter_by_collection,
    missing_documents,
    required_documents,
)
from fallowkeep.operators.documents import decode_bodies, insert_if_absent
from fallowkeep.operators.grouping import union_all
from fallowkeep.operators.holds import spare_held
from fallowkeep.operators.keys import exclude_referenced
from fallowkeep.plans.backup import archive_table
from fallowkeep.policy import DEFAULT_COLLECTIONS, Age, Collection
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import WriteValidationError, Store

DOCUMENT_RETENTION = Age(months=12)


def merge_collection(store: Store, collection: Collection, as_of: datetime) -> int:
    """Merge a whole table into its archive collection and return the number of documents added.

    The merge is insert-only: existing documents are never overwritten. Rows with a null key are
    written to the table's quarantine.
    """
    df = store[collection.name]
    key = collection.id_column
    archive = archive_table(store)
    store.quarantine(collection.name).replace_rows(df.filter(F.col(key).isNull()))
    new_df = insert_if_absent(
        archived_ids(archive.read(), collection), df, key, collection.prefer
    )
    return archive.append_rows(archive_rows(new_df, collection, as_of))


def refresh_archive(
    store: Store,
    as_of: datetime,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> None:
    """Rewrite the queued accounts' documents from their live rows, just before a purge.

    All other documents are deduplicated to their first version.
    """
    queue = store[QUEUE]
    archive = archive_table(store)
    required_df = required_documents(store, queue, collections)
    unchanged_df = first_versions(archive.read()).join(
        required_df, DOCUMENT_KEY, "left_anti"
    )
    refreshed_dfs = (
        archive_rows(
            select_queued_document_rows(store[collection.name], collection, queue),
            collection,
            as_of,
        )
        for collection in collections
    )
    archive.replace_rows(union_all([*refreshed_dfs, unchanged_df]))


def compact_archive(store: Store) -> int:
    """Keep only the first version of each document and return the number of documents.

    The new files are committed only after verifying that they contain every existing document.
    """
    archive = archive_table(store)
    existing_df = archive.read()

    def validate_no_data_loss(compacted_df: DataFrame) -> None:
        if missing_count := missing_documents(
            existing_df.select(*DOCUMENT_KEY).distinct(), compacted_df
        ).count():
            raise WriteValidationError(
                f"compaction would lose {missing_count} documents"
            )

    return archive.replace_rows(
        first_versions(existing_df), check=validate_no_data_loss
    )


def find_expired_owners(
    store: Store, as_of: datetime, retention: Age = DOCUMENT_RETENTION
) -> DataFrame:
    """Return each deleted, unqueued ``account_id`` last archived more than ``retention`` ago.

    A row with a null ``archived_at`` prevents its owner from expiring.
    """
    owners = (
        archive_table(store)
        .read()
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.every(is_true(F.col("archived_at") < cutoff(as_of, retention))).alias(
                "old"
            )
        )
    )
    references = [(store["accounts"], "id"), (store[QUEUE], "account_id")]
    stale_owners = owners.filter("old").select("account_id")
    return exclude_referenced(stale_owners, "account_id", references, "ignore")


def expire_archive(
    store: Store, as_of: datetime, retention: Age = DOCUMENT_RETENTION
) -> int:
    """Delete all archive rows of expired owners and return the number of rows deleted.

    Owners are selected by ``find_expired_owners``, excluding those under a legal hold.
    """
    with Materialized(
        spare_held(find_expired_owners(store, as_of, retention), store, as_of)
    ) as expired_ids:
        return archive_table(store).delete_by_keys("account_id", expired_ids)


def read_collection(
    store: Store, name: str, body_schema: StructType | str
) -> DataFrame:
    """Read all archive rows of a collection, parsing each body once with ``body_schema``.

    Returns ``doc_id``, ``archived_at``, ``status`` and the parsed fields. Rows whose status is not
    ``ok`` are also written, with their raw body, to the quarantine of ``<name>_documents``.
    """
    decoded_df = decode_bodies(
        filter_by_collection(archive_table(store).read(), name), body_schema
    )
    is_invalid = F.col("status") != "ok"
    df = Materialized(
        decoded_df.withColumn("body", F.when(is_invalid, F.col("body")))
    ).rows
    store.quarantine(f"{name}_documents").replace_rows(
        df.filter(is_invalid).drop("record")
    )
    return df.select("doc_id", "archived_at", "status", "record.*")
