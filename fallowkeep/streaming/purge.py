"""Streaming jobs that archive incoming rows and process deletion requests."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fallowkeep.plans.backup import archive_related_rows, archive_table
from fallowkeep.policy import DEFAULT_COLLECTIONS, Collection
from fallowkeep.sources.schemas import QUEUE, SCHEMAS
from fallowkeep.sources.store import CommitMarker, Store, StoredTable
from fallowkeep.sources.tables import Tables
from fallowkeep.streaming.inbox import AVAILABLE_NOW_TRIGGER, Trigger, follow


def archive_arrivals(
    streams: Tables,
    store: Store,
    collection: Collection,
    now: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Archive the queued accounts' rows from a collection's stream, writing each document once.

    Rows are deduplicated against the archive, so redelivery is idempotent. Documents are
    timestamped with ``now``, which defaults to the processing time of their micro-batch.
    """
    name = collection.name
    archive = archive_table(store)
    if not collection.prefer:
        # A key that is unique in its source table can still arrive twice in one micro-batch.
        tiebreak_columns = tuple(streams[name].drop(collection.id_column).columns)
        collection = replace(collection, prefer=tiebreak_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive_related_rows(
            {name: batch_df}, store[QUEUE], archive, now or datetime.now(), [collection]
        )

    return follow(streams[name], store, f"archive_{name}", process_batch, trigger)


def served_requests(store: Store) -> StoredTable:
    """Return the table with one row per processed deletion request, including duplicates."""
    return store.table("served_requests", empty=SCHEMAS[QUEUE])


def serve_deletion_requests(
    streams: Tables,
    store: Store,
    now: datetime | None = None,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Archive the related rows of each account in the queue stream, then delete the account."""
    job_name = "deletion_requests"
    processed_table = served_requests(store)
    archive = archive_table(store)
    accounts_table = store.table("accounts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive_related_rows(
            store, batch_df, archive, now or datetime.now(), collections
        )
        accounts_table.amend(batch_df.toDF("id").dropna().distinct())
        processed_table.append_rows(batch_df, CommitMarker(job_name, batch_id))

    return follow(
        streams[QUEUE].select("account_id"), store, job_name, process_batch, trigger
    )
