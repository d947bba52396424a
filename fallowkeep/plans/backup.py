"""The backup: archive everything that the queued accounts own, before any of them is purged."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.operators.archive import (
    DOCUMENT_KEY,
    archive_rows,
    archived_ids,
    select_queued_document_rows,
    required_documents,
    lookup_document_rows,
)
from fallowkeep.operators.grouping import union_all
from fallowkeep.operators.keys import filter_new_keys
from fallowkeep.plans.queue import rebuild_queue
from fallowkeep.plans.runs import StepCallback, mark_backup, reported
from fallowkeep.policy import DEFAULT_COLLECTIONS, DEFAULT_POLICY, Collection, Policy
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SCHEMAS
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import Store, StoredTable
from fallowkeep.sources.tables import Tables


class IncompleteBackup(RuntimeError):
    """Some rows of queued accounts are not known to be archived."""


def archive_table(store: Store) -> StoredTable:
    """The store's archive, with one folder per collection. It is empty until first written."""
    return store.table(ARCHIVE, empty=SCHEMAS[ARCHIVE], layout="collection")


def archive_related_rows(
    tables: Tables,
    queue: DataFrame,
    archive: StoredTable,
    as_of: datetime,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> int:
    """Append the documents that the queued accounts lack, in one write; returns how many.

    A stored document is never changed or doubled, so this is safe to repeat.
    """
    stored = archive.read()

    def absent(collection: Collection) -> DataFrame:
        rows = select_queued_document_rows(tables[collection.name], collection, queue)
        new = filter_new_keys(
            rows, archived_ids(stored, collection), collection.id_column
        )
        return archive_rows(new, collection, as_of)

    return archive.append_rows(union_all(map(absent, collections)))


def count_missing(
    tables: Tables,
    ids: DataFrame,
    archive: DataFrame,
    collections: Sequence[Collection],
) -> int:
    """The number of documents that the accounts ``ids`` need and ``archive`` does not have."""
    needed = Materialized(required_documents(tables, ids, collections))
    with needed as documents:
        return needed.count - _find_archived_keys(documents, archive).count()


def count_missing_in_batch(
    store: Store, batch: DataFrame, collections: Sequence[Collection]
) -> int:
    """``count_missing`` for one range of ids, which is pushed into every scan.

    The whole archive is searched only if something is not filed under an owner in that range.
    """
    lowest, highest = batch.agg(F.min("account_id"), F.max("account_id")).first()

    def in_range(rows: DataFrame, owner: str) -> DataFrame:
        return rows.filter(F.col(owner).between(F.lit(lowest), F.lit(highest)))

    tables = {
        entry.name: in_range(store[entry.name], entry.owner_column)
        for entry in collections
    }
    archive = archive_table(store).read()
    if not count_missing(tables, batch, in_range(archive, "account_id"), collections):
        return 0
    return count_missing(tables, batch, archive, collections)


def verify_backup(
    store: Store, collections: Sequence[Collection] = DEFAULT_COLLECTIONS
) -> int:
    """Count the queue's missing documents in the archive itself, and set the mark accordingly."""
    missing = count_missing(
        store, store[QUEUE], archive_table(store).read(), collections
    )
    mark_backup(store, complete=missing == 0)
    return missing


def complete_backup(
    store: Store,
    as_of: datetime,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
    on_step: StepCallback | None = None,
) -> None:
    """Archive what the stored queue still lacks, then verify and mark the backup.

    The queue is joined once, to keys only. Whole rows are fetched for the absent documents alone.
    Collections are stored one after the other, so a restart repeats none that is finished.
    """
    with reported(store, "backup", as_of, on_step) as report:
        queue = store[QUEUE]
        archive = archive_table(store)
        mark_backup(store, complete=False)
        needed = Materialized(required_documents(store, queue, collections))
        found = _find_archived_keys(needed.rows, archive.read())
        absent = Materialized(needed.rows.join(found, DOCUMENT_KEY, "left_anti")).rows
        for collection in collections:
            rows = lookup_document_rows(store[collection.name], collection, absent)
            added = archive.append_rows(archive_rows(rows, collection, as_of))
            report(collection.name, added=added)
        if (
            missing := needed.count
            - _find_archived_keys(needed.rows, archive.read()).count()
        ):
            raise IncompleteBackup(f"{missing} documents are still missing")
        mark_backup(store, complete=True)


def run_backup(
    store: Store,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
    on_step: StepCallback | None = None,
) -> None:
    """Queue the policy's candidates and archive their rows."""
    with reported(store, "queue rebuild", as_of, on_step) as report:
        report(QUEUE, backlog=rebuild_queue(store, as_of, policy))
    complete_backup(store, as_of, collections, on_step)


def _find_archived_keys(documents: DataFrame, archive: DataFrame) -> DataFrame:
    """The keys of those ``documents`` that ``archive`` has."""
    # Put this way round, a few documents are broadcast and the archive is only scanned.
    return (
        archive.select(*DOCUMENT_KEY)
        .distinct()
        .join(documents, DOCUMENT_KEY, "left_semi")
    )
