"""Jobs that delete queued accounts.

There are no multi-table transactions, so every job here updates the queue last. An id is never
dequeued while its account still exists, and an interrupted job can be completed by rerunning it.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.operators.archive import (
    find_unrestorable_documents,
    flag_archived,
    required_documents,
)
from fallowkeep.operators.filters import delete_where
from fallowkeep.operators.grouping import count_by_key
from fallowkeep.operators.holds import held_accounts
from fallowkeep.operators.keys import account_ids, delete_by_keys, select_by_keys
from fallowkeep.operators.queue import due_batch
from fallowkeep.operators.skew import fits_broadcast
from fallowkeep.plans.backup import (
    IncompleteBackup,
    archive_table,
    count_missing_in_batch,
    verify_backup,
)
from fallowkeep.plans.runs import (
    StepCallback,
    backup_is_complete,
    log,
    mark_backup,
    reported,
)
from fallowkeep.policy import DEFAULT_COLLECTIONS, DEFAULT_PACING, Collection, Pacing
from fallowkeep.session import run_concurrently
from fallowkeep.sources.schemas import (
    DEPENDENT_TABLES,
    LEGAL_HOLDS,
    QUEUE,
    owner_column,
)
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import Store, StoredTable

BATCH = "batch"
MISSING_DOCUMENTS = "missing_documents"
UNRESTORABLE_DOCUMENTS = "unrestorable_documents"
PURGE_DECISIONS = "purge_decisions"


class PurgeRound(NamedTuple):
    """Metrics for a single purge round."""

    started_at: datetime
    backlog: int
    quota: int
    batch_rows: int
    highest_id: int | None
    accounts_deleted: int
    accounts_left: int
    queue_left: int


class PurgeAttempt(NamedTuple):
    """The number of missing documents, and the round's metrics if none were missing."""

    missing: int
    round: PurgeRound | None


def run_purge_round(
    store: Store,
    as_of: datetime,
    pacing: Pacing = DEFAULT_PACING,
    on_step: StepCallback | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> PurgeRound | None:
    """Delete one batch of the lowest queued ids, sized to empty the queue by midnight.

    Does nothing and returns ``None`` unless the backup success marker is set. The marker is
    cleared once the queue is empty. Eligibility is not revalidated, and dependent rows are not
    deleted. ``check`` is called with the batch before any changes and can raise to abort the round.
    """
    if not backup_is_complete(store):
        log.warning("purge refused: the backup is not known to be complete")
        return None
    with reported(store, "purge", as_of, on_step) as report:
        accounts = store.table("accounts")
        queue = store.table(QUEUE)
        batch = store.table(BATCH)
        backlog = queue.count()
        batch_rows = batch.replace_rows(
            due_batch(queue.read(), backlog, as_of, pacing), check
        )
        report(BATCH, rows=batch_rows)
        batch_df = batch.read()
        id_col = F.col("account_id")
        min_id, max_id, non_null_count = batch_df.agg(
            F.min(id_col), F.max(id_col), F.count(id_col)
        ).first()
        deleted_count = _delete_batch(
            accounts, "id", batch_df, min_id, max_id, unique=True
        )
        report("accounts", deleted=deleted_count)
        _delete_batch(queue, "account_id", batch_df, min_id, max_id, unique=False)
        if non_null_count < batch_rows:
            queue.delete_where(id_col.isNull())
        remaining_count = queue.count()
        if not remaining_count:
            mark_backup(store, complete=False)
        report(QUEUE, backlog=remaining_count)
    quota = pacing.quota(backlog, as_of)
    return PurgeRound(
        as_of,
        backlog,
        quota,
        batch_rows,
        max_id,
        deleted_count,
        accounts.count(),
        remaining_count,
    )


def run_checked_purge_round(
    store: Store,
    as_of: datetime,
    pacing: Pacing = DEFAULT_PACING,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> PurgeAttempt:
    """Verify the archive, ignoring any existing success marker, and run a round if it is complete."""
    missing_count = verify_backup(store, collections)
    return PurgeAttempt(missing_count, run_purge_round(store, as_of, pacing))


def run_purge(
    store: Store,
    as_of: datetime,
    pacing: Pacing = DEFAULT_PACING,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> None:
    """Run one scheduled purge round, raising ``IncompleteBackup`` if documents are missing.

    The full queue is validated against the archive only when the backup is not marked complete.
    Every batch is validated, which scans only its id range. Ids placed under a legal hold since
    they were queued are removed from the queue first.
    """

    def raise_if_missing(missing_count: int) -> None:
        if missing_count:
            mark_backup(store, complete=False)
            raise IncompleteBackup(
                f"purge refused: {missing_count} documents are missing"
            )

    def validate_batch(batch_df: DataFrame) -> None:
        raise_if_missing(count_missing_in_batch(store, batch_df, collections))

    if LEGAL_HOLDS in store:
        store.table(QUEUE).delete_by_keys(
            "account_id", held_accounts(store[LEGAL_HOLDS], as_of)
        )
    if not backup_is_complete(store):
        raise_if_missing(verify_backup(store, collections))
    run_purge_round(store, as_of, pacing, check=validate_batch)


def drain_queue(
    store: Store, start_time: datetime, pacing: Pacing = DEFAULT_PACING
) -> Iterator[PurgeRound]:
    """Yield purge rounds until the queue is empty, advancing the logical time by one period each.

    Rounds run lazily as the caller iterates; the generator never sleeps.
    """
    as_of = start_time
    while store.table(QUEUE).count():
        round_result = run_purge_round(store, as_of, pacing)
        if round_result is None:
            raise IncompleteBackup("cannot drain the queue without a complete backup")
        yield round_result
        as_of += pacing.period
    mark_backup(store, complete=False)


def cascade_purge(
    store: Store,
    as_of: datetime,
    dependent_tables: Sequence[str] = DEPENDENT_TABLES,
    on_step: StepCallback | None = None,
) -> None:
    """Delete all queued accounts at once, cascading to their rows in ``dependent_tables``.

    On a rerun, completed tables are not rewritten because none of their files contain a queued id.
    """
    with reported(store, "cascade purge", as_of, on_step) as report:
        queue = store.table(QUEUE)
        if not backup_is_complete(store) and queue.count():
            raise IncompleteBackup("cannot purge the queue without a complete backup")
        queued_ids = queue.read().select("account_id")

        def purge_table(name: str) -> None:
            table = store.table(name)
            owner_key = owner_column(name)
            report(
                name,
                deleted=table.delete_by_keys(
                    owner_key, queued_ids, unique=name == "accounts"
                ),
            )

        run_concurrently(store.spark, purge_table, ["accounts", *dependent_tables])
        queue.replace_rows(queue.read().limit(0))
        mark_backup(store, complete=False)
        report(QUEUE, backlog=0)


def purge_covered_accounts(
    store: Store, collections: Sequence[Collection] = DEFAULT_COLLECTIONS
) -> DataFrame:
    """Purge the queued accounts that are fully archived, leaving only blocked ones in the queue.

    Writes the blocking documents to ``missing_documents``. Returns one row per queued id with the
    ``expected`` and ``missing`` document counts and the ``action``: held, purged or dequeued.
    """
    required_df = required_documents(store, store[QUEUE], collections)
    with Materialized(
        flag_archived(required_df, archive_table(store).read())
    ) as expected_df:
        missing_df = expected_df.filter("NOT archived").drop("archived")
        store.table(MISSING_DOCUMENTS).replace_rows(missing_df)
        return _purge_unblocked_accounts(
            store, "missing > 0", expected=expected_df, missing=missing_df
        )


def purge_restorable_accounts(
    store: Store, collections: Sequence[Collection] = DEFAULT_COLLECTIONS
) -> DataFrame:
    """Purge the queued accounts whose documents all decode, leaving only blocked ones in the queue.

    Writes the blocking documents to ``unrestorable_documents``. Returns one row per queued id with
    the ``missing`` and ``unreadable`` document counts and the ``action``: held, purged or dequeued.
    """
    unrestorable_df = find_unrestorable_documents(
        store, store[QUEUE], archive_table(store).read(), collections
    )
    store.table(UNRESTORABLE_DOCUMENTS).replace_rows(unrestorable_df)
    documents_by_problem = {
        problem: store[UNRESTORABLE_DOCUMENTS].filter(F.col("problem") == problem)
        for problem in ("missing", "unreadable")
    }
    return _purge_unblocked_accounts(
        store, "missing + unreadable > 0", **documents_by_problem
    )


def _purge_unblocked_accounts(
    store: Store, block_condition: str, **documents: DataFrame
) -> DataFrame:
    """Count ``documents`` per queued id, and purge the ids that do not match ``block_condition``."""
    live_ids = account_ids(store["accounts"])
    counts_df = count_by_key(
        ["account_id"], queued=store[QUEUE], live=live_ids, **documents
    )
    action = first_match(
        {"held": F.expr(block_condition), "purged": F.col("live") > 0}, "dequeued"
    )
    actions_df = (
        counts_df.filter("queued > 0")
        .withColumn("action", action)
        .drop("queued", "live")
    )
    store.table(PURGE_DECISIONS).replace_rows(actions_df)

    decisions_df = store[PURGE_DECISIONS]
    purge_ids, blocked_ids = (
        decisions_df.filter(F.col("action") == name).select("account_id")
        for name in ("purged", "held")
    )
    mark_backup(store, complete=False)
    store.table("accounts").delete_by_keys("id", purge_ids, unique=True)
    store.table(QUEUE).replace_rows(blocked_ids)
    return decisions_df


def _delete_batch(
    table: StoredTable,
    key: str,
    batch_df: DataFrame,
    min_id: int,
    max_id: int | None,
    unique: bool,
) -> int:
    """Delete the batch's ids, using its id range to limit the files rewritten and rows joined."""
    if max_id is None:
        return 0
    in_range = F.col(key).between(min_id, max_id)

    def select_remaining_rows(df: DataFrame) -> DataFrame:
        if fits_broadcast(batch_df):
            return delete_by_keys(df, key, batch_df, unique)
        unmatched_df = delete_by_keys(df.filter(in_range), key, batch_df, unique)
        return delete_where(df, in_range).unionByName(unmatched_df)

    def select_matching_rows(df: DataFrame) -> DataFrame:
        return select_by_keys(df.filter(in_range), key, batch_df, unique)

    return table.delete(select_matching_rows, select_remaining_rows, likely=True)
