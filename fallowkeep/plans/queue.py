"""Jobs that populate and revalidate the purge queue.

The queue table has an ``account_id`` column. Optional extra columns record why an id was queued.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.times import cutoff
from fallowkeep.operators.bloom import build_bloom_filter, filter_definitely_absent
from fallowkeep.operators.candidates import (
    unguarded_candidates,
    guard_mentions,
    select_candidates,
)
from fallowkeep.operators.grouping import count_by_key, union_all
from fallowkeep.operators.holds import spare_held
from fallowkeep.operators.keys import account_ids, exclude_referenced
from fallowkeep.operators.sweep import NULL_KEY_RULES, sweep_tables
from fallowkeep.plans.runs import mark_backup
from fallowkeep.policy import DEFAULT_POLICY, Age, Policy
from fallowkeep.reports.queue import queue_status
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Tables

GUARD_SUMMARY = "guard_summary"
QUEUE_STATUS = "queue_status"


def find_accounts_to_purge(
    tables: Tables, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the policy's purge candidates, including those under a legal hold.

    Null guard keys that the daily sweep deletes are ignored, whether or not it has run yet.
    """
    return select_candidates(sweep_tables(tables, NULL_KEY_RULES, as_of), policy, as_of)


def rebuild_queue(
    store: Store, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> int:
    """Overwrite the queue with the purge candidates that are not under a legal hold.

    Each account is queued with its ``level`` and ``tier``. Returns the number of queued accounts.
    """
    candidates_df = spare_held(
        find_accounts_to_purge(store, as_of, policy), store, as_of
    )
    mark_backup(store, complete=False)
    return store.table(QUEUE).replace_rows(
        candidates_df.select("account_id", "level", "tier")
    )


def merge_into_queue(store: Store, as_of: datetime, policy: Policy) -> DataFrame:
    """Run ``rebuild_queue`` and report for each id whether it was inserted, kept or deleted."""
    previous_queue_df = store[QUEUE]
    rebuild_queue(store, as_of, policy)
    counts_df = count_by_key(
        ["account_id"], rows_before=previous_queue_df, rows_after=store[QUEUE]
    )
    action_conditions = {
        "insert": F.col("rows_before") == 0,
        "delete": F.col("rows_after") == 0,
    }
    action = first_match(action_conditions, "keep").alias("action")
    return counts_df.select("account_id", action, "rows_before", "rows_after")


def extend_queue(store: Store, ids_df: DataFrame) -> int:
    """Append the ``account_id`` rows in ``ids_df`` to the queue without deduplicating."""
    queue = store.table(QUEUE)
    mark_backup(store, complete=False)
    return queue.append_rows(union_all([queue.read().limit(0), ids_df], pad=True))


def banned_accounts(tables: Tables) -> DataFrame:
    """Return the ids of all banned accounts, for use with ``extend_queue``."""
    return account_ids(tables["accounts"].filter("banned"))


def unused_accounts(
    tables: Tables, as_of: datetime, grace_period: Age = Age(days=7)
) -> DataFrame:
    """Return the ids of accounts older than ``grace_period`` with no logons, for ``extend_queue``."""
    past_grace_ids = account_ids(
        tables["accounts"].filter(F.col("registered_at") < cutoff(as_of, grace_period))
    )
    return exclude_referenced(
        past_grace_ids, "account_id", [(tables["logons"], "account_id")], "ignore"
    )


def revalidate_queue(
    store: Store, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate the queue and drop ineligible ids. Returns the ``queue_status`` report used."""
    store.table(QUEUE_STATUS).replace_rows(queue_status(store, policy, as_of))
    status_df = store[QUEUE_STATUS]
    eligible_df = status_df.filter(F.col("status") == "eligible")
    store.table(QUEUE).replace_rows(eligible_df.select("account_id"))
    return status_df


def build_guard_bloom_filter(store: Store, policy: Policy = DEFAULT_POLICY) -> None:
    """Store a Bloom filter of all protected ids (a few bytes each) for ``approximate_candidates``."""
    guard_references_df = guard_mentions(store, policy.guards)
    store.table(GUARD_SUMMARY).replace_rows(
        build_bloom_filter(guard_references_df, "account_id")
    )


def approximate_candidates(
    store: Store, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return purge candidates using the Bloom filter instead of scanning the guard tables.

    False positives may exclude a few candidates, but an account that was protected when
    ``build_guard_bloom_filter`` ran is never selected. Null guard keys are ignored.
    """
    candidates_df = unguarded_candidates(
        store["accounts"], store["logons"], policy, as_of
    )
    return filter_definitely_absent(candidates_df, "account_id", store[GUARD_SUMMARY])
