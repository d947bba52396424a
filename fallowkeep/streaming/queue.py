"""Streaming jobs that update the purge queue from logon and payment events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallowkeep.functions.times import moment
from fallowkeep.operators.candidates import account_tiers, guard_mentions, tier_cutoff
from fallowkeep.operators.filters import keep_unaffiliated
from fallowkeep.operators.grouping import union_all
from fallowkeep.plans.runs import mark_backup
from fallowkeep.policy import EVENT_LOG_POLICY, Policy
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import Store, StoredTable
from fallowkeep.sources.tables import Tables
from fallowkeep.streaming.inbox import AVAILABLE_NOW_TRIGGER, Trigger, follow
from fallowkeep.streaming.state import (
    aggregate_by_key,
    merge_aggregates,
    refresh_on_clock_change,
)


def keep_queue_current(
    streams: Tables,
    store: Store,
    as_of: datetime,
    policy: Policy = EVENT_LOG_POLICY,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Sync the queue with the purge candidates at ``as_of``, using the logon and guard streams.

    The job owns the queue. It re-evaluates the accounts in each micro-batch from one state row per
    account. Restarting it with a new ``as_of`` re-evaluates all accounts, without reading any log.
    """
    if (policy.activity, policy.nulls) != ("latest", "ignore"):
        raise ValueError(
            "streams need a policy that goes by the latest logon and ignores nulls"
        )
    job_name = "purge_candidates"
    queue = store.table(QUEUE)
    state_table = store.table(
        "account_signals",
        empty="account_id bigint, last_seen_at timestamp_ntz, protected boolean",
    )
    aggregations = {"last_seen_at": F.max, "protected": F.bool_or}

    def select_candidates(accounts_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return (
            account_tiers(keep_unaffiliated(accounts_df, "clan_id"), policy.tiers)
            .join(state_df.filter("NOT protected").drop("protected"), "account_id")
            .filter(F.col("last_seen_at") < tier_cutoff(policy.tiers, as_of))
        )

    def rebuild_queue() -> None:
        mark_backup(store, complete=False)
        queue.replace_rows(select_candidates(store["accounts"], state_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Materialized(aggregate_by_key(batch_df, aggregations)) as updates_df:
            merge_aggregates(state_table, updates_df, aggregations)
            changed_ids_df = updates_df.select("account_id")
            accounts_df = store["accounts"].join(
                changed_ids_df.toDF("id"), "id", "left_semi"
            )
            state_df = state_table.read().join(
                changed_ids_df, "account_id", "left_semi"
            )
            mark_backup(store, complete=False)
            queue.amend(changed_ids_df, select_candidates(accounts_df, state_df))

    refresh_on_clock_change(store, job_name, as_of, rebuild_queue)
    return follow(
        _union_activity_streams(streams, policy),
        store,
        job_name,
        process_batch,
        trigger,
    )


def cancel_active(
    streams: Tables,
    store: Store,
    since: datetime,
    until: datetime,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Dequeue accounts with a logon or payment between ``since`` and ``until``, inclusive.

    The cause is recorded first (see ``get_cancellations``) and is updated if an earlier event
    arrives late.
    """
    cancellations_table = _get_cancellations_table(store)
    queue = store.table(QUEUE)
    aggregations = {"seen_at": F.min, "paid_at": F.min}

    def filter_to_window(name: str, time_column: str) -> DataFrame:
        events_df = streams[name].select("account_id", time_column)
        return events_df.filter(
            F.col(time_column).between(moment(since), moment(until))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Materialized(aggregate_by_key(batch_df, aggregations)) as updates_df:
            ever_queued_df = union_all(
                table.read().select("account_id")
                for table in (queue, cancellations_table)
            )
            matched_ids_df = ever_queued_df.join(
                updates_df, "account_id", "left_semi"
            ).distinct()
            with Materialized(
                updates_df.join(matched_ids_df, "account_id")
            ) as cancelled_df:
                merge_aggregates(cancellations_table, cancelled_df, aggregations)
                queue.amend(cancelled_df.select("account_id"))

    activity_df = union_all(
        [
            filter_to_window("logons", "seen_at"),
            filter_to_window("payments", "paid_at"),
        ],
        pad=True,
    )
    return follow(activity_df, store, "queue_cancellation", process_batch, trigger)


def get_cancellations(store: Store) -> DataFrame:
    """Return each cancelled ``account_id`` with its ``cancelled_at`` and ``cause``.

    If the first logon and first payment have the same timestamp, the cause is the payment.
    """
    cancelled_at = F.least("seen_at", "paid_at")
    cause = (
        F.when(F.col("paid_at") == cancelled_at, "payment")
        .otherwise("logon")
        .alias("cause")
    )
    return (
        _get_cancellations_table(store)
        .read()
        .select("account_id", cancelled_at.alias("cancelled_at"), cause)
    )


def _union_activity_streams(streams: Tables, policy: Policy) -> DataFrame:
    """Union the logon and guard streams into ``account_id``, ``last_seen_at`` and ``protected``."""
    activity_dfs = [
        streams["logons"].selectExpr(
            "account_id", "seen_at AS last_seen_at", "false AS protected"
        ),
        guard_mentions(streams, policy.guards).selectExpr(
            "account_id", "true AS protected"
        ),
    ]
    return union_all(activity_dfs, pad=True).filter("account_id IS NOT NULL")


def _get_cancellations_table(store: Store) -> StoredTable:
    schema = "account_id bigint, seen_at timestamp_ntz, paid_at timestamp_ntz"
    return store.table("queue_cancellations", empty=schema)
