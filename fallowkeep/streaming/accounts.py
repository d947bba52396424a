"""Account-level tables that are updated incrementally from the log streams."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallowkeep.functions.times import moment
from fallowkeep.operators.candidates import account_tiers, guard_mentions, tier_cutoff
from fallowkeep.operators.grouping import union_all
from fallowkeep.policy import DEFAULT_GUARDS, DEFAULT_TIERS, Age, Guard, Tier
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import Store, StoredTable
from fallowkeep.sources.tables import Tables
from fallowkeep.streaming.inbox import AVAILABLE_NOW_TRIGGER, Trigger, follow
from fallowkeep.streaming.state import (
    aggregate_by_key,
    merge_aggregates,
    refresh_on_clock_change,
)

# A policy with only this guard builds its queue from protected_accounts, without scanning ledgers.
STREAMED_GUARD = Guard(
    "protected_accounts", "protected_accounts", "account_id", "last_at"
)


def get_protected_accounts_table(store: Store) -> StoredTable:
    """Return the table with one row per protected account.

    ``sources`` is a bitmask of the guard tables that reference the account.
    """
    schema = "account_id bigint, sources bigint, first_at timestamp_ntz, last_at timestamp_ntz"
    return store.table(STREAMED_GUARD.table, empty=schema)


def track_protected_accounts(
    streams: Tables,
    store: Store,
    guards: Sequence[Guard] = DEFAULT_GUARDS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the protected accounts table from one stream per guard table."""
    source_tables = list(dict.fromkeys(guard.table for guard in guards))
    guard_events_df = union_all(
        guard_mentions(streams, [guard]).select(
            "account_id",
            F.lit(1 << source_tables.index(guard.table)).cast("long").alias("sources"),
            F.col("at").alias("first_at"),
            F.col("at").alias("last_at"),
        )
        for guard in guards
    )
    table = get_protected_accounts_table(store)
    aggregations = {"sources": F.bit_or, "first_at": F.min, "last_at": F.max}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Materialized(aggregate_by_key(batch_df, aggregations)) as updates_df:
            merge_aggregates(table, updates_df, aggregations)

    valid_events_df = guard_events_df.filter("account_id IS NOT NULL")
    return follow(valid_events_df, store, "protected_accounts", process_batch, trigger)


def get_dormancy_periods_table(store: Store) -> StoredTable:
    """Return the table with one row per inactivity gap longer than the tier's idle limit.

    ``returned_at`` is null while the account is still dormant.
    """
    schema = "account_id bigint, started_at timestamp_ntz, tier string, returned_at timestamp_ntz"
    return store.table("dormant_spells", empty=schema)


def track_dormant_spells(
    streams: Tables,
    store: Store,
    now: datetime,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the dormancy periods table as of ``now``.

    A late-arriving logon splits or removes a period. Periods last at least a day, so only each
    day's first and last logon are stored. That limits even a bot to one row per day, so an
    account's periods can be recomputed whenever it logs on. Restarting the job with a new ``now``
    recomputes them for all accounts, without rereading old logons.
    """
    if any(tier.idle_limit == Age() for tier in tiers):
        raise ValueError("every idle limit must be at least one day")
    job_name = "dormant_spells"
    schema = (
        "account_id bigint, day date, first_at timestamp_ntz, last_at timestamp_ntz"
    )
    days_table = store.table("logon_days", empty=schema)
    periods_table = get_dormancy_periods_table(store)
    aggregations = {"first_at": F.min, "last_at": F.max}

    def compute_periods(logon_days_df: DataFrame) -> DataFrame:
        return _find_dormancy_periods(logon_days_df, store["accounts"], tiers, now)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Materialized(aggregate_by_key(batch_df, aggregations)) as updates_df:
            merge_aggregates(days_table, updates_df, aggregations)
            changed_ids_df = updates_df.select("account_id").distinct()
            logon_days_df = days_table.read().join(
                changed_ids_df, "account_id", "left_semi"
            )
            periods_table.amend(changed_ids_df, compute_periods(logon_days_df))

    refresh_on_clock_change(
        store,
        job_name,
        now,
        lambda: periods_table.replace_rows(compute_periods(days_table.read())),
    )
    columns = (
        "account_id",
        "date(seen_at) AS day",
        "seen_at AS first_at",
        "seen_at AS last_at",
    )
    return follow(
        streams["logons"].selectExpr(*columns).dropna(),
        store,
        job_name,
        process_batch,
        trigger,
    )


def _find_dormancy_periods(
    logon_days_df: DataFrame, accounts: DataFrame, tiers: Sequence[Tier], now: datetime
) -> DataFrame:
    next_logon = F.lead("first_at").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    return (
        logon_days_df.filter(F.col("first_at") <= moment(now))
        .join(account_tiers(accounts, tiers), "account_id")
        .withColumn("returned_at", next_logon)
        .filter(
            F.col("last_at")
            < tier_cutoff(tiers, F.coalesce("returned_at", moment(now)))
        )
        .select(
            "account_id", F.col("last_at").alias("started_at"), "tier", "returned_at"
        )
    )
