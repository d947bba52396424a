"""Queries that inspect and maintain the purge queue."""

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from fallowkeep.operators.grouping import count_by_key
from fallowkeep.operators.queue import batch_quota
from fallowkeep.plans.exchange import export_schedule
from fallowkeep.plans.queue import (
    banned_accounts,
    extend_queue,
    merge_into_queue,
    revalidate_queue,
    unused_accounts,
)
from fallowkeep.policy import DEFAULT_PACING, DEFAULT_POLICY, DEFAULT_TIERS
from fallowkeep.queries.common import (
    ACCOUNT_FACTS_SQL,
    EXPORTED_AT,
    NOW_SQL,
    POLICY_TABLES,
    PURGE_TABLES,
    TIERED_ACCOUNTS_SQL,
    load_export,
    create_store_from_export,
)
from fallowkeep.reports import queue as reports
from fallowkeep.sources.schemas import DEPENDENT_TABLES, QUEUE

NEXT_MIDNIGHT = datetime.combine(EXPORTED_AT.date() + timedelta(days=1), time.min)

QUEUED_IDS_SQL = (
    "SELECT account_id, count(*) AS queue_rows FROM purge_queue GROUP BY account_id"
)


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog and the required batch size at five times during the next day."""
    times_of_day = ("00:00:00", "12:00:00", "23:52:30", "23:59:00", "23:59:59.500")
    run_times = [
        datetime.combine(NEXT_MIDNIGHT, time.fromisoformat(t)) for t in times_of_day
    ]
    return batch_quota(load_export(spark, data_dir, QUEUE)[QUEUE], run_times)


QUEUE_BACKLOG_SQL = """
    SELECT *, backlog = 0 AS drained,
           (epoch_us(TIMESTAMP '2025-09-02') - epoch_us(clock)) / 1e6 AS seconds_left,
           ceil(backlog / (seconds_left / 300))::BIGINT + 50 AS quota
    FROM (SELECT DATE '2025-09-01' + unnest(['00:00:00', '12:00:00', '23:52:30', '23:59:00',
                                             '23:59:59.5'])::TIME AS clock,
                 count(*) AS backlog, count(DISTINCT account_id) AS distinct_ids
          FROM purge_queue)"""


def queue_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append banned and never-used accounts to the stored queue and count rows per account ID."""
    store = create_store_from_export(spark, data_dir, *PURGE_TABLES, "logons")
    queue = store.table(QUEUE)
    base_version = queue.ensure_stored()
    extend_queue(store, banned_accounts(store))
    extend_queue(store, unused_accounts(store, EXPORTED_AT))
    appended_df = queue.appended_since(base_version)
    return count_by_key(["account_id"], queue_rows=queue.read(), appended=appended_df)


QUEUE_APPEND_SQL = f"""
    SELECT account_id, count(*) AS queue_rows, count(*) FILTER (is_new) AS appended
    FROM (SELECT account_id, false AS is_new FROM purge_queue
          UNION ALL SELECT id, true FROM accounts WHERE banned
          UNION ALL SELECT id, true FROM accounts a
          WHERE registered_at < {NOW_SQL} - INTERVAL 7 DAY
            AND NOT EXISTS (SELECT 1 FROM logons WHERE account_id = a.id))
    GROUP BY account_id"""


def queue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current candidates into the stored queue and report the action per account ID."""
    store = create_store_from_export(spark, data_dir, *POLICY_TABLES, QUEUE)
    store.table(QUEUE).ensure_stored()
    return merge_into_queue(store, EXPORTED_AT, replace(DEFAULT_POLICY, nulls="ignore"))


QUEUE_MERGE_SQL = f"""
    SELECT account_id,
           CASE WHEN queue_rows IS NULL THEN 'insert' WHEN id IS NULL THEN 'delete'
                ELSE 'keep' END AS action,
           coalesce(queue_rows, 0) AS rows_before, (id IS NOT NULL)::BIGINT AS rows_after
    FROM ({QUEUED_IDS_SQL})
    FULL JOIN (SELECT * FROM ({ACCOUNT_FACTS_SQL}) WHERE unshielded AND first_seen_at < cutoff)
    USING (account_id)"""


def queue_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IDs that are no longer eligible from a stale queue and report each ID's status."""
    return revalidate_queue(
        create_store_from_export(spark, data_dir, *POLICY_TABLES, QUEUE), EXPORTED_AT
    )


QUEUE_RECHECK_SQL = f"""
    SELECT account_id, queue_rows,
           CASE WHEN id IS NULL THEN 'deleted' WHEN tier IS NULL THEN 'no_tier'
                WHEN clan_id IS NOT NULL THEN 'in_clan' WHEN protected THEN 'protected'
                WHEN last_seen_at IS NULL THEN 'never_seen'
                WHEN last_seen_at >= cutoff THEN 'active' ELSE 'eligible' END AS status
    FROM ({QUEUED_IDS_SQL}) LEFT JOIN ({ACCOUNT_FACTS_SQL}) USING (account_id)"""


def purge_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of 25 queued accounts per tier for manual review."""
    return reports.purge_review_sample(
        load_export(spark, data_dir, *PURGE_TABLES), DEFAULT_TIERS
    )


PURGE_REVIEW_SAMPLE_SQL = f"""
    SELECT coalesce(a.tier, 'none') AS tier,
           (row_number() OVER (PARTITION BY a.tier ORDER BY sha256('review:' || id)))::INTEGER
               AS place,
           account_id, count(*) OVER (PARTITION BY a.tier) AS tier_size
    FROM ({TIERED_ACCOUNTS_SQL}) a WHERE id IN (SELECT account_id FROM purge_queue)
    QUALIFY place <= 25"""


def purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dependent rows and inventory value that purging each queued account removes."""
    return reports.purge_impact(
        load_export(spark, data_dir, *PURGE_TABLES, *DEPENDENT_TABLES)
    )


PURGE_IMPACT_SQL = f"""
    SELECT account_id, account_id IN (SELECT id FROM accounts) AS live,
           (SELECT count(*) FROM logons WHERE account_id = q.account_id) AS logon_rows,
           (SELECT count(*) FROM wallets WHERE account_id = q.account_id) AS wallet_rows,
           (SELECT count(*) FROM inventory WHERE account_id = q.account_id) AS inventory_rows,
           (SELECT count(*) FROM auth_keys WHERE account_id = q.account_id) AS auth_key_rows,
           (SELECT count(*) FROM ip_log WHERE account_id = q.account_id) AS ip_rows,
           coalesce((SELECT sum(quantity * price::DECIMAL(25, 2)) FROM inventory
                     WHERE account_id = q.account_id), 0)::DECIMAL(38, 2) AS inventory_value
    FROM ({QUEUED_IDS_SQL}) q"""


def storage_reclaim_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes per table that a cascading purge would reclaim and rewrite."""
    tables = load_export(spark, data_dir, *PURGE_TABLES, *DEPENDENT_TABLES)
    return reports.storage_reclaim_estimate(tables)


def purge_batches_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the queue into batches balanced by row count, one per round remaining today."""
    tables = load_export(spark, data_dir, QUEUE, "logons", "wallets", "inventory")
    remaining_rounds = (NEXT_MIDNIGHT - EXPORTED_AT) // DEFAULT_PACING.period
    return reports.purge_batches_by_weight(tables, remaining_rounds)


PURGE_BATCHES_BY_WEIGHT_SQL = f"""
    SELECT *, (sum(weight) OVER (ORDER BY account_id) - weight)::BIGINT AS weight_before,
           (72 * weight_before // sum(weight) OVER () + 1)::INTEGER AS batch_no
    FROM (SELECT account_id, 1 + logon_rows + wallet_rows + inventory_rows AS weight
          FROM ({PURGE_IMPACT_SQL}))"""


def purge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next day's purge schedule, assigning each queued ID a round and due time."""
    return export_schedule(
        create_store_from_export(spark, data_dir, QUEUE), NEXT_MIDNIGHT
    )


PURGE_SCHEDULE_SQL = f"""
    WITH RECURSIVE ids AS (
        SELECT account_id, row_number() OVER (ORDER BY account_id DESC) AS from_end
        FROM ({QUEUED_IDS_SQL})),
    rounds AS (
        SELECT 0 AS round_no, count(*) AS backlog, 0::BIGINT AS quota FROM ids
        UNION ALL
        SELECT round_no + 1, backlog - quota, ceil((backlog - quota) / (288 - round_no)) + 50
        FROM rounds WHERE backlog > quota)
    SELECT account_id, round_no,
           TIMESTAMP '2025-09-01' + to_minutes(5 * (round_no - 1)) AS due_at, quota
    FROM ids JOIN rounds ON from_end <= backlog AND from_end > backlog - quota"""
