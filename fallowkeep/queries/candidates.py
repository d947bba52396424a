"""Queries for purge candidate selection and retention policy analysis."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.times import cutoff, whole_days
from fallowkeep.operators.candidates import select_candidates
from fallowkeep.plans.queue import rebuild_queue
from fallowkeep.policy import DEFAULT_POLICY, DEFAULT_TIERS, EVENT_LOG_POLICY, Age, Tier
from fallowkeep.queries.common import (
    ACCOUNT_FACTS_SQL,
    EXPORTED_AT,
    GUARD_REFERENCES_SQL,
    NOW_SQL,
    POLICY_TABLES,
    ACCOUNT_ACTIVITY_SQL,
    TIERED_ACCOUNTS_SQL,
    load_export,
    create_store_from_export,
)
from fallowkeep.reports import activity, policy
from fallowkeep.sources.schemas import QUEUE

HISTORY_START_DATE = date(2023, 1, 1)

PROPOSED_POLICY = replace(
    EVENT_LOG_POLICY,
    tiers=(
        Tier("banned", "banned", Age(days=1)),
        Tier("starter", "level < 2", Age(days=14)),
        Tier("regular", "level < 10", Age(days=90)),
    ),
)


def purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the purge queue from dormant accounts with no clan and no financial history."""
    store = create_store_from_export(spark, data_dir, *POLICY_TABLES)
    rebuild_queue(store, EXPORTED_AT, DEFAULT_POLICY)
    return store[QUEUE]


PURGE_CANDIDATES_SQL = f"""
    SELECT account_id, level, tier FROM ({TIERED_ACCOUNTS_SQL}) a
    WHERE clan_id IS NULL
      AND EXISTS (SELECT 1 FROM logons l WHERE l.account_id = a.id AND seen_at < cutoff)
      AND id NOT IN (SELECT account_id FROM ({GUARD_REFERENCES_SQL})
                     WHERE account_id IS NOT NULL
                        OR guard NOT IN ('gateway_log', 'payments/kiosk'))"""


def purge_candidates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidates by latest logon, ignoring null guard keys. Suited to raw event logs."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return select_candidates(tables, EVENT_LOG_POLICY, EXPORTED_AT).select(
        "account_id",
        "tier",
        F.col("idle_since").alias("last_seen_at"),
        whole_days(F.col("idle_since"), EXPORTED_AT).alias("idle_days"),
    )


PURGE_CANDIDATES_LATEST_SQL = f"""
    SELECT account_id, tier, last_seen_at,
           date_sub('day', last_seen_at, {NOW_SQL})::INTEGER AS idle_days
    FROM ({ACCOUNT_FACTS_SQL}) WHERE unshielded AND last_seen_at < cutoff"""


def retention_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account with its retention reason, or as a purge candidate."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return policy.retention_verdicts(tables, DEFAULT_POLICY, EXPORTED_AT)


RETENTION_VERDICTS_SQL = f"""
    SELECT account_id, tier, cutoff, first_seen_at,
           CASE WHEN tier IS NULL THEN 'no_tier' WHEN clan_id IS NOT NULL THEN 'in_clan'
                WHEN protected THEN 'protected' WHEN first_seen_at IS NULL THEN 'never_seen'
                WHEN first_seen_at >= cutoff THEN 'too_recent' ELSE 'purge' END AS verdict
    FROM ({ACCOUNT_FACTS_SQL})"""


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that pass each policy filter, by cohort and tier."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return policy.candidate_funnel(tables, DEFAULT_POLICY, EXPORTED_AT)


CANDIDATE_FUNNEL_SQL = f"""
    SELECT coalesce(joined, 'all') AS cohort, coalesce(band, 'all') AS tier,
           count(*) AS total_accounts,
           count(*) FILTER (clan_id IS NULL) AS clanless,
           count(*) FILTER (unshielded) AS unprotected,
           count(*) FILTER (unshielded AND first_seen_at < cutoff) AS old_logon,
           count(*) FILTER (unshielded AND last_seen_at < cutoff) AS still_idle
    FROM (SELECT coalesce(strftime(registered_at, '%Y-%m'), 'unknown') AS joined,
                 coalesce(tier, 'none') AS band, * FROM ({ACCOUNT_FACTS_SQL}))
    GROUP BY CUBE (joined, band)"""


def account_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date each unprotected account becomes purgeable if it remains inactive."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return policy.account_due_dates(tables, DEFAULT_POLICY, EXPORTED_AT)


ACCOUNT_DUE_DATES_SQL = f"""
    SELECT account_id, tier, last_seen_at, greatest(min(run_at), {NOW_SQL})::DATE AS due_date
    FROM (SELECT *, last_seen_at::DATE + INTERVAL 18 HOUR + to_days(unnest(range(200))::INTEGER)
                    AS run_at
          FROM ({ACCOUNT_FACTS_SQL}) WHERE unshielded)
    WHERE last_seen_at < run_at - idle_limit GROUP BY account_id, tier, last_seen_at"""


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purge volume per tier across seven inactivity thresholds."""
    tables = load_export(spark, data_dir, *POLICY_TABLES, "inventory")
    return policy.policy_what_if(
        tables, DEFAULT_POLICY, EXPORTED_AT, (7, 14, 30, 60, 90, 180, 365)
    )


POLICY_WHAT_IF_SQL = f"""
    SELECT g.tier, idle_days, count(DISTINCT a.id) AS candidates, count(i.id) AS inventory_rows
    FROM (SELECT tier, unnest([7, 14, 30, 60, 90, 180, 365]) AS idle_days
          FROM (SELECT unnest(['new', 'low', 'mid']) AS tier)) g
    LEFT JOIN (SELECT * FROM ({ACCOUNT_FACTS_SQL}) WHERE unshielded) a
           ON a.tier = g.tier AND last_seen_at < {NOW_SQL} - to_days(idle_days)
    LEFT JOIN inventory i ON i.account_id = a.id
    GROUP BY ALL"""


def policy_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts that would enter or leave the queue under ``PROPOSED_POLICY``."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return policy.policy_change_diff(
        tables, DEFAULT_POLICY, PROPOSED_POLICY, EXPORTED_AT
    )


POLICY_CHANGE_DIFF_SQL = f"""
    SELECT account_id, tier AS old_tier, new_tier,
           CASE WHEN by_new THEN 'enters' ELSE 'leaves' END AS direction
    FROM (SELECT *, CASE WHEN banned THEN 'banned' WHEN level < 2 THEN 'starter'
                         WHEN level < 10 THEN 'regular' END AS new_tier,
                 CASE new_tier WHEN 'banned' THEN 1 WHEN 'starter' THEN 14
                               WHEN 'regular' THEN 90 END AS new_days,
                 coalesce(first_seen_at < cutoff, false) AS by_old,
                 coalesce(last_seen_at < {NOW_SQL} - to_days(new_days), false) AS by_new
          FROM ({ACCOUNT_FACTS_SQL}) WHERE unshielded)
    WHERE by_old <> by_new"""


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the policy on the first of each of the last 12 months and count false positives."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    month_index = EXPORTED_AT.year * 12 + EXPORTED_AT.month - 1
    year_months = (
        divmod(index, 12) for index in range(month_index - 11, month_index + 1)
    )
    run_times = [datetime(year, month + 1, 1) for year, month in year_months]
    return policy.policy_backtest(tables, DEFAULT_POLICY, run_times, EXPORTED_AT)


POLICY_BACKTEST_SQL = f"""
    WITH runs AS (
        SELECT run_at, unnest(['new', 'low', 'mid']) AS tier
        FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH)
             AS starts(run_at)),
    chosen AS (
        SELECT run_at, tier, id,
               EXISTS (SELECT 1 FROM logons l WHERE l.account_id = a.id
                       AND seen_at BETWEEN run_at AND {NOW_SQL}) AS came_back,
               EXISTS (SELECT 1 FROM payments p WHERE p.account_id = a.id
                       AND paid_at BETWEEN run_at AND {NOW_SQL}) AS paid
        FROM runs JOIN ({TIERED_ACCOUNTS_SQL}) a USING (tier)
        WHERE clan_id IS NULL
          AND (SELECT max(seen_at) FROM logons l WHERE l.account_id = a.id AND seen_at < run_at)
              < run_at - idle_limit
          AND NOT EXISTS (SELECT 1 FROM ({GUARD_REFERENCES_SQL}) g WHERE g.account_id = a.id
                          AND (guard_at IS NULL OR guard_at < run_at)))
    SELECT run_at::DATE AS run_date, tier, count(id) AS selected,
           count(id) FILTER (came_back) AS returned, count(id) FILTER (paid) AS paid_later
    FROM runs LEFT JOIN chosen USING (run_at, tier) GROUP BY ALL"""


def dormant_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per clan and flag clans with no logons in the last six months."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    return activity.dormant_clans(tables, cutoff(EXPORTED_AT, Age(months=6)))


DORMANT_CLANS_SQL = f"""
    SELECT clan_id, count(*) AS members,
           count(*) FILTER (a.last_seen_at >= {NOW_SQL} - INTERVAL 6 MONTH) AS active_members,
           max(a.last_seen_at) AS last_seen_at,
           first(id ORDER BY a.last_seen_at DESC, id) FILTER (a.last_seen_at IS NOT NULL)
               AS last_member_id,
           active_members = 0 AS dormant
    FROM ({ACCOUNT_ACTIVITY_SQL}) a WHERE clan_id IS NOT NULL GROUP BY clan_id"""


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per tier the probability of still being inactive after N days (Kaplan-Meier)."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    return activity.return_curve(
        tables, DEFAULT_TIERS, HISTORY_START_DATE, EXPORTED_AT.date()
    )


RETURN_CURVE_SQL = f"""
    WITH breaks AS (
        SELECT tier, lead(seen_on) OVER (PARTITION BY account_id ORDER BY seen_on) AS back_on,
               (coalesce(back_on, DATE '2025-08-31') - seen_on)::INTEGER AS break_days
        FROM (SELECT DISTINCT account_id, seen_at::DATE AS seen_on FROM logons)
        JOIN ({TIERED_ACCOUNTS_SQL}) USING (account_id)
        WHERE tier IS NOT NULL AND seen_on BETWEEN DATE '2023-01-01' AND DATE '2025-08-31')
    SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY tier ORDER BY break_days)
              AS still_away
    FROM (SELECT tier, break_days,
                 (SELECT count(*) FROM breaks o
                  WHERE o.tier = b.tier AND o.break_days >= b.break_days) AS at_risk,
                 count(*) AS returned
          FROM breaks b WHERE back_on IS NOT NULL GROUP BY tier, break_days)"""
