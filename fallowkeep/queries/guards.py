"""Queries on guards, the financial records that protect accounts from being purged."""

from pyspark.sql import DataFrame, SparkSession

from fallowkeep.policy import DEFAULT_GUARDS, DEFAULT_POLICY, DEFAULT_TIERS
from fallowkeep.queries.common import (
    EXPORTED_AT,
    GUARD_REFERENCES_SQL,
    GUARD_TABLES,
    NOW_SQL,
    POLICY_TABLES,
    ACCOUNT_ACTIVITY_SQL,
    TIERED_ACCOUNTS_SQL,
    load_export,
)
from fallowkeep.reports import guards, transfers

TRANSFER_EDGES_SQL = """
    SELECT from_id AS node, to_id AS neighbour FROM transfers WHERE from_id IS NOT NULL
    UNION SELECT to_id, from_id FROM transfers WHERE to_id IS NOT NULL"""


def protected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account ID in the financial history with the guards that reference it."""
    return guards.protected_accounts(
        load_export(spark, data_dir, *GUARD_TABLES), DEFAULT_GUARDS
    )


PROTECTED_ACCOUNTS_SQL = f"""
    SELECT account_id, list_sort(list(DISTINCT guard)) AS guards, count(*) AS mentions,
           max(guard_at) AS last_at
    FROM ({GUARD_REFERENCES_SQL}) GROUP BY account_id"""


def guard_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which guards contain null keys, which block all purges until they are removed."""
    tables = load_export(spark, data_dir, "accounts", *GUARD_TABLES)
    return guards.guard_null_audit(tables, DEFAULT_GUARDS)


GUARD_NULL_AUDIT_SQL = f"""
    SELECT *, CASE WHEN null_rows > 0 THEN 0 ELSE free_lenient END AS free_strict,
           null_rows > 0 AS blocks_purge
    FROM (SELECT coalesce(g.guard, 'all') AS guard, count(*) AS total_rows,
                 count(*) - count(account_id) AS null_rows,
                 (SELECT count(*) FROM accounts) - count(DISTINCT id) AS free_lenient
          FROM ({GUARD_REFERENCES_SQL}) g LEFT JOIN accounts ON id = account_id
          GROUP BY ROLLUP (g.guard))"""


def guard_sole_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each guard, the accounts that would become purgeable if it were removed."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return guards.guard_sole_protection(tables, DEFAULT_POLICY, EXPORTED_AT)


GUARD_SOLE_PROTECTION_SQL = f"""
    SELECT guard, count(id) AS protects, count(id) FILTER (len(guards) = 1) AS protects_alone
    FROM (SELECT *, unnest(guards) AS guard FROM ({PROTECTED_ACCOUNTS_SQL}))
    LEFT JOIN (SELECT id FROM ({ACCOUNT_ACTIVITY_SQL})
               WHERE clan_id IS NULL AND first_seen_at < cutoff) ON id = account_id
    GROUP BY guard"""


def lapsed_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dormant accounts protected only by financial records more than a year old."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return guards.lapsed_protection(tables, DEFAULT_POLICY, EXPORTED_AT)


LAPSED_PROTECTION_SQL = f"""
    SELECT account_id, tier, last_seen_at, max(guard_at) AS last_money_at,
           bool_or(source = 'payments') AS ever_paid
    FROM ({ACCOUNT_ACTIVITY_SQL}) JOIN ({GUARD_REFERENCES_SQL}) USING (account_id)
    WHERE clan_id IS NULL AND last_seen_at < cutoff
    GROUP BY ALL
    HAVING count(guard_at) = count(*) AND max(guard_at) < {NOW_SQL} - INTERVAL 1 YEAR"""


def cash_log_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``cash_log``, the largest and most skewed ledger, to its accounts."""
    tables = load_export(spark, data_dir, "accounts", "cash_log")
    return guards.cash_log_with_owner(tables, DEFAULT_TIERS)


CASH_LOG_WITH_OWNER_SQL = f"""
    SELECT c.id, currency, account_id, amount, logged_at, name, level, clan_id, tier
    FROM cash_log c JOIN ({TIERED_ACCOUNTS_SQL}) USING (account_id)"""


def dormant_transfer_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag connected components of dormant accounts protected only by transfers among them."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    return transfers.dormant_transfer_circles(tables, DEFAULT_POLICY, EXPORTED_AT)


DORMANT_TRANSFER_CIRCLES_SQL = f"""
    WITH RECURSIVE links AS ({TRANSFER_EDGES_SQL}),
    labels(node, circle_id) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM links
        UNION ALL
        SELECT neighbour, min(changed.circle_id)
        FROM labels changed JOIN links ON links.node = changed.node
        JOIN recurring.labels known ON known.node = neighbour
        WHERE changed.circle_id < known.circle_id GROUP BY neighbour),
    members AS (
        SELECT node AS account_id, circle_id,
               node IN (SELECT id FROM ({ACCOUNT_ACTIVITY_SQL})
                        ANTI JOIN (SELECT * FROM ({GUARD_REFERENCES_SQL}) WHERE source <> 'transfers')
                        USING (account_id)
                        WHERE clan_id IS NULL AND last_seen_at < cutoff) AS idle
        FROM labels)
    SELECT account_id, circle_id, count(*) OVER circle AS circle_size, idle,
           bool_and(idle) OVER circle AS circle_idle
    FROM members WINDOW circle AS (PARTITION BY circle_id)"""


def payer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each account in the transfer graph to the nearest paying account."""
    return transfers.payer_distance(
        load_export(spark, data_dir, "transfers", "payments")
    )


PAYER_DISTANCE_SQL = f"""
    WITH RECURSIVE links AS ({TRANSFER_EDGES_SQL}),
    reached(node, hops, payer_id) USING KEY (node) AS (
        SELECT DISTINCT account_id, 0, account_id FROM payments WHERE account_id IS NOT NULL
        UNION ALL
        SELECT neighbour, min(hops) + 1, min(payer_id) FROM reached JOIN links USING (node)
        WHERE neighbour NOT IN (SELECT node FROM recurring.reached) GROUP BY neighbour)
    SELECT node AS account_id, hops, payer_id
    FROM (SELECT DISTINCT node FROM links) LEFT JOIN reached USING (node)"""
