"""Queries that profile large tables and reduce their size."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.times import cutoff, moment
from fallowkeep.operators.grouping import count_by_key, sum_by_key
from fallowkeep.plans.logs import (
    CASH_TOTALS,
    LAST_LOGONS,
    DailyLog,
    merge_last_logons,
    roll_up_cash_log,
)
from fallowkeep.policy import Age
from fallowkeep.queries.common import (
    EXPORTED_AT,
    GUARD_TABLES,
    NOW_SQL,
    load_export,
    create_store_from_export,
)
from fallowkeep.reports import tables as reports
from fallowkeep.sources.schemas import TIME_COLUMNS, owner_column
from fallowkeep.sources.scratch import Materialized

LOG_TABLES = ("logons", *GUARD_TABLES, "ip_log")


def row_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row age distribution of each log table, to help choose retention periods."""
    return reports.row_age_profile(
        load_export(spark, data_dir, *LOG_TABLES), LOG_TABLES, EXPORTED_AT
    )


LOG_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {owner_column(name)} AS owner_id, "
    f"{TIME_COLUMNS[name]} AS row_time FROM {name}"
    for name in LOG_TABLES
)

ROW_AGE_PROFILE_SQL = f"""
    SELECT table_name,
           CASE WHEN row_time IS NULL THEN 'unknown' WHEN row_time > {NOW_SQL} THEN 'future'
                WHEN row_time >= '2025-08-29 18:00:00' THEN '2_days'
                WHEN row_time >= '2025-08-24 18:00:00' THEN '1_week'
                WHEN row_time >= '2025-07-31 18:00:00' THEN '1_month'
                WHEN row_time >= '2025-02-28 18:00:00' THEN '6_months' ELSE 'older' END AS band,
           count(*) AS total_rows, count(DISTINCT owner_id) AS owners,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
    FROM ({LOG_ROWS_SQL}) GROUP BY table_name, band"""


def ip_log_day_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the IP log by day, apply two-day retention and report the action per partition."""
    ip_log = DailyLog(create_store_from_export(spark, data_dir, "ip_log"), "ip_log")
    ip_log.arrange()
    log_day = ip_log.day.alias("log_day")
    rows_after = F.col("rows_after")
    before_df = Materialized(
        count_by_key(["log_day"], rows_before=ip_log.table.read().select(log_day))
    ).rows
    ip_log.expire(EXPORTED_AT - timedelta(days=2))
    ip_log.table.remove_retired()

    after_df = count_by_key(
        ["log_day"], rows_after=ip_log.table.read_every_file().select(log_day)
    )
    daily_counts_df = sum_by_key(["log_day"], [before_df, after_df])
    action_conditions = {
        "dropped": rows_after == 0,
        "untouched": rows_after == F.col("rows_before"),
    }
    return daily_counts_df.withColumn(
        "action", first_match(action_conditions, "rewritten")
    )


IP_LOG_DAY_EXPIRY_SQL = f"""
    SELECT coalesce(strftime(added_at, '%Y-%m-%d'), 'unknown') AS log_day, count(*) AS rows_before,
           count(*) - count(*) FILTER (added_at < {NOW_SQL} - INTERVAL 2 DAY) AS rows_after,
           CASE rows_after WHEN 0 THEN 'dropped' WHEN rows_before THEN 'untouched'
                ELSE 'rewritten' END AS action
    FROM ip_log GROUP BY log_day"""


def cash_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger entries older than six months into monthly totals."""
    store = create_store_from_export(spark, data_dir, "cash_log")
    roll_up_cash_log(store, cutoff(EXPORTED_AT, Age(months=6)))
    return store[CASH_TOTALS]


CASH_LOG_ROLLUP_SQL = f"""
    SELECT account_id, currency, date_trunc('month', logged_at)::DATE AS month_start,
           count(*) AS entries, sum(greatest(amount, 0))::DECIMAL(38, 2) AS credit,
           sum(least(amount, 0))::DECIMAL(38, 2) AS debit, max(logged_at) AS last_at
    FROM (SELECT DISTINCT * FROM cash_log) WHERE logged_at < {NOW_SQL} - INTERVAL 6 MONTH
    GROUP BY ALL"""


def last_logon_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest logon over three loads: before July, July, and the rest."""
    store = create_store_from_export(spark, data_dir, "logons")
    received_at = F.col("received_at")
    july_start = moment(datetime(2025, 7, 1))
    august_start = moment(datetime(2025, 8, 1))
    load_filters = (
        received_at < july_start,
        (received_at >= july_start) & (received_at < august_start),
        (received_at >= august_start) | received_at.isNull(),
    )
    for load_no, load_filter in enumerate(load_filters, 1):
        merge_last_logons(store, store["logons"].filter(load_filter), load_no)
    return store[LAST_LOGONS]


LAST_LOGON_UPSERT_SQL = """
    SELECT DISTINCT ON (account_id) account_id, seen_at AS last_seen_at, platform,
           min(load_no) OVER (PARTITION BY account_id) AS inserted_in, load_no AS updated_in
    FROM (SELECT *, CASE WHEN received_at < '2025-07-01' THEN 1
                         WHEN received_at < '2025-08-01' THEN 2 ELSE 3 END AS load_no
          FROM logons WHERE account_id IS NOT NULL AND seen_at IS NOT NULL)
    ORDER BY account_id, seen_at DESC, load_no, platform NULLS LAST"""


def delete_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored inventory rows with zero quantity, or zero durability and a price under 100."""
    inventory = create_store_from_export(spark, data_dir, "inventory").table(
        "inventory"
    )
    inventory.ensure_stored()
    inventory.delete_where(F.expr("quantity = 0 OR (durability = 0 AND price < 100)"))
    inventory.remove_retired()
    return inventory.read_every_file().select(
        "id", "account_id", "quantity", "price", "durability"
    )


DELETE_IN_PLACE_SQL = """
    SELECT id, account_id, quantity, price, durability FROM inventory
    WHERE (quantity = 0 OR (durability = 0 AND price < 100)) IS NOT TRUE"""
