"""Streaming queries that replay full tables in three batches, restarting before the last batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.json_values import JSON_OPTIONS
from fallowkeep.operators.archive import filter_by_collection
from fallowkeep.operators.grouping import count_by_key, union_all
from fallowkeep.operators.keys import account_ids
from fallowkeep.plans.backup import archive_table
from fallowkeep.plans.logs import DailyLog
from fallowkeep.policy import INVENTORY
from fallowkeep.queries.candidates import PURGE_CANDIDATES_LATEST_SQL
from fallowkeep.queries.common import (
    ARCHIVED_TABLES,
    EXPORTED_AT,
    GUARD_REFERENCES_SQL,
    GUARD_TABLES,
    REQUIRED_DOCUMENTS_SQL,
    NOW_SQL,
    POLICY_TABLES,
    TIERED_ACCOUNTS_SQL,
    load_export,
    create_scratch_store,
)
from fallowkeep.sources.schemas import ARCHIVE, QUEUE
from fallowkeep.streaming import accounts, purge, queue, sweep
from fallowkeep.streaming.inbox import replay

QUEUED_AT = datetime(2025, 7, 20, 18)


def stream_gateway_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming gateway calls to the clean or quarantine table and return their union."""
    tables = load_export(spark, data_dir, "accounts", "gateway_log")
    store = create_scratch_store(spark, {"accounts": tables["accounts"]})
    replay(
        tables, ["gateway_log"], lambda inbox: sweep.sweep_gateway_calls(inbox, store)
    )
    clean_table, quarantine_table = sweep.get_gateway_output_tables(store)
    routed_df = (
        clean_table.read()
        .withColumn("route", F.lit("kept"))
        .unionByName(quarantine_table.read())
    )
    return routed_df.select("id", "account_id", "logged_at", "route")


STREAM_GATEWAY_SWEEP_SQL = """
    SELECT id, account_id, logged_at,
           CASE WHEN account_id IS NULL THEN 'no_owner'
                WHEN account_id IN (SELECT id FROM accounts) THEN 'kept' ELSE 'orphan' END AS route
    FROM gateway_log"""


def stream_ip_log_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two-day retention to the IP log stream and return the retained rows."""
    tables = load_export(spark, data_dir, "ip_log")
    store = create_scratch_store(spark, {})
    replay(
        tables,
        ["ip_log"],
        lambda inbox: sweep.keep_recent_visits(inbox, store, now=EXPORTED_AT),
    )
    return DailyLog(store, "ip_log").table.read()


STREAM_IP_LOG_EXPIRY_SQL = f"""
    SELECT DISTINCT id, account_id, ip, added_at FROM ip_log
    WHERE (added_at < (SELECT max(added_at) - INTERVAL 2 DAY FROM ip_log
                       WHERE added_at <= {NOW_SQL})) IS NOT TRUE"""


def stream_protected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the set of protected account ids from the four transaction streams."""
    tables = load_export(spark, data_dir, *GUARD_TABLES)
    store = create_scratch_store(spark, {})
    replay(
        tables,
        GUARD_TABLES,
        lambda inbox: accounts.track_protected_accounts(inbox, store),
    )
    source_table_count = F.bit_count("sources").alias("source_tables")
    protected_df = accounts.get_protected_accounts_table(store).read()
    return protected_df.select("account_id", source_table_count, "first_at", "last_at")


STREAM_PROTECTED_ACCOUNTS_SQL = f"""
    SELECT account_id, count(DISTINCT source)::INTEGER AS source_tables,
           min(guard_at) AS first_at, max(guard_at) AS last_at
    FROM ({GUARD_REFERENCES_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id"""


def stream_dormant_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each gap in the logon stream exceeding the tier's idle limit."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    store = create_scratch_store(spark, {"accounts": tables["accounts"]})
    replay(
        tables,
        ["logons"],
        lambda inbox: accounts.track_dormant_spells(inbox, store, EXPORTED_AT),
    )
    return accounts.get_dormancy_periods_table(store).read()


STREAM_DORMANT_SPELLS_SQL = f"""
    SELECT account_id, seen_at AS started_at, tier,
           lead(seen_at) OVER (PARTITION BY account_id ORDER BY seen_at) AS returned_at
    FROM (SELECT DISTINCT account_id, seen_at FROM logons WHERE seen_at <= {NOW_SQL})
    JOIN ({TIERED_ACCOUNTS_SQL}) USING (account_id)
    QUALIFY started_at < coalesce(returned_at, {NOW_SQL}) - idle_limit"""


def stream_queue_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dequeue accounts on logon or payment events and return each account's final status."""
    stream_names = ["logons", "payments"]
    tables = load_export(spark, data_dir, *stream_names, QUEUE)
    store = create_scratch_store(spark, {QUEUE: tables[QUEUE]})
    replay(
        tables,
        stream_names,
        lambda inbox: queue.cancel_active(inbox, store, QUEUED_AT, EXPORTED_AT),
    )
    cancelled_df = queue.get_cancellations(store).withColumn(
        "still_queued", F.lit(False)
    )
    pending_df = (
        store[QUEUE]
        .select("account_id")
        .distinct()
        .withColumn("still_queued", F.lit(True))
    )
    return union_all([cancelled_df, pending_df], pad=True)


STREAM_QUEUE_CANCELLATION_SQL = f"""
    SELECT DISTINCT ON (account_id) account_id, cancelled_at, cause, cause IS NULL AS still_queued
    FROM purge_queue
    LEFT JOIN (SELECT * FROM (SELECT account_id, seen_at AS cancelled_at, 'logon' AS cause
                              FROM logons
                              UNION SELECT account_id, paid_at, 'payment' FROM payments)
               WHERE cancelled_at BETWEEN '2025-07-20 18:00:00' AND {NOW_SQL}) USING (account_id)
    ORDER BY account_id, cancelled_at, cause DESC"""


def stream_purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the purge queue from the logon and transaction streams."""
    tables = load_export(spark, data_dir, *POLICY_TABLES)
    store = create_scratch_store(spark, {"accounts": tables["accounts"]})
    stream_names = ["logons", *GUARD_TABLES]
    replay(
        tables,
        stream_names,
        lambda inbox: queue.keep_queue_current(inbox, store, EXPORTED_AT),
    )
    return store[QUEUE]


STREAM_PURGE_CANDIDATES_SQL = f"""
    SELECT account_id, tier, last_seen_at FROM ({PURGE_CANDIDATES_LATEST_SQL})"""


def stream_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive incoming inventory rows of queued accounts and return the newly added documents."""
    table_name = INVENTORY.name
    tables = load_export(spark, data_dir, table_name, QUEUE, ARCHIVE)
    archived_df = filter_by_collection(tables[ARCHIVE], table_name)
    store = create_scratch_store(spark, {QUEUE: tables[QUEUE], ARCHIVE: archived_df})
    archive = archive_table(store)
    start_version = archive.ensure_stored()
    replay(
        tables,
        [table_name],
        lambda inbox: purge.archive_arrivals(inbox, store, INVENTORY, EXPORTED_AT),
    )
    document_schema = """
        _id bigint, account_id bigint, item_code string, quantity int, price double,
        acquired_at timestamp_ntz"""
    document = F.from_json("body", document_schema, JSON_OPTIONS).alias("document")
    return archive.appended_since(start_version).select(document).select("document.*")


STREAM_ARCHIVE_INVENTORY_SQL = """
    SELECT id AS _id, account_id, item_code, quantity, price::VARCHAR::DOUBLE AS price, acquired_at
    FROM inventory
    WHERE account_id IN (SELECT account_id FROM purge_queue)
      AND id NOT IN (SELECT doc_id FROM archive_docs WHERE collection = 'inventory')"""


def stream_queue_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue as a stream of deletion requests and summarize the outcome per account."""
    tables = load_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    store = create_scratch_store(spark, tables)
    archive = archive_table(store)
    start_version = archive.ensure_stored()
    replay(
        tables,
        [QUEUE],
        lambda inbox: purge.serve_deletion_requests(inbox, store, EXPORTED_AT),
    )
    counts_df = count_by_key(
        ["account_id"],
        requests=purge.served_requests(store).read(),
        documents_added=archive.appended_since(start_version),
        before=account_ids(tables["accounts"]),
        after=account_ids(store["accounts"]),
    )
    is_deleted = (F.col("after") < F.col("before")).alias("deleted")
    return counts_df.filter("requests > 0").select(
        "account_id", "requests", "documents_added", is_deleted
    )


STREAM_QUEUE_PURGE_SQL = f"""
    SELECT account_id, count(*) AS requests,
           (SELECT count(*) FROM ({REQUIRED_DOCUMENTS_SQL}) n
            WHERE n.account_id = q.account_id AND NOT is_archived) AS documents_added,
           account_id IN (SELECT id FROM accounts) AS deleted
    FROM purge_queue q GROUP BY account_id"""
