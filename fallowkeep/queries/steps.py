"""Queries that run each job operator in isolation against a full input table.

Each query shows the effect of a single step on real data and is named after the operator it runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions import times
from fallowkeep.operators import (
    archive,
    candidates,
    documents,
    filters,
    keys,
    queue,
    sweep,
)
from fallowkeep.plans import backup
from fallowkeep.plans.queue import banned_accounts
from fallowkeep.policy import DEFAULT_GUARDS, DEFAULT_PACING, DEFAULT_TIERS, Age
from fallowkeep.queries.common import (
    ACCOUNT_FACTS_SQL,
    ARCHIVED_TABLES,
    EXPORTED_AT,
    GUARD_REFERENCES_SQL,
    GUARD_TABLES,
    REQUIRED_DOCUMENTS_SQL,
    NOW_SQL,
    PURGE_TABLES,
    ACCOUNT_ACTIVITY_SQL,
    SWEPT_TABLES,
    TIERED_ACCOUNTS_SQL,
    load_export,
    create_store_from_export,
)
from fallowkeep.queries.purge import batch_sql, rows_per_id, tonight
from fallowkeep.queries.sweep import swept_rows
from fallowkeep.sources import documents as document_files
from fallowkeep.sources import tables as inputs
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SCHEMAS
from fallowkeep.sources.scratch import create_scratch_folder


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return load_export(spark, data_dir, table_name)[table_name]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the account columns used by the policy."""
    source_path = f"{data_dir}/accounts.parquet"
    return inputs.scan_table(spark, source_path, columns=["id", "level", "clan_id"])


POLICY_COLUMNS_SQL = "SELECT id, level, clan_id FROM accounts"


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the banned accounts to the stored queue."""
    store = create_store_from_export(spark, data_dir, *PURGE_TABLES)
    store.table(QUEUE).append_rows(banned_accounts(store))
    return store[QUEUE]


def merge_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the queue with the banned accounts without writing the result."""
    tables = load_export(spark, data_dir, *PURGE_TABLES)
    return queue.merge_queues(tables[QUEUE], banned_accounts(tables))


QUEUED_OR_BANNED_SQL = """
    SELECT account_id FROM purge_queue UNION ALL SELECT id FROM accounts WHERE banned"""


def replace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored queue with its deduplicated ids."""
    queue_table = create_store_from_export(spark, data_dir, QUEUE).table(QUEUE)
    queue_table.ensure_stored()
    queue_table.replace_rows(queue_table.read().distinct())
    return queue_table.read()


DISTINCT_QUEUE_SQL = "SELECT DISTINCT account_id FROM purge_queue"


def write_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory as a JSON collection and read it back."""
    docs_df = to_documents(spark, data_dir)
    output_path = create_scratch_folder(spark, "documents").path
    document_files.write_documents(docs_df, output_path)
    return document_files.read_documents(spark, output_path, docs_df.schema)


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert inventory rows to documents keyed by ``_id``."""
    return documents.to_documents(_load_table(spark, data_dir, "inventory"), "id")


INVENTORY_DOCUMENTS_SQL = """
    SELECT id AS _id, * EXCLUDE (id) REPLACE (price::VARCHAR::DOUBLE AS price) FROM inventory"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive written by previous backups."""
    source_path = f"{data_dir}/{ARCHIVE}.parquet"
    return document_files.read_documents(
        spark, source_path, SCHEMAS[ARCHIVE], "parquet"
    )


ARCHIVE_ROWS_SQL = "SELECT * FROM archive_docs"


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account documents that are not yet archived."""
    tables = load_export(spark, data_dir, "accounts", ARCHIVE)
    archived_df = documents.rename_id_column(
        archive.filter_by_collection(tables[ARCHIVE], "accounts"), "doc_id"
    )
    docs_df = documents.to_documents(
        tables["accounts"].select("id", "name", "level"), "id"
    )
    return documents.insert_if_absent(archived_df, docs_df)


UNARCHIVED_ACCOUNTS_SQL = """
    SELECT id AS _id, name, level FROM accounts
    WHERE id NOT IN (SELECT doc_id FROM archive_docs WHERE collection = 'accounts')"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop kiosk payments with a null ``account_id``."""
    payments_df = _load_table(spark, data_dir, "payments")
    return filters.delete_where(
        payments_df, F.expr("channel = 'kiosk' AND account_id IS NULL")
    )


SWEPT_PAYMENTS_SQL = (
    "SELECT * FROM payments WHERE channel <> 'kiosk' OR account_id IS NOT NULL"
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payment gateway calls with a null ``account_id``."""
    return filters.drop_null_keys(
        _load_table(spark, data_dir, "gateway_log"), "account_id"
    )


NON_NULL_KEY_CALLS_SQL = "SELECT * FROM gateway_log WHERE account_id IS NOT NULL"


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payment gateway calls that do not reference an existing account."""
    tables = load_export(spark, data_dir, "accounts", "gateway_log")
    return keys.drop_orphans(
        tables["gateway_log"], tables["accounts"], "account_id", "id"
    )


NON_ORPHAN_CALLS_SQL = (
    "SELECT * FROM gateway_log WHERE account_id IN (SELECT id FROM accounts)"
)


def drop_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop expired authentication keys."""
    return filters.drop_expired(
        _load_table(spark, data_dir, "auth_keys"), "expires_at", EXPORTED_AT
    )


UNEXPIRED_AUTH_KEYS_SQL = (
    f"SELECT * FROM auth_keys WHERE (expires_at < {NOW_SQL}) IS NOT TRUE"
)


def drop_older_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop IP log rows that are more than two days old."""
    ip_log_df = _load_table(spark, data_dir, "ip_log")
    return filters.drop_older_than(ip_log_df, "added_at", Age(days=2), EXPORTED_AT)


RECENT_VISITS_SQL = f"""
    SELECT * FROM ip_log WHERE (added_at < {NOW_SQL} - INTERVAL 2 DAY) IS NOT TRUE"""


def sweep_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all daily sweep rules without writing the result."""
    tables = load_export(spark, data_dir, "accounts", *SWEPT_TABLES)
    return swept_rows(sweep.sweep_tables(tables, sweep.DAILY_RULES, EXPORTED_AT))


def keep_unaffiliated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that do not belong to a clan."""
    unaffiliated_df = filters.keep_unaffiliated(
        _load_table(spark, data_dir, "accounts"), "clan_id"
    )
    return unaffiliated_df.select("id", "name", "level")


CLANLESS_ACCOUNTS_SQL = "SELECT id, name, level FROM accounts WHERE clan_id IS NULL"


def assign_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier and inactivity cutoff for each account that matches a tier."""
    tiered_df = candidates.assign_tier(
        _load_table(spark, data_dir, "accounts"), DEFAULT_TIERS, EXPORTED_AT
    )
    return tiered_df.select("id", "level", "tier", "cutoff")


ACCOUNT_CUTOFFS_SQL = f"""
    SELECT id, level, tier, cutoff FROM ({TIERED_ACCOUNTS_SQL}) WHERE tier IS NOT NULL"""


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with a logon before their tier's cutoff."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    tiered_df = candidates.assign_tier(tables["accounts"], DEFAULT_TIERS, EXPORTED_AT)
    return candidates.inactive_accounts(
        tiered_df, tables["logons"], "id", "account_id", "seen_at", F.col("cutoff")
    ).select("id", "tier", "idle_since")


INACTIVE_ACCOUNTS_SQL = f"""
    SELECT id, tier, first_seen_at AS idle_since FROM ({ACCOUNT_ACTIVITY_SQL})
    WHERE first_seen_at < cutoff"""


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the wallets' ``account_id`` column to the document key ``_id``."""
    return documents.rename_id_column(
        _load_table(spark, data_dir, "wallets"), "account_id"
    )


KEYED_WALLETS_SQL = "SELECT account_id AS _id, gold, crystals, updated_at FROM wallets"


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the wallets' decimal columns to double, the type stored in the archive."""
    return documents.decimals_to_double(_load_table(spark, data_dir, "wallets"))


FLOAT_WALLETS_SQL = """
    SELECT account_id, gold::VARCHAR::DOUBLE AS gold, crystals::VARCHAR::DOUBLE AS crystals,
           updated_at FROM wallets"""


def join_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logons to accounts to add the account level."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    levels_df = tables["accounts"].select("id", "level")
    return keys.join_parent(tables["logons"], levels_df, "account_id", "id")


LOGONS_WITH_LEVEL_SQL = (
    "SELECT logons.*, level FROM logons JOIN accounts ON id = account_id"
)


def select_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory rows of queued accounts."""
    tables = load_export(spark, data_dir, "inventory", QUEUE)
    return keys.select_by_keys(tables["inventory"], "account_id", tables[QUEUE])


QUEUED_INVENTORY_SQL = (
    "SELECT * FROM inventory SEMI JOIN purge_queue USING (account_id)"
)


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the inventory rows of queued accounts, keeping rows with a null ``account_id``."""
    tables = load_export(spark, data_dir, "inventory", QUEUE)
    return keys.delete_by_keys(tables["inventory"], "account_id", tables[QUEUE])


UNQUEUED_INVENTORY_SQL = (
    "SELECT * FROM inventory ANTI JOIN purge_queue USING (account_id)"
)


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop queued accounts' wallets using ``NOT IN`` semantics, where a null key might match."""
    tables = load_export(spark, data_dir, "wallets", QUEUE)
    return keys.exclude_keys(tables["wallets"], "account_id", tables[QUEUE])


UNQUEUED_WALLETS_SQL = (
    "SELECT * FROM wallets WHERE account_id NOT IN (FROM purge_queue)"
)


def referenced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values across all guard columns."""
    tables = load_export(spark, data_dir, *GUARD_TABLES)
    return keys.referenced_keys(candidates.guard_columns(tables, DEFAULT_GUARDS))


GUARD_VALUES_SQL = f"SELECT DISTINCT account_id FROM ({GUARD_REFERENCES_SQL})"


def exclude_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that have no transaction history."""
    tables = load_export(spark, data_dir, "accounts", *GUARD_TABLES)
    guard_columns = candidates.guard_columns(tables, DEFAULT_GUARDS)
    return keys.exclude_referenced(
        tables["accounts"].select("id", "level"), "id", guard_columns, "ignore"
    )


UNPROTECTED_ACCOUNTS_SQL = (
    f"SELECT id, level FROM ({ACCOUNT_FACTS_SQL}) WHERE NOT protected"
)


def cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one cutoff per tier for each logon: ``seen_at`` minus the tier's idle limit."""
    cutoff_columns = (
        times.cutoff(F.col("seen_at"), tier.idle_limit).alias(f"{tier.name}_cutoff")
        for tier in DEFAULT_TIERS
    )
    return _load_table(spark, data_dir, "logons").select(
        "account_id", "seen_at", *cutoff_columns
    )


LOGON_CUTOFFS_SQL = """
    SELECT account_id, seen_at, seen_at - INTERVAL 7 DAY AS new_cutoff,
           seen_at - INTERVAL 1 MONTH AS low_cutoff, seen_at - INTERVAL 6 MONTH AS mid_cutoff
    FROM logons"""


def seconds_to_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logons by purge rounds remaining until midnight, to show the load during each round."""
    seconds_left = times.seconds_to_midnight(F.col("seen_at"))
    rounds_left = F.ceil(seconds_left / DEFAULT_PACING.period_seconds).alias(
        "rounds_left"
    )
    return (
        _load_table(spark, data_dir, "logons")
        .groupBy(rounds_left)
        .agg(F.count("*").alias("logons"))
    )


LOGONS_BY_ROUND_SQL = """
    SELECT ceil((epoch_us(seen_at::DATE + 1) - epoch_us(seen_at)) / 300e6)::BIGINT AS rounds_left,
           count(*) AS logons
    FROM logons GROUP BY rounds_left"""


def batch_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog and batch quota for a purge round at export time."""
    quotas_df = queue.batch_quota(_load_table(spark, data_dir, QUEUE), [EXPORTED_AT])
    return quotas_df.select("backlog", "quota")


CURRENT_QUOTA_SQL = """
    SELECT count(*) AS backlog, ceil(count(*) / 72)::BIGINT + 50 AS quota FROM purge_queue"""


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue rows that a purge round would process at export time."""
    queue_df = _load_table(spark, data_dir, QUEUE)
    return queue.next_batch(
        queue_df, "account_id", DEFAULT_PACING.quota(queue_df.count(), EXPORTED_AT)
    )


CURRENT_BATCH_SQL = batch_sql(21_600)


def archive_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows belonging to queued accounts to an empty archive."""
    store = create_store_from_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE)
    backup.archive_related_rows(
        store, store[QUEUE], backup.archive_table(store), EXPORTED_AT
    )
    return store[ARCHIVE].select("collection", "doc_id", "account_id")


QUEUED_DOCUMENTS_SQL = (
    f"SELECT collection, doc_id, account_id FROM ({REQUIRED_DOCUMENTS_SQL})"
)


def purge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the queued accounts, then compute the 22:52:30 purge round without committing it."""
    store = create_store_from_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE)
    backup.archive_related_rows(
        store, store[QUEUE], backup.archive_table(store), EXPORTED_AT
    )
    coverage_df = archive.archive_coverage(store, store[QUEUE], store[ARCHIVE])
    purge_result = queue.purge_batch(
        store["accounts"], "id", store[QUEUE], coverage_df, tonight(22, 52, 30)
    )
    return rows_per_id(*purge_result)
