"""Queries for archiving queued accounts and exporting rows as documents."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.json_values import with_document
from fallowkeep.operators import archive as operators
from fallowkeep.operators.grouping import count_by_key
from fallowkeep.plans.backup import archive_table, complete_backup, run_backup
from fallowkeep.plans.exchange import export_bundles, export_documents
from fallowkeep.plans.runs import JobStopped, stop_after
from fallowkeep.policy import ACCOUNTS, WALLETS
from fallowkeep.queries.candidates import PURGE_CANDIDATES_SQL
from fallowkeep.queries.common import (
    ARCHIVED_TABLES,
    EXPORTED_AT,
    LIVE_DOCUMENTS_SQL,
    REQUIRED_DOCUMENTS_SQL,
    POLICY_TABLES,
    PURGE_TABLES,
    extract_document_metric,
    load_export,
    reopen_store,
    create_store_from_export,
)
from fallowkeep.sources.documents import read_documents, read_documents_with_field_count
from fallowkeep.sources.schemas import ARCHIVE, QUEUE


def backup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the queue, archive its accounts, and list every document and whether it is new."""
    store = create_store_from_export(
        spark, data_dir, *POLICY_TABLES, *ARCHIVED_TABLES, ARCHIVE
    )
    archive = archive_table(store)
    start_version = archive.ensure_stored()
    run_backup(store, EXPORTED_AT)
    key_columns = operators.DOCUMENT_KEY
    counts_df = count_by_key(
        key_columns, new=archive.appended_since(start_version), copies=archive.read()
    )
    return counts_df.select(*key_columns, (F.col("new") > 0).alias("added"), "copies")


BACKUP_RUN_SQL = f"""
    SELECT collection, doc_id, false AS added, count(*) AS copies FROM archive_docs GROUP BY 1, 2
    UNION ALL
    SELECT collection, doc_id, true, 1
    FROM ({LIVE_DOCUMENTS_SQL}) ANTI JOIN archive_docs USING (collection, doc_id)
    WHERE account_id IN (SELECT account_id FROM ({PURGE_CANDIDATES_SQL}))"""


def backup_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an incomplete backup with one simulated interruption, and list the added documents."""
    store = create_store_from_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    archive = archive_table(store)
    start_version = archive.ensure_stored()
    with suppress(JobStopped):
        complete_backup(store, EXPORTED_AT, on_step=stop_after("inventory"))
    complete_backup(reopen_store(store), EXPORTED_AT)

    amount = extract_document_metric(
        {"accounts": "rating", "wallets": "gold", "inventory": "price"}
    )
    added_df = archive.appended_since(start_version).transform(with_document)
    return added_df.select("collection", "doc_id", "account_id", amount.alias("amount"))


BACKUP_RESUME_SQL = f"""
    SELECT collection, doc_id, account_id, amount FROM ({REQUIRED_DOCUMENTS_SQL})
    WHERE NOT is_archived"""


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row of every queued account is archived, a precondition for purging."""
    tables = load_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    return operators.archive_coverage(tables, tables[QUEUE], tables[ARCHIVE])


ARCHIVE_COVERAGE_SQL = f"""
    SELECT *, max(missing) OVER () = 0 AS purge_allowed
    FROM (SELECT collection, count(doc_id) AS expected,
                 count(doc_id) FILTER (is_archived) AS archived, expected - archived AS missing
          FROM (SELECT unnest(['accounts', 'wallets', 'inventory']) AS collection)
          LEFT JOIN ({REQUIRED_DOCUMENTS_SQL}) USING (collection) GROUP BY collection)"""


def account_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every account as a JSON document and read it back in a lossless round trip."""
    store = create_store_from_export(spark, data_dir, "accounts")
    output_path = f"{store.location.path}/account_documents"
    return read_documents_with_field_count(
        spark, output_path, export_documents(store, ACCOUNTS, output_path)
    )


ACCOUNT_DOCUMENTS_SQL = """
    SELECT id AS _id, * EXCLUDE (id) REPLACE (rating::VARCHAR::DOUBLE AS rating), 11 AS field_count
    FROM accounts"""


def wallet_documents_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export wallets with full decimal precision, and add gold cast to double for comparison."""
    store = create_store_from_export(spark, data_dir, "wallets")
    output_path = f"{store.location.path}/wallet_documents"
    documents_df = read_documents(
        spark, output_path, export_documents(store, WALLETS, output_path, exact=True)
    )
    return documents_df.withColumn("gold_as_float", F.col("gold").cast("double"))


WALLET_DOCUMENTS_EXACT_SQL = """
    SELECT DISTINCT ON (account_id) account_id AS _id, gold, crystals, updated_at,
           gold::VARCHAR::DOUBLE AS gold_as_float
    FROM wallets WHERE account_id IS NOT NULL
    ORDER BY account_id, gold NULLS LAST, crystals NULLS LAST, updated_at NULLS LAST"""


def account_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each queued account with its inventory as a nested array, 100 items per page."""
    store = create_store_from_export(spark, data_dir, *PURGE_TABLES, "inventory")
    output_path = f"{store.location.path}/account_bundles"
    return read_documents(spark, output_path, export_bundles(store, output_path))


ACCOUNT_BUNDLES_SQL = """
    SELECT account_id, page_no::INTEGER AS page_no,
           (count(*) OVER (PARTITION BY account_id))::INTEGER AS page_count, name, level,
           coalesce(list({'id': id, 'item_code': item_code, 'quantity': quantity} ORDER BY id)
                    FILTER (id IS NOT NULL), []) AS pieces
    FROM (SELECT a.id AS account_id, name, level, i.id, item_code, quantity,
                 (row_number() OVER (PARTITION BY a.id ORDER BY i.id) + 99) // 100 AS page_no
          FROM accounts a LEFT JOIN inventory i ON i.account_id = a.id
          WHERE a.id IN (SELECT account_id FROM purge_queue))
    GROUP BY account_id, page_no, name, level"""
