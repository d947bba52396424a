"""Reference timestamp, input loaders and SQL fragments shared by the queries."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.json_values import get_typed_field, number
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.scratch import create_scratch_folder
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Export, Tables

EXPORTED_AT = datetime(2025, 8, 31, 18)

GUARD_TABLES = ("transfers", "cash_log", "payments", "gateway_log")
POLICY_TABLES = ("accounts", "logons", *GUARD_TABLES)
SWEPT_TABLES = ("payments", "gateway_log", "auth_keys", "ip_log")
ARCHIVED_TABLES = ("accounts", "wallets", "inventory")
PURGE_TABLES = ("accounts", QUEUE)


def load_export(spark: SparkSession, data_dir: str, *table_names: str) -> Export:
    """Load the named tables from an export, validated against their declared schemas."""
    return Export(spark, data_dir, table_names)


def create_scratch_store(spark: SparkSession, initial_tables: Tables) -> Store:
    """Create a store in shared scratch space, seeded with ``initial_tables``."""
    return Store(spark, create_scratch_folder(spark, "store").path, initial_tables)


def create_store_from_export(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a scratch store seeded with the named tables from an export."""
    return create_scratch_store(spark, load_export(spark, data_dir, *table_names))


def reopen_store(store: Store) -> Store:
    """Open a new store instance at the same location, simulating a process restart."""
    return Store(store.spark, store.location.path, store.initial)


def extract_document_metric(field_by_collection: dict[str, str]) -> Column:
    """Extract from the parsed ``document`` the numeric field mapped to the row's collection."""
    metric_cols = (
        F.when(
            F.col("collection") == collection,
            number(get_typed_field(F.col("document"), field)),
        )
        for collection, field in field_by_collection.items()
    )
    return F.coalesce(*metric_cols)


NOW_SQL = "TIMESTAMP '2025-08-31 18:00:00'"

TIERED_ACCOUNTS_SQL = f"""
    SELECT *, id AS account_id,
           CASE WHEN level = 0 THEN 'new'
                WHEN level BETWEEN 1 AND 3 THEN 'low'
                WHEN level BETWEEN 4 AND 7 THEN 'mid' END AS tier,
           CASE tier WHEN 'new' THEN INTERVAL 7 DAY
                     WHEN 'low' THEN INTERVAL 1 MONTH
                     WHEN 'mid' THEN INTERVAL 6 MONTH END AS idle_limit,
           {NOW_SQL} - idle_limit AS cutoff
    FROM accounts"""

GUARD_REFERENCES_SQL = """
    SELECT 'transfers/from' AS guard, 'transfers' AS source, from_id AS account_id,
           sent_at AS guard_at FROM transfers
    UNION ALL SELECT 'transfers/to', 'transfers', to_id, sent_at FROM transfers
    UNION ALL SELECT 'cash_log/' || currency, 'cash_log', account_id, logged_at FROM cash_log
    UNION ALL SELECT 'payments/' || channel, 'payments', account_id, paid_at FROM payments
    UNION ALL SELECT 'gateway_log', 'gateway_log', account_id, logged_at FROM gateway_log"""

ACCOUNT_ACTIVITY_SQL = f"""
    SELECT * FROM ({TIERED_ACCOUNTS_SQL})
    LEFT JOIN (SELECT account_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
               FROM logons GROUP BY account_id) USING (account_id)"""

ACCOUNT_FACTS_SQL = f"""
    SELECT *, guarded_id IS NOT NULL AS protected, clan_id IS NULL AND NOT protected AS unshielded
    FROM ({ACCOUNT_ACTIVITY_SQL})
    LEFT JOIN (SELECT DISTINCT account_id AS guarded_id FROM ({GUARD_REFERENCES_SQL}))
           ON guarded_id = id"""

LIVE_DOCUMENTS_SQL = """
    SELECT 'accounts' AS collection, id AS doc_id, id AS account_id,
           rating::VARCHAR::DOUBLE AS amount, level::DOUBLE AS figure FROM accounts
    UNION ALL
    SELECT 'wallets', account_id, account_id, min(gold)::VARCHAR::DOUBLE,
           min(gold)::VARCHAR::DOUBLE
    FROM wallets WHERE account_id IS NOT NULL GROUP BY account_id
    UNION ALL
    SELECT 'inventory', id, account_id, price::VARCHAR::DOUBLE, quantity::DOUBLE FROM inventory"""

REQUIRED_DOCUMENTS_SQL = f"""
    SELECT *, EXISTS (SELECT 1 FROM archive_docs a
                      WHERE a.collection = d.collection AND a.doc_id = d.doc_id) AS is_archived
    FROM ({LIVE_DOCUMENTS_SQL}) d WHERE account_id IN (SELECT account_id FROM purge_queue)"""

PARSED_ARCHIVE_SQL = """
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END
              END AS document
    FROM archive_docs"""

FIRST_VERSIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY collection, doc_id) AS versions
    FROM ({PARSED_ARCHIVE_SQL})
    QUALIFY row_number() OVER (PARTITION BY collection, doc_id ORDER BY archived_at NULLS LAST,
                               body NULLS LAST, account_id NULLS LAST) = 1"""


def json_number_sql(path_expr: str) -> str:
    """Build SQL that extracts a number from ``document``, or null if the value is not numeric.

    ``path_expr`` is a SQL expression that evaluates to the JSON path.
    """
    return f"""CASE WHEN json_type(document, {path_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN json_extract_string(document, {path_expr})::DOUBLE END"""


def json_matches_types_sql(field_types: dict[str, str]) -> str:
    """Build a SQL predicate that validates ``document`` against ``field_types``.

    Each field must be missing, null or of its declared DuckDB type.
    """
    json_types = {
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "VARCHAR": "'VARCHAR'",
        "TIMESTAMP": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "JSON": "'OBJECT'",
        "VARCHAR[]": "'ARRAY'",
    }
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    return " AND ".join(
        f"""((document ->> '$.{name}') IS NULL
             OR json_type(document, '$.{name}') IN ({json_types.get(sql_type, numeric_types)})
             AND try_cast(document ->> '$.{name}' AS {sql_type}) IS NOT NULL)"""
        for name, sql_type in field_types.items()
    )
