"""Queries for maintaining, auditing and restoring from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.json_values import with_document
from fallowkeep.operators.archive import (
    DOCUMENT_KEY,
    first_versions,
    filter_by_collection,
    required_documents,
)
from fallowkeep.operators.grouping import count_by_key, union_all
from fallowkeep.plans.archive import (
    compact_archive,
    expire_archive,
    merge_collection,
    read_collection,
    refresh_archive,
)
from fallowkeep.plans.backup import archive_table
from fallowkeep.plans.restore import restore_accounts, find_returning_players
from fallowkeep.policy import WALLETS
from fallowkeep.queries.common import (
    ARCHIVED_TABLES,
    EXPORTED_AT,
    FIRST_VERSIONS_SQL,
    LIVE_DOCUMENTS_SQL,
    REQUIRED_DOCUMENTS_SQL,
    NOW_SQL,
    PARSED_ARCHIVE_SQL,
    PURGE_TABLES,
    extract_document_metric,
    load_export,
    json_matches_types_sql,
    json_number_sql,
    create_scratch_store,
    create_store_from_export,
)
from fallowkeep.reports import archive as reports
from fallowkeep.sources.schemas import ARCHIVE, QUEUE

# The numeric field, per collection, that represents a document's content in query results.
METRIC_FIELDS = {"accounts": "level", "wallets": "gold", "inventory": "quantity"}
METRIC_VALUE_SQL = json_number_sql(
    "CASE collection WHEN 'accounts' THEN '$.level' WHEN 'wallets' THEN '$.gold' "
    "WHEN 'inventory' THEN '$.quantity' END"
)

DRIFT_FIELDS = {
    "accounts": ("name", "email", "level"),
    "inventory": ("item_code", "quantity", "durability"),
}

# DuckDB types of the fields in archived document bodies.
_ITEM_TYPES = {
    "item_code": "VARCHAR",
    "quantity": "INTEGER",
    "durability": "INTEGER",
    "price": "DOUBLE",
    "acquired_at": "TIMESTAMP",
}
_WALLET_TYPES = {
    "gold": "DECIMAL(20,2)",
    "crystals": "DECIMAL(20,2)",
    "updated_at": "TIMESTAMP",
}
_INVENTORY_TYPES = _ITEM_TYPES | {"container_id": "BIGINT", "price": "DECIMAL(14,2)"}
_ACCOUNT_TYPES = {
    "name": "VARCHAR",
    "email": "VARCHAR",
    "level": "INTEGER",
    "clan_id": "BIGINT",
    "registered_at": "TIMESTAMP",
    "rating": "DECIMAL(9,3)",
    "banned": "BOOLEAN",
    "settings": "JSON",
    "settings.locale": "VARCHAR",
    "settings.newsletter": "BOOLEAN",
    "settings.volume": "DECIMAL(3,2)",
    "badges": "VARCHAR[]",
    "about": "VARCHAR",
}

READABLE_SQL = f"""
    document IS NOT NULL
    AND CASE collection WHEN 'accounts' THEN {json_matches_types_sql(_ACCOUNT_TYPES)}
                        WHEN 'wallets' THEN {json_matches_types_sql(_WALLET_TYPES)}
                        ELSE {json_matches_types_sql(_INVENTORY_TYPES)} END"""


def archive_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert wallets that are not yet archived, keeping the first version of existing documents."""
    tables = load_export(spark, data_dir, "wallets", ARCHIVE)
    archived_wallets_df = first_versions(
        filter_by_collection(tables[ARCHIVE], WALLETS.name)
    )
    store = create_scratch_store(
        spark, {"wallets": tables["wallets"], ARCHIVE: archived_wallets_df}
    )
    archive = archive_table(store)
    start_version = archive.ensure_stored()
    merge_collection(store, WALLETS, EXPORTED_AT)

    source_ids = tables["wallets"].select(F.col("account_id").alias("doc_id"))
    counts_df = count_by_key(
        ["doc_id"], new=archive.appended_since(start_version), offered=source_ids
    )
    return (
        archive.read()
        .transform(with_document)
        .select("doc_id", extract_document_metric(METRIC_FIELDS).alias("gold"))
        .join(counts_df, "doc_id", "left")
        .fillna(0, ["new", "offered"])
        .select("doc_id", (F.col("new") > 0).alias("inserted"), "offered", "gold")
    )


ARCHIVE_INSERT_IF_ABSENT_SQL = f"""
    SELECT doc_id, collection IS NULL AS inserted, coalesce(offered, 0) AS offered,
           CASE WHEN collection IS NULL THEN lowest ELSE {METRIC_VALUE_SQL} END AS gold
    FROM (SELECT * FROM ({FIRST_VERSIONS_SQL}) WHERE collection = 'wallets')
    FULL JOIN (SELECT account_id AS doc_id, count(*) AS offered,
                      min(gold)::VARCHAR::DOUBLE AS lowest
               FROM wallets WHERE account_id IS NOT NULL GROUP BY account_id) USING (doc_id)"""


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the queued accounts' live rows into the archive and report the action per document."""
    store = create_store_from_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    before_df = store[ARCHIVE]
    required_df = required_documents(store, store[QUEUE])
    refresh_archive(store, EXPORTED_AT)

    action_conditions = {
        "untouched": F.col("needed") == 0,
        "inserted": F.col("before") == 0,
    }
    return (
        store[ARCHIVE]
        .transform(with_document)
        .select(
            *DOCUMENT_KEY,
            "archived_at",
            extract_document_metric(METRIC_FIELDS).alias("figure"),
        )
        .join(
            count_by_key(DOCUMENT_KEY, before=before_df, needed=required_df),
            DOCUMENT_KEY,
        )
        .withColumn("action", first_match(action_conditions, "replaced"))
        .select(*DOCUMENT_KEY, "action", "archived_at", "figure")
    )


ARCHIVE_UPSERT_SQL = f"""
    SELECT collection, doc_id, CASE WHEN is_archived THEN 'replaced' ELSE 'inserted' END AS action,
           {NOW_SQL} AS archived_at, figure
    FROM ({REQUIRED_DOCUMENTS_SQL})
    UNION ALL
    SELECT collection, doc_id, 'untouched', archived_at, {METRIC_VALUE_SQL}
    FROM ({FIRST_VERSIONS_SQL}) ANTI JOIN ({REQUIRED_DOCUMENTS_SQL}) USING (collection, doc_id)"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and count the versions dropped for each document."""
    store = create_store_from_export(spark, data_dir, ARCHIVE)
    version_counts_df = count_by_key(DOCUMENT_KEY, versions=store[ARCHIVE])
    compact_archive(store)
    dropped_count = (F.col("versions") - 1).alias("dropped")
    compacted_df = store[ARCHIVE].join(version_counts_df, DOCUMENT_KEY)
    return compacted_df.select(
        *DOCUMENT_KEY, "account_id", "archived_at", "body", dropped_count
    )


ARCHIVE_COMPACTION_SQL = f"""
    SELECT collection, doc_id, account_id, archived_at, body, versions - 1 AS dropped
    FROM ({FIRST_VERSIONS_SQL})"""


def archive_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire deleted accounts a year after they were last archived, and return the remaining rows."""
    store = create_store_from_export(spark, data_dir, *PURGE_TABLES, ARCHIVE)
    expire_archive(store, EXPORTED_AT)
    return store[ARCHIVE].select(*DOCUMENT_KEY, "account_id", "archived_at")


ARCHIVE_EXPIRY_SQL = f"""
    SELECT collection, doc_id, account_id, archived_at FROM archive_docs
    WHERE account_id IS NULL
       OR account_id IN (SELECT id FROM accounts UNION SELECT account_id FROM purge_queue
                         UNION SELECT account_id FROM archive_docs
                         WHERE archived_at IS NULL OR archived_at >= {NOW_SQL} - INTERVAL 1 YEAR)"""


def archive_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived inventory as typed rows, quarantining malformed or mistyped documents."""
    return read_collection(
        create_store_from_export(spark, data_dir, ARCHIVE),
        "inventory",
        "item_code string, quantity int, durability int, price double, acquired_at timestamp_ntz",
    )


ARCHIVE_READ_TYPED_SQL = f"""
    SELECT doc_id, archived_at, status, sound ->> 'item_code' AS item_code,
           (sound ->> 'quantity')::INTEGER AS quantity,
           (sound ->> 'durability')::INTEGER AS durability, (sound ->> 'price')::DOUBLE AS price,
           (sound ->> 'acquired_at')::TIMESTAMP AS acquired_at
    FROM (SELECT *, CASE WHEN document IS NULL THEN 'malformed'
                         WHEN {json_matches_types_sql(_ITEM_TYPES)} THEN 'ok' ELSE 'mistyped' END AS status,
                 CASE WHEN status = 'ok' THEN document END AS sound
          FROM ({PARSED_ARCHIVE_SQL}) WHERE collection = 'inventory')"""


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore purged accounts with a later logon attempt, along with their dependent rows."""
    store = create_store_from_export(
        spark, data_dir, *ARCHIVED_TABLES, "logons", ARCHIVE
    )
    return union_all(
        outcomes_df.selectExpr(
            *DOCUMENT_KEY,
            "account_id",
            "outcome",
            f"double(row.{METRIC_FIELDS[name]}) AS figure",
        )
        for name, outcomes_df in restore_accounts(
            store, find_returning_players(store)
        ).items()
    )


ARCHIVE_RESTORE_SQL = f"""
    WITH firsts AS (SELECT * FROM ({FIRST_VERSIONS_SQL})
                    WHERE collection IN ('accounts', 'wallets', 'inventory')),
    players AS (
        SELECT doc_id FROM firsts f
        WHERE collection = 'accounts' AND doc_id NOT IN (SELECT id FROM accounts)
          AND EXISTS (SELECT 1 FROM logons l
                      WHERE l.account_id = f.doc_id AND seen_at > archived_at)),
    judged AS (
        SELECT collection, doc_id, f.account_id, {METRIC_VALUE_SQL} AS in_body,
               CASE WHEN live.doc_id IS NOT NULL THEN 'present'
                    WHEN {READABLE_SQL} THEN 'restored' ELSE 'unreadable' END AS outcome
        FROM firsts f LEFT JOIN ({LIVE_DOCUMENTS_SQL}) live USING (collection, doc_id)
        WHERE f.account_id IN (SELECT doc_id FROM players))
    SELECT collection, doc_id, account_id, outcome,
           CASE WHEN outcome = 'restored' THEN in_body::VARCHAR::DECIMAL(20, 2)::VARCHAR::DOUBLE
           END AS figure
    FROM judged"""


def restore_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a restore before a purge to find queued rows that cannot be restored exactly."""
    return reports.restore_rehearsal(
        load_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    )


def _build_restore_check_sql(
    collection_name: str, live_sql: str, field_types: dict[str, str]
) -> str:
    fields_match_sql = " AND ".join(
        (
            f"try_cast(document -> '{column}' AS {sql_type}) IS NOT DISTINCT FROM {column}"
            if sql_type.startswith("STRUCT") or sql_type.endswith("[]")
            else f"try_cast(document ->> '{column}' AS {sql_type}) IS NOT DISTINCT FROM {column}"
        )
        for column, sql_type in field_types.items()
        if "." not in column
    )
    return f"""
    SELECT '{collection_name}' AS collection, doc_id, live.account_id,
           CASE WHEN versions IS NULL THEN 'missing' WHEN NOT ({READABLE_SQL}) THEN 'unreadable'
                WHEN f.account_id = live.account_id AND {fields_match_sql} THEN 'exact'
                ELSE 'differs' END AS outcome
    FROM ({live_sql}) live
    LEFT JOIN (SELECT * FROM ({FIRST_VERSIONS_SQL}) WHERE collection = '{collection_name}') f USING (doc_id)
    WHERE live.account_id IN (SELECT account_id FROM purge_queue)"""


_DEDUPLICATED_WALLETS_SQL = """
    SELECT DISTINCT ON (account_id) *, account_id AS doc_id FROM wallets
    ORDER BY account_id, gold NULLS LAST, crystals NULLS LAST, updated_at NULLS LAST"""

RESTORE_REHEARSAL_SQL = " UNION ALL ".join(
    [
        _build_restore_check_sql(
            "inventory", "SELECT *, id AS doc_id FROM inventory", _INVENTORY_TYPES
        ),
        _build_restore_check_sql("wallets", _DEDUPLICATED_WALLETS_SQL, _WALLET_TYPES),
        _build_restore_check_sql(
            "accounts",
            "SELECT *, id AS doc_id, id AS account_id FROM accounts",
            _ACCOUNT_TYPES
            | {"settings": "STRUCT(locale TEXT, newsletter BOOL, volume DEC(3,2))"},
        ),
    ]
)


def archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archived fields that no longer match their live rows."""
    return reports.archive_drift(
        load_export(spark, data_dir, *DRIFT_FIELDS, ARCHIVE), DRIFT_FIELDS
    )


LIVE_FIELDS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS collection, id AS doc_id, '{field}' AS field_name,
               {field}::VARCHAR AS live_value FROM {table}"""
    for table, fields in DRIFT_FIELDS.items()
    for field in fields
)

ARCHIVE_DRIFT_SQL = f"""
    WITH pairs AS (
        SELECT *, document ->> field_name AS archived_value
        FROM ({FIRST_VERSIONS_SQL}) JOIN ({LIVE_FIELDS_SQL}) USING (collection, doc_id))
    SELECT collection, doc_id, field_name, archived_value, live_value FROM pairs
    WHERE document IS NOT NULL AND archived_value IS DISTINCT FROM live_value
    UNION SELECT collection, doc_id, 'body', NULL, NULL FROM pairs WHERE document IS NULL"""


def archive_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's fields and JSON types, including when each was first and last seen."""
    return reports.archive_field_census(load_export(spark, data_dir, ARCHIVE)[ARCHIVE])


ARCHIVE_FIELD_CENSUS_SQL = f"""
    SELECT collection, field_name,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS total_rows, min(archived_at) AS first_at, max(archived_at) AS last_at
    FROM (SELECT *, unnest(coalesce(json_keys(document), [''])) AS field_name,
                 unnest(json_type(document, '$.*')) AS kind
          FROM ({PARSED_ARCHIVE_SQL}))
    GROUP BY ALL"""


def unarchived_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that were deleted without a usable archive copy."""
    return reports.unarchived_deletions(
        load_export(spark, data_dir, *ARCHIVED_TABLES, QUEUE, ARCHIVE)
    )


UNARCHIVED_DELETIONS_SQL = f"""
    WITH copies AS (SELECT * FROM ({PARSED_ARCHIVE_SQL}) WHERE collection = 'accounts')
    SELECT account_id,
           CASE WHEN account_id IN (SELECT doc_id FROM copies) THEN 'unreadable'
                ELSE 'no_document' END AS problem,
           (SELECT count(*) FROM wallets WHERE account_id = d.account_id) AS wallet_rows,
           (SELECT count(*) FROM inventory WHERE account_id = d.account_id) AS inventory_rows,
           account_id IN (SELECT account_id FROM purge_queue) AS queued
    FROM (SELECT account_id FROM wallets UNION SELECT account_id FROM inventory
          UNION SELECT account_id FROM purge_queue UNION SELECT account_id FROM archive_docs
          EXCEPT SELECT id FROM accounts
          EXCEPT SELECT doc_id FROM copies WHERE document IS NOT NULL) d
    WHERE account_id IS NOT NULL"""
