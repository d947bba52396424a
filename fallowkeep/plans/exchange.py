"""Ingest tables from external systems and export documents to them."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.operators.archive import archived_ids
from fallowkeep.operators.documents import (
    deduplicate_by_key,
    build_paged_documents,
    to_documents,
)
from fallowkeep.operators.keys import delete_by_keys, select_by_keys
from fallowkeep.operators.queue import purge_schedule
from fallowkeep.plans.backup import archive_table
from fallowkeep.plans.runs import mark_backup
from fallowkeep.policy import ACCOUNTS, DEFAULT_PACING, Collection, Pacing
from fallowkeep.session import run_concurrently
from fallowkeep.sources.database import Database
from fallowkeep.sources.delimited import read_delimited
from fallowkeep.sources.documents import write_documents
from fallowkeep.sources.schemas import ARCHIVE, QUEUE
from fallowkeep.sources.scratch import Materialized, scratch_scope
from fallowkeep.sources.store import WriteValidationError, Store
from fallowkeep.sources.tables import Export, compute_checksum

SCHEDULE = "purge_schedule"


def sync_from_export(
    store: Store,
    export: Export,
    checksum_tables: Iterable[str] | None = None,
    force_checksum: bool = True,
) -> list[str]:
    """Overwrite the store's modified copies of re-exported tables and return their names.

    Without this, yesterday's swept payments table would shadow today's export and hide new payers.
    Nothing is changed unless every updated table matches its declared schema. The queue and the
    archive are owned by the store and never overwritten, and accounts that the store has archived
    and deleted stay deleted.

    Args:
        checksum_tables: Tables whose changes are detected by a row checksum. Defaults to all. The
            others count as changed when their file names, sizes or modification times differ.
        force_checksum: Whether to recompute checksums even if the file metadata is unchanged.
    """
    journal = store.journal("exported_tables")
    previous, checksum_tables = journal.latest(), set(
        export if checksum_tables is None else checksum_tables
    )

    def fingerprint_table(name: str) -> tuple[str, dict[str, str]]:
        fingerprint = export.fingerprint(name)
        if not force_checksum and fingerprint == previous.get(name, {}).get("files"):
            return name, previous[name]
        return name, {
            "files": fingerprint,
            "rows": (
                compute_checksum(export[name])
                if name in checksum_tables
                else fingerprint
            ),
        }

    current = dict(
        run_concurrently(
            store.spark, fingerprint_table, sorted(set(export) - {QUEUE, ARCHIVE})
        )
    )
    changed_dfs = {
        name: export[name]
        for name, fingerprints in current.items()
        if fingerprints["rows"] != previous.get(name, {}).get("rows")
    }
    if changed_dfs:
        mark_backup(store, complete=False)
    stale_tables = [name for name in changed_dfs if store.table(name).version]
    if "accounts" in stale_tables:
        archived_account_ids = archived_ids(
            archive_table(store).read(), ACCOUNTS
        ).distinct()
        purged_ids = archived_account_ids.join(store["accounts"], "id", "left_anti")
        changed_dfs["accounts"] = delete_by_keys(
            changed_dfs["accounts"], "id", purged_ids, unique=True
        )
    run_concurrently(
        store.spark,
        lambda name: store.table(name).replace_rows(changed_dfs[name]),
        stale_tables,
    )
    if previous | current != previous:
        journal.add(previous | current)
    return stale_tables


def load_delimited(
    store: Store, name: str, source: str, schema: StructType | str, key: str = "id"
) -> int:
    """Load delimited text files as the table ``name`` and return the number of rows loaded.

    Records that do not match ``schema`` are written to the table's quarantine with their ``raw``
    text and, if it can be parsed, their ``key``. The table is committed only if the loaded and
    quarantined counts reconcile with the source line count.
    """
    records = read_delimited(store.spark, source, schema)
    rejected_df = records.filter("NOT valid").select(
        F.col("record")[key].alias(key), "raw"
    )
    rejected_count = store.quarantine(name).replace_rows(rejected_df)

    def validate_row_counts(written_df: DataFrame) -> None:
        loaded_count = written_df.count()
        line_count = store.spark.read.text(source).count()
        if loaded_count + rejected_count != line_count:
            raise WriteValidationError(
                f"{loaded_count} loaded and {rejected_count} refused of {line_count} records"
            )

    return store.table(name).replace_rows(
        records.filter("valid").select("record.*"), check=validate_row_counts
    )


def extract_table(
    store: Store,
    database: Database,
    name: str,
    partition_columns: Sequence[str],
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> int:
    """Copy selected rows and columns of a database table to the store and return the row count."""
    return store.table(name).replace_rows(
        database.scan_table(name, partition_columns, columns, where)
    )


def export_documents(
    store: Store, collection: Collection, target: str, exact: bool = False
) -> StructType:
    """Write a table to a new directory as one JSON document per key and return their schema.

    If the key is not unique, the table is deduplicated and rows with a null key are quarantined.
    """
    df = store[collection.name]
    if collection.prefer:
        null_key_df = df.filter(F.col(collection.id_column).isNull())
        store.quarantine(collection.name).replace_rows(null_key_df)
        df = deduplicate_by_key(df, collection.id_column, collection.prefer)
    docs = to_documents(df, collection.id_column, exact)
    write_documents(docs, target, append=False)
    return docs.schema


@scratch_scope()
def export_bundles(store: Store, target: str, page_size: int = 100) -> StructType:
    """Write each queued account with its nested inventory, as one JSON document per page.

    ``target`` must be a new directory. Returns the schema of the documents.
    """
    accounts = store["accounts"].select(
        F.col("id").alias("account_id"), "name", "level"
    )
    items = store["inventory"].select("account_id", "id", "item_code", "quantity")
    ids = store[QUEUE].select("account_id")
    with Materialized(
        select_by_keys(accounts, "account_id", ids, unique=True)
    ) as queued_accounts:
        pages = build_paged_documents(
            queued_accounts, items, "account_id", "id", "pieces", page_size
        )
        write_documents(pages, target, append=False)
    return pages.schema


@scratch_scope()
def export_schedule(
    store: Store, start: datetime, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Write and return one day's ``purge_schedule`` for an external system to execute."""
    store.table(SCHEDULE).replace_rows(purge_schedule(store[QUEUE], start, pacing))
    return store[SCHEDULE]
