import json
from decimal import Decimal

import pytest

from fallowkeep.plans import archive as jobs
from fallowkeep.plans import backup
from fallowkeep.plans.restore import restore_accounts, find_returning_players
from fallowkeep.plans.runs import (
    JobStopped,
    backup_is_complete,
    mark_backup,
    stop_after,
)
from fallowkeep.policy import WALLETS, Collection
from fallowkeep.reports.archive import restore_rehearsal
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SCHEMAS
from fallowkeep.sources.store import WriteValidationError, StoredTable
from tests.awkward_export import EdgeCaseRowGenerator
from tests.support import LONG_AGO, NOW, to_multiset, table, values

ARCHIVE_COLUMNS = "collection doc_id account_id archived_at body"
# Synthetic document body, deliberately truncated.
TRUNCATED_JSON = '{"quantity": 4, "pri'


@pytest.fixture
def tables(spark):
    wallets = [(1, None), (1, Decimal("12.34")), (2, Decimal(5)), (None, Decimal(7))]
    return {
        "accounts": table(spark, "accounts", "id", 1, 2),
        "wallets": table(spark, "wallets", "account_id gold", *wallets),
        "inventory": table(
            spark, "inventory", "id account_id", (1, 1), (2, 1), (3, 2), (4, 9)
        ),
        QUEUE: table(spark, QUEUE, "account_id", 1, 1, 9),
        ARCHIVE: table(
            spark,
            ARCHIVE,
            ARCHIVE_COLUMNS,
            ("inventory", 1, 1, LONG_AGO, TRUNCATED_JSON),
        ),
    }


def bodies(store):
    rows = store[ARCHIVE].collect()
    bodies_by_key = {(row.collection, row.doc_id): row.body for row in rows}
    assert len(bodies_by_key) == len(rows)
    return bodies_by_key


@pytest.mark.parametrize("last_step", ["inventory", "wallets", "accounts"])
def test_interrupted_backup_is_incomplete_and_resumes_without_duplicates(
    new_store, tables, last_step
):
    store = new_store(**tables)
    mark_backup(store, complete=True)
    with pytest.raises(JobStopped):
        backup.complete_backup(store, NOW, on_step=stop_after(last_step))
    assert not backup_is_complete(store)

    backup.complete_backup(new_store(**tables), NOW)

    assert backup_is_complete(store)
    archived = bodies(store)
    assert set(archived) == {
        ("accounts", 1),
        ("wallets", 1),
        *(("inventory", n) for n in (1, 2, 4)),
    }
    assert archived["inventory", 1] == TRUNCATED_JSON
    assert (
        archived["wallets", 1]
        == '{"_id":1,"gold":12.34,"crystals":null,"updated_at":null}'
    )
    assert list(json.loads(archived["inventory", 2])) == [
        "_id",
        *tables["inventory"].columns[1:],
    ]


def test_backup_succeeds_with_no_rows_to_archive(spark, new_store, tables):
    del tables[ARCHIVE]
    store = new_store(**tables | {QUEUE: table(spark, QUEUE, "account_id", 77)})
    backup.complete_backup(store, NOW)
    assert backup_is_complete(store) and bodies(store) == {}


def test_backup_archives_custom_collection_with_duplicate_keys(
    spark, new_store, tables
):
    ip_log_rows = [
        (1, 1, "192.0.2.9"),
        (1, 9, "192.0.2.1"),
        (2, 2, None),
        (None, 1, None),
    ]
    store = new_store(
        **tables, ip_log=table(spark, "ip_log", "id account_id ip", *ip_log_rows)
    )
    backup.complete_backup(
        store, NOW, [Collection("ip_log", "id", "account_id", prefer=("ip",))]
    )
    archived_df = store[ARCHIVE].filter("collection = 'ip_log'")
    assert backup_is_complete(store) and to_multiset(
        archived_df, "doc_id", "account_id"
    ) == {(1, 9): 1}


def test_backup_joins_queue_in_only_one_write(new_store, tables, write_plans):
    store = new_store(**tables)
    store.table(QUEUE).ensure_stored()
    write_plans.clear()
    backup.complete_backup(store, NOW)
    assert sum(f"/{QUEUE}/" in plan for _, plan in write_plans) == 1


def test_backup_fails_when_writes_are_lost(new_store, tables, monkeypatch):
    monkeypatch.setattr(StoredTable, "append_rows", lambda *_: 0)
    store = new_store(**tables)
    with pytest.raises(backup.IncompleteBackup, match="4 documents"):
        backup.complete_backup(store, NOW)
    assert not backup_is_complete(store)


def test_merge_is_idempotent_and_quarantines_null_keys(new_store, tables):
    store = new_store(**tables)
    assert [jobs.merge_collection(store, WALLETS, NOW) for _ in range(2)] == [2, 0]
    assert values(store.quarantine("wallets").read(), "gold") == [7]


def test_refresh_replaces_stale_documents_and_is_idempotent(new_store, tables):
    store = new_store(**tables)
    jobs.refresh_archive(store, NOW)
    first_run_bodies = bodies(store)
    jobs.refresh_archive(store, NOW)
    assert bodies(store) == first_run_bodies
    assert json.loads(first_run_bodies["inventory", 1])["quantity"] is None


def test_compaction_partitions_by_collection(spark, new_store):
    rows = [("wallets", 1), ("wallets", 1), ("accounts", 1)]
    store = new_store(archive_docs=table(spark, ARCHIVE, "collection doc_id", *rows))
    assert [jobs.compact_archive(store) for _ in range(2)] == [2, 2]
    partitions = {file.split("/")[-2] for file in backup.archive_table(store).files()}
    assert partitions == {"part=accounts", "part=wallets"}


def test_compaction_is_not_committed_if_it_loses_documents(
    new_store, tables, monkeypatch
):
    monkeypatch.setattr(jobs, "first_versions", lambda archive: archive.limit(0))
    store = new_store(**tables)
    with pytest.raises(WriteValidationError):
        jobs.compact_archive(store)
    assert to_multiset(store[ARCHIVE]) == to_multiset(tables[ARCHIVE])


def test_read_collection_quarantines_malformed_bodies(new_store, tables):
    store = new_store(**tables)
    assert values(jobs.read_collection(store, "inventory", "n int"), "status") == [
        "malformed"
    ]
    assert values(store.quarantine("inventory_documents").read(), "body") == [
        TRUNCATED_JSON
    ]


def test_missing_archive_reads_as_empty(new_store):
    assert (
        jobs.read_collection(new_store(), "inventory", "quantity int").collect() == []
    )


def test_archive_and_restore_round_trip_is_lossless(spark, new_store):
    generated_rows = EdgeCaseRowGenerator(seed=2).tables()
    accounts_df = spark.createDataFrame(generated_rows["accounts"], SCHEMAS["accounts"])
    inventory_df = spark.createDataFrame(
        generated_rows["inventory"], SCHEMAS["inventory"]
    )
    account_ids_df = accounts_df.selectExpr("id AS account_id")
    store = new_store(
        accounts=accounts_df, inventory=inventory_df, wallets=table(spark, "wallets")
    )
    backup.archive_related_rows(store, account_ids_df, backup.archive_table(store), NOW)
    store.table("accounts").delete_by_keys("id", account_ids_df)
    store.table("inventory").delete_by_keys("account_id", account_ids_df)

    restore_accounts(store, account_ids_df)

    assert to_multiset(store["accounts"]) == to_multiset(accounts_df)
    assert to_multiset(store["inventory"]) == to_multiset(inventory_df)


def test_restore_is_idempotent_and_preserves_live_rows(spark, new_store):
    documents = [
        ("accounts", 1, 1, LONG_AGO, '{"level": 3, "shard": 2}'),
        ("accounts", 2, 2, LONG_AGO, TRUNCATED_JSON),
        ("accounts", 3, 3, NOW, "{}"),
        ("wallets", 2, 2, LONG_AGO, '{"gold": 1.5}'),
        ("inventory", 7, 1, LONG_AGO, '{"quantity": 9}'),
    ]
    store = new_store(
        accounts=table(spark, "accounts"),
        wallets=table(spark, "wallets"),
        inventory=table(spark, "inventory", "id quantity", (7, 1)),
        logons=table(
            spark, "logons", "account_id seen_at", (1, NOW), (2, NOW), (3, NOW)
        ),
        archive_docs=table(spark, ARCHIVE, ARCHIVE_COLUMNS, *documents),
    )
    for _ in range(2):
        restore_accounts(store, find_returning_players(store))
        assert to_multiset(store["accounts"], "id", "level") == {(1, 3): 1}
        assert to_multiset(store["wallets"], "account_id", "gold") == {
            (2, Decimal("1.5")): 1
        }
        assert to_multiset(store["inventory"], "id", "quantity") == {(7, 1): 1}
        assert values(store.quarantine("accounts_restore").read(), "body") == [
            TRUNCATED_JSON
        ]


def test_restore_dry_run_reports_data_loss(spark):
    large_balance = Decimal("123456789012345678.91")
    documents = [
        (1, 1, 1.5),
        (2, None, 1.5),
        (3, 3, 2.5),
        (4, 4, float(large_balance)),
        (5, 5, "n/a"),
    ]
    archive_rows = [
        ("wallets", *keys, NOW, json.dumps({"gold": gold})) for *keys, gold in documents
    ]
    wallets = [
        (id_, large_balance if id_ == 4 else Decimal("1.5")) for id_ in range(1, 8)
    ]
    tables = {
        "wallets": table(spark, "wallets", "account_id gold", *wallets),
        QUEUE: table(spark, QUEUE, "account_id", *range(1, 7)),
        ARCHIVE: table(spark, ARCHIVE, ARCHIVE_COLUMNS, *archive_rows),
    }
    outcomes = [
        row.outcome for row in sorted(restore_rehearsal(tables, [WALLETS]).collect())
    ]
    assert outcomes == [
        "exact",
        "differs",
        "differs",
        "differs",
        "unreadable",
        "missing",
    ]
