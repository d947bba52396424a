import random

import pytest

from fallowkeep.operators.archive import archive_coverage
from fallowkeep.operators.queue import purge_batch
from fallowkeep.plans import purge
from fallowkeep.plans.backup import IncompleteBackup
from fallowkeep.plans.runs import (
    JobStopped,
    backup_is_complete,
    mark_backup,
    run_history,
    stop_after,
)
from fallowkeep.sources.schemas import ARCHIVE, QUEUE
from tests.support import LONG_AGO, NOW, to_multiset, table, values

MIDNIGHT = NOW.replace(hour=0)


@pytest.fixture
def tables(spark):
    return {
        "accounts": table(spark, "accounts", "id", *range(1, 201)),
        "wallets": table(spark, "wallets", "account_id", 1, 150, 150, 999, None),
        "inventory": table(spark, "inventory", "id account_id", (1, 2)),
        QUEUE: table(spark, QUEUE, "account_id", *range(120, 0, -1)),
    }


@pytest.fixture
def store(new_store, tables):
    store = new_store(**tables)
    mark_backup(store, complete=True)
    return store


def test_purge_requires_backup_marker(new_store, tables):
    store = new_store(**tables)
    assert purge.run_purge_round(store, NOW) is None
    with pytest.raises(IncompleteBackup):
        list(purge.drain_queue(store, NOW))
    with pytest.raises(IncompleteBackup):
        purge.cascade_purge(store, NOW)
    assert list(new_store()) == []


def test_missing_document_yields_empty_batch(spark, tables):
    coverage = archive_coverage(tables, tables[QUEUE], table(spark, ARCHIVE))
    result_dfs = purge_batch(tables["accounts"], "id", tables[QUEUE], coverage, NOW)
    assert [df.count() for df in result_dfs] == [0, 200, 120]


def test_drain_queue_purges_in_order_and_clears_backup_marker(store, tables):
    assert [result.highest_id for result in purge.drain_queue(store, MIDNIGHT)] == [
        51,
        102,
        120,
    ]
    assert to_multiset(store["accounts"]) == to_multiset(
        tables["accounts"].filter("id > 120")
    )
    assert not backup_is_complete(store)


@pytest.mark.parametrize("last_step", [purge.BATCH, "accounts", QUEUE])
def test_interrupted_round_never_dequeues_unpurged_account(store, last_step):
    with pytest.raises(JobStopped):
        purge.run_purge_round(store, MIDNIGHT, on_step=stop_after(last_step))
    unpurged_ids = set(values(store["accounts"], "id")) & set(range(1, 121))
    assert unpurged_ids <= set(values(store[QUEUE], "account_id"))
    assert [run["status"] for run in run_history(store)] == ["failed"]


def test_account_enqueued_during_round_stays_queued(spark, store):
    def enqueue_account(step):
        if step == purge.BATCH:
            store.table(QUEUE).append_rows(table(spark, QUEUE, "account_id", 0))

    purge.run_purge_round(store, MIDNIGHT, on_step=enqueue_account)
    assert values(store[QUEUE], "account_id") == [0, *range(52, 121)]


def test_accounts_with_unreadable_documents_are_held(spark, new_store, tables):
    # Synthetic archive documents, some deliberately malformed.
    archived = [
        ("accounts", 1, LONG_AGO, "{}"),
        ("wallets", 1, NOW, '{"x": 1, "x": 2}'),
    ]
    archived += [
        ("accounts", 3, LONG_AGO, '{"level": 5.0}'),
        ("accounts", 3, NOW, "{}"),
    ]
    tables[ARCHIVE] = table(
        spark, ARCHIVE, "collection doc_id archived_at body", *archived
    )
    store = new_store(
        **tables | {QUEUE: table(spark, QUEUE, "account_id", 1, 3, 3, 4, 500)}
    )

    first_run = to_multiset(purge.purge_restorable_accounts(store))
    second_run = to_multiset(purge.purge_restorable_accounts(store))

    held = {(3, 0, 1, "held"), (4, 1, 0, "held")}
    assert set(first_run) == held | {(1, 0, 0, "purged"), (500, 0, 0, "dequeued")}
    assert set(second_run) == held
    assert values(store["accounts"], "id") == list(range(2, 201))
    assert values(store[purge.UNRESTORABLE_DOCUMENTS], "problem") == [
        "missing",
        "unreadable",
    ]


def test_failed_cascade_preserves_queue_until_retry_succeeds(store):
    dependents = ["wallets", "inventory"]
    with pytest.raises(KeyError, match="logons"):
        purge.cascade_purge(store, NOW, ["wallets", "logons"])
    assert store[QUEUE].count() == 120

    purge.cascade_purge(store, NOW, dependents)

    assert values(store["wallets"], "account_id") == [150, 150, 999, None]
    assert [store[name].count() for name in ("accounts", "inventory", QUEUE)] == [
        80,
        0,
        0,
    ]


def test_accounts_with_missing_documents_are_held(spark, new_store, tables):
    archived = [("accounts", 1), ("wallets", 1), ("accounts", 2), ("Inventory", 1)]
    tables[ARCHIVE] = table(spark, ARCHIVE, "collection doc_id", *archived)
    store = new_store(
        **tables | {QUEUE: table(spark, QUEUE, "account_id", 1, 2, 2, 500)}
    )
    mark_backup(store, complete=True)

    purge.purge_covered_accounts(store)

    assert not backup_is_complete(store)
    assert values(store["accounts"], "id") == list(range(2, 201))
    assert values(store[QUEUE], "account_id") == [2]
    assert to_multiset(store[purge.MISSING_DOCUMENTS]) == {("inventory", 1, 2): 1}
