from datetime import timedelta
from shutil import copytree

import pytest

from fallowkeep.plans.archive import expire_archive
from fallowkeep.plans.backup import run_backup
from fallowkeep.plans.erasure import erase_accounts
from fallowkeep.plans.purge import run_purge
from fallowkeep.plans.queue import rebuild_queue
from fallowkeep.sources.schemas import ARCHIVE, LEGAL_HOLDS, QUEUE, SCHEMAS
from fallowkeep.sources.store import WriteValidationError, Store
from tests.support import LONG_AGO, NOW, to_multiset, table, values

TOMORROW = NOW + timedelta(days=1)


@pytest.fixture
def store(spark, new_store):
    """Accounts 1 and 8 are on legal hold until tomorrow, 2 has paid, 8 and 9 were purged long ago."""
    archived = [("accounts", id_, id_, LONG_AGO) for id_ in (8, 9)]
    seed_data = {
        "accounts": ("id level name", *((id_, 0, "somebody") for id_ in (1, 2, 3, 4))),
        "logons": (
            "account_id seen_at",
            *((id_, LONG_AGO) for id_ in (1, 2, 3, 4, None)),
        ),
        "payments": ("account_id", 2),
        ARCHIVE: ("collection doc_id account_id archived_at", *archived),
        LEGAL_HOLDS: (
            "account_id placed_at released_at",
            (1, NOW, TOMORROW),
            (8, None, TOMORROW),
        ),
        QUEUE: ("account_id", 1, 2, 3, 3, 9),
    }
    return new_store(
        **{name: table(spark, name, *seed_data.get(name, ())) for name in SCHEMAS}
    )


def test_legal_hold_protects_account_until_released(store):
    for now, queued_ids, archived_ids in [
        (NOW, [3, 4], [8]),
        (TOMORROW, [1, 3, 4], []),
    ]:
        rebuild_queue(store, now)
        expire_archive(store, now)
        assert values(store[QUEUE], "account_id") == queued_ids
        assert values(store[ARCHIVE], "account_id") == archived_ids


def test_legal_hold_placed_after_backup_blocks_purge(spark, store):
    run_backup(store, NOW)
    store.table(LEGAL_HOLDS).append_rows(table(spark, LEGAL_HOLDS, "account_id", 3))
    run_purge(store, NOW)
    assert values(store["accounts"], "id") == [1, 2, 3]


def test_erasure_removes_data_from_all_files(store):
    for name in ("accounts", "logons"):
        store.table(name).ensure_stored()
    store.quarantine("logons").replace_rows(store["logons"])

    outcomes = erase_accounts(store, store[QUEUE], NOW)

    assert set(to_multiset(outcomes)) == {
        (1, "held"),
        (2, "blanked"),
        (3, "erased"),
        (9, "erased"),
    }
    accounts = to_multiset(
        store.table("accounts").read_every_file(), "id", "name", "level"
    )
    assert accounts == {
        (1, "somebody", 0): 1,
        (2, None, None): 1,
        (4, "somebody", 0): 1,
    }
    remaining = {
        "logons": [1, 4, None],
        "logons_quarantine": [1, 4, None],
        ARCHIVE: [8],
    }
    for name, account_ids in remaining.items():
        assert values(store.table(name).read_every_file(), "account_id") == account_ids
    assert values(store["payments"], "account_id") == [2]


def test_erasure_fails_if_data_remains_in_external_files(spark, store, tmp_path):
    store.table("logons").ensure_stored()
    copied_store = Store(
        spark, str(copytree(store.location.path, tmp_path / "copy")), store.initial
    )
    with pytest.raises(WriteValidationError, match="erased data is left"):
        erase_accounts(copied_store, store[QUEUE], NOW)
    assert values(copied_store["logons"], "account_id") == [1, 4, None]
    assert values(copied_store["accounts"], "id") == [1, 2, 4]
