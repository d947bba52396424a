from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from fallowkeep.operators.candidates import guard_columns
from fallowkeep.operators.keys import referenced_keys
from fallowkeep.plans import logs
from fallowkeep.sources.store import WriteValidationError, Store
from tests.support import LONG_AGO, NOW, to_multiset, table, values

DAY = timedelta(days=1)


@pytest.fixture
def log(spark, new_store):
    timestamps = [NOW - DAY, NOW - timedelta(microseconds=1), NOW, NOW + DAY, None]
    store = new_store(
        ip_log=table(spark, "ip_log", "id added_at", *enumerate(timestamps))
    )
    return logs.DailyLog(store, "ip_log")


@pytest.fixture
def ledger(spark, new_store):
    rows = [(1, "gold", 7, Decimal(5), LONG_AGO), (2, "gold", 7, Decimal(-2), NOW)] * 2
    rows += [(1, "crystal", None, None, LONG_AGO), (3, "gold", 8, Decimal(1), None)]
    columns = "id currency account_id amount logged_at"
    return new_store(cash_log=table(spark, "cash_log", columns, *rows))


def files_by_day(log):
    return {
        file.split("/")[-2].removeprefix("part="): file for file in log.table.files()
    }


def test_expire_drops_old_partitions_and_rewrites_only_cutoff_partition(log):
    log.arrange()
    before = files_by_day(log)
    log.expire(NOW)
    after = files_by_day(log)

    assert values(log.table.read(), "id") == [2, 3, 4]
    assert set(before) - set(after) == {"2025-08-30"}
    assert [day for day in after if after[day] != before[day]] == ["2025-08-31"]

    log.expire(NOW)
    log.table.remove_retired()
    assert files_by_day(log) == after
    partition_dirs = Path(log.table.location.path.removeprefix("file://")).glob(
        "*/part=*"
    )
    assert sorted(path.name.removeprefix("part=") for path in partition_dirs) == sorted(
        after
    )


def test_expire_handles_unpartitioned_log(log):
    log.expire(NOW)
    assert values(log.table.read(), "id") == [2, 3, 4]


def test_rollup_retains_and_deduplicates_recent_and_undated_entries(ledger):
    logs.roll_up_cash_log(ledger, NOW)
    assert values(ledger[logs.CASH_DETAIL], "id") == [2, 3]
    totals = to_multiset(
        ledger[logs.CASH_TOTALS], "account_id", "entries", "credit", "debit"
    )
    assert set(totals) == {(7, 1, 5, 0), (None, 1, 0, 0)}


def test_rollup_protects_same_accounts_as_ledger(ledger):
    logs.roll_up_cash_log(ledger, NOW + DAY)
    protected = referenced_keys(guard_columns(ledger, logs.ROLLUP_GUARDS))
    assert values(protected, "account_id") == [7, 8, None]


def test_incremental_rollup_matches_full_run_without_ledger(
    spark, ledger, new_store, tmp_path
):
    full_run_store = Store(spark, str(tmp_path / "at once"), ledger.initial)
    logs.roll_up_cash_log(full_run_store, NOW + DAY)
    for _ in range(2):
        logs.roll_up_cash_log(ledger, NOW)
    assert ledger[logs.CASH_TOTALS].count() == 2

    for store, cutoff in ((new_store(), NOW + DAY), (ledger, NOW + DAY), (ledger, NOW)):
        logs.roll_up_cash_log(store, cutoff)
        for name in (logs.CASH_TOTALS, logs.CASH_DETAIL):
            assert to_multiset(store[name]) == to_multiset(full_run_store[name])


def test_rollup_with_missing_account_is_not_committed(ledger, monkeypatch):
    monkeypatch.setattr(logs, "drop_expired", lambda df, *_: df.filter("id = 2"))
    with pytest.raises(WriteValidationError, match="1 balances"):
        logs.roll_up_cash_log(ledger, NOW)
    assert logs.CASH_TOTALS not in ledger


def test_upsert_replaces_last_logon_only_if_strictly_newer(spark, new_store):
    earlier = datetime(2025, 1, 1)
    loads = {
        1: [(1, NOW, "web"), (1, NOW, None), (2, LONG_AGO, "web"), (3, None, "web")],
        2: [
            (1, NOW, "phone"),
            (2, earlier, None),
            (2, LONG_AGO, "phone"),
            (3, NOW, "web"),
        ],
    }
    store = new_store()
    for load_no in (1, 2, 1, 2):
        logons = table(spark, "logons", "account_id seen_at platform", *loads[load_no])
        logs.merge_last_logons(store, logons, load_no)
    assert sorted(to_multiset(store[logs.LAST_LOGONS]).elements()) == [
        (1, NOW, "web", 1, 1),
        (2, earlier, None, 1, 2),
        (3, NOW, "web", 2, 2),
    ]
