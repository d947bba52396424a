import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from fallowkeep.operators.candidates import select_candidates
from fallowkeep.plans.queue import (
    extend_queue,
    merge_into_queue,
    rebuild_queue,
    revalidate_queue,
)
from fallowkeep.plans.runs import backup_is_complete, mark_backup
from fallowkeep.policy import DEFAULT_POLICY, DEFAULT_TIERS, EVENT_LOG_POLICY, Age, Tier
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.tables import Export
from tests.support import LONG_AGO, NOW, to_multiset, get_physical_plan, table, values

ONE_MICROSECOND = timedelta(microseconds=1)

# account ID: (level, clan ID, logon timestamps)
ACCOUNTS = {
    1: (0, None, [datetime(2025, 8, 24, 18) - ONE_MICROSECOND]),
    2: (0, None, [datetime(2025, 8, 24, 18)]),
    3: (1, None, [datetime(2025, 7, 31, 18) - ONE_MICROSECOND]),
    4: (3, None, [datetime(2025, 7, 31, 18)]),
    5: (7, None, [datetime(2025, 2, 28, 18) - ONE_MICROSECOND] * 2),
    6: (4, None, [datetime(2025, 2, 28, 18)]),
    7: (8, None, [LONG_AGO]),
    8: (None, None, [LONG_AGO]),
    9: (-1, None, [LONG_AGO]),
    10: (0, 5, [LONG_AGO]),
    11: (0, None, [None]),
    12: (0, None, [LONG_AGO, NOW]),
    **dict.fromkeys(range(13, 18), (0, None, [LONG_AGO])),
}


@pytest.fixture
def tables(spark):
    accounts = ((id_, level, clan_id) for id_, (level, clan_id, _) in ACCOUNTS.items())
    logons = (
        (id_, seen_at)
        for id_, (*_, timestamps) in ACCOUNTS.items()
        for seen_at in timestamps
    )
    return {
        "accounts": table(spark, "accounts", "id level clan_id", *accounts),
        "logons": table(
            spark, "logons", "account_id seen_at", *logons, (None, LONG_AGO)
        ),
        "transfers": table(spark, "transfers", "from_id to_id", (13, 14)),
        "cash_log": table(spark, "cash_log", "account_id", 15),
        "payments": table(spark, "payments", "account_id", 16),
        "gateway_log": table(spark, "gateway_log", "account_id", 17),
        QUEUE: table(spark, QUEUE, "account_id", 1, 1, 12, 13, 99),
    }


def test_default_policy_boundary_conditions(tables):
    actual = to_multiset(
        select_candidates(tables, DEFAULT_POLICY, NOW), "account_id", "tier"
    )
    assert sorted(actual.elements()) == [
        (1, "new"),
        (3, "low"),
        (5, "mid"),
        (12, "new"),
    ]


def test_event_log_policy_excludes_accounts_with_recent_logon(tables):
    assert values(select_candidates(tables, EVENT_LOG_POLICY, NOW), "account_id") == [
        1,
        3,
        5,
    ]


def test_first_matching_tier_takes_precedence(tables):
    tiers = (
        Tier("kept", "level = 0", Age(months=120)),
        Tier("rest", "level < 2", Age(days=1)),
    )
    candidates_df = select_candidates(tables, replace(DEFAULT_POLICY, tiers=tiers), NOW)
    assert values(candidates_df, "account_id") == [3, 9]


@pytest.mark.parametrize(
    ("name", "columns", "row", "queued"),
    [
        ("payments", "channel", "kiosk", 5),
        ("gateway_log", "id", 1, 5),
        ("payments", "channel", "Kiosk", 0),
        ("transfers", "from_id", 13, 0),
        ("cash_log", "id", 1, 0),
    ],
)
def test_null_guard_keys_block_queue_unless_exempt(
    spark, new_store, tables, name, columns, row, queued
):
    store = new_store(**tables | {name: table(spark, name, columns, row)})
    assert rebuild_queue(store, NOW) == store[QUEUE].count() == queued


def test_adding_to_queue_clears_backup_complete_marker(spark, new_store, tables):
    store = new_store(**tables)
    mark_backup(store, complete=True)
    rebuild_queue(store, NOW)
    assert not backup_is_complete(store)

    mark_backup(store, complete=True)
    extend_queue(store, table(spark, QUEUE, "account_id", 1, 7))
    assert not backup_is_complete(store)
    assert values(store[QUEUE], "account_id") == [1, 1, 3, 5, 7, 12]


def test_merge_into_queue_is_idempotent(new_store, tables):
    store = new_store(**tables)
    merge_into_queue(store, NOW, DEFAULT_POLICY)
    assert to_multiset(merge_into_queue(store, NOW, DEFAULT_POLICY), "action") == {
        "keep": 4
    }


def test_revalidate_queue_deduplicates_eligible_ids_and_adds_none(new_store, tables):
    store = new_store(**tables)
    revalidate_queue(store, NOW)
    assert values(store[QUEUE], "account_id") == [1]


@pytest.mark.parametrize(
    "change",
    [
        {"activity": "last"},
        {"nulls": "drop"},
        {"guards": ()},
        {"tiers": DEFAULT_TIERS * 2},
    ],
)
def test_rejects_invalid_policies(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_POLICY, **change)


def test_large_table_plan_has_three_shuffles_and_prunes_columns(shuffling, data_root):
    export = Export(shuffling, str(data_root / "sf0.001"))
    plan = get_physical_plan(select_candidates(export, DEFAULT_POLICY, NOW))
    assert plan.count("Exchange hashpartitioning") == 3
    assert not re.search("Broadcast|Cartesian|Python", plan)
    scanned_columns = set(
        re.findall(r"[<,](\w+):(?:bigint|int|string|timestamp_ntz|decimal)", plan)
    )
    assert scanned_columns == {
        "id",
        "level",
        "clan_id",
        "account_id",
        "seen_at",
        "from_id",
        "to_id",
    }
