from datetime import timedelta

import pytest

from fallowkeep.operators.sweep import DAILY_RULES, sweep_tables
from fallowkeep.plans.orphans import archive_and_sweep_orphans, sweep_orphan_chains
from fallowkeep.queries.common import SWEPT_TABLES
from fallowkeep.sources.schemas import ARCHIVE
from tests.support import LONG_AGO, NOW, to_multiset, table, values

TOMORROW = NOW + timedelta(days=1)
EXPECTED_REMAINING_IDS = {
    "payments": [2, 3],
    "gateway_log": [3],
    "auth_keys": [2, 3],
    "ip_log": [2, 2, 3],
}


@pytest.fixture
def tables(spark):
    row_at_cutoff = (2, NOW - timedelta(days=2))
    payments = [(1, "kiosk", None), (2, "Kiosk", None), (3, "kiosk", 99)]
    return {
        "accounts": table(spark, "accounts", "id registered_at", (1, LONG_AGO)),
        "payments": table(spark, "payments", "id channel account_id", *payments),
        "gateway_log": table(
            spark, "gateway_log", "id account_id", (1, None), (2, 99), (3, 1)
        ),
        "auth_keys": table(
            spark, "auth_keys", "id expires_at", (1, LONG_AGO), (2, NOW), (3, None)
        ),
        "ip_log": table(
            spark,
            "ip_log",
            "id added_at",
            *[(1, LONG_AGO), row_at_cutoff] * 2,
            (3, None)
        ),
    }


def ids(tables):
    return {name: values(tables[name], "id") for name in SWEPT_TABLES}


def test_orphan_rows_are_archived_once_and_then_deleted(spark, new_store):
    store = new_store(
        accounts=table(spark, "accounts", "id", 1),
        wallets=table(spark, "wallets", "account_id", 1, 2, 2, None),
        inventory=table(
            spark, "inventory", "id account_id", (1, 1), (2, 2), (3, 3), (4, None)
        ),
        archive_docs=table(spark, ARCHIVE, "collection doc_id", ("inventory", 3)),
    )
    assert archive_and_sweep_orphans(store, NOW).count() == 3
    assert archive_and_sweep_orphans(store, NOW).count() == 0

    documents = sorted(to_multiset(store[ARCHIVE], "collection", "doc_id").elements())
    assert documents == [("inventory", 2), ("inventory", 3), ("wallets", 2)]
    assert values(store["wallets"], "account_id") == [1, None]
    assert values(store["inventory"], "id") == [1, 4]


def test_container_cycles_are_retained_unless_they_include_an_orphan(spark, new_store):
    valid_rows = [(1, 1, None), (2, 1, 1), (3, 1, 3), (4, 1, 5), (5, 1, 4)]
    orphan_rows = [(6, None, 7), (7, 1, 6), (8, 1, 99), (9, 1, 8), (10, 2, 99)]
    inventory_df = table(
        spark, "inventory", "id account_id container_id", *valid_rows, *orphan_rows
    )
    store = new_store(
        accounts=table(spark, "accounts", "id", 1), inventory=inventory_df
    )

    assert sorted(to_multiset(sweep_orphan_chains(store))) == [
        (6, 1, "owner"),
        (7, 2, "container"),
        (8, 1, "container"),
        (9, 2, "container"),
        (10, 1, "owner"),
    ]
    assert to_multiset(store["inventory"]) == to_multiset(
        inventory_df.filter("id <= 5")
    )
