"""Queries for legal holds and erasure requests, which override the retention policy."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from fallowkeep.operators.grouping import count_by_key, union_all, union_labelled
from fallowkeep.operators.holds import held_accounts
from fallowkeep.operators.keys import flag_key_matches
from fallowkeep.plans.archive import find_expired_owners, expire_archive
from fallowkeep.plans.erasure import PERSONAL_DATA_TABLES, erase_accounts
from fallowkeep.plans.queue import find_accounts_to_purge, rebuild_queue
from fallowkeep.plans.runs import JobStopped, stop_after
from fallowkeep.queries.candidates import PURGE_CANDIDATES_SQL
from fallowkeep.queries.common import (
    EXPORTED_AT,
    GUARD_REFERENCES_SQL,
    GUARD_TABLES,
    NOW_SQL,
    POLICY_TABLES,
    reopen_store,
    create_store_from_export,
)
from fallowkeep.session import run_concurrently
from fallowkeep.sources.schemas import ARCHIVE, LEGAL_HOLDS, QUEUE, owner_column

ERASED_TABLES = ("accounts", *PERSONAL_DATA_TABLES)

HELD_ACCOUNTS_SQL = f"""
    SELECT account_id FROM legal_holds
    WHERE account_id IS NOT NULL
      AND (placed_at > {NOW_SQL}) IS NOT TRUE AND (released_at <= {NOW_SQL}) IS NOT TRUE"""


def legal_hold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the queue, expire the archive and flag due accounts exempted by a legal hold."""
    store = create_store_from_export(
        spark, data_dir, *POLICY_TABLES, ARCHIVE, LEGAL_HOLDS
    )
    rebuild_queue(store, EXPORTED_AT)
    due_by_action = {
        "purge": find_accounts_to_purge(store, EXPORTED_AT).select("account_id"),
        "expiry": find_expired_owners(store, EXPORTED_AT),
    }
    expire_archive(store, EXPORTED_AT)

    held_df = held_accounts(store[LEGAL_HOLDS], EXPORTED_AT)
    flagged_df = flag_key_matches(
        union_labelled(due_by_action, "due_for"), held_df, "held"
    )
    return (
        flag_key_matches(flagged_df, store[QUEUE].select("account_id"), "queued")
        .join(
            count_by_key(["account_id"], archive_rows=store[ARCHIVE]),
            "account_id",
            "left",
        )
        .fillna(0, ["archive_rows"])
    )


LEGAL_HOLD_CANDIDATES_SQL = f"""
    SELECT account_id, due_for, held_id IS NOT NULL AS held,
           due_for = 'purge' AND NOT held AS queued,
           CASE WHEN due_for = 'purge' OR held THEN coalesce(owned, 0) ELSE 0 END AS archive_rows
    FROM (SELECT account_id, 'purge' AS due_for FROM ({PURGE_CANDIDATES_SQL})
          UNION ALL
          SELECT account_id, 'expiry' FROM archive_docs
          WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts)
          GROUP BY account_id
          HAVING bool_and((archived_at < {NOW_SQL} - INTERVAL 1 YEAR) IS TRUE))
    LEFT JOIN (SELECT account_id, count(*) AS owned FROM archive_docs GROUP BY 1)
         USING (account_id)
    LEFT JOIN (SELECT DISTINCT account_id AS held_id FROM ({HELD_ACCOUNTS_SQL}))
           ON held_id = account_id"""


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the queued accounts, resuming after a simulated interruption.

    Report each account's outcome and its row counts before and after. Remaining rows are counted
    across every data file of the erased tables.
    """
    store = create_store_from_export(
        spark, data_dir, *ERASED_TABLES, *GUARD_TABLES, QUEUE, LEGAL_HOLDS
    )
    run_concurrently(
        spark, lambda name: store.table(name).ensure_stored(), ERASED_TABLES
    )
    with suppress(JobStopped):
        erase_accounts(store, store[QUEUE], EXPORTED_AT, on_step=stop_after("wallets"))
    outcomes_df = erase_accounts(reopen_store(store), store[QUEUE], EXPORTED_AT)

    def union_owner_ids(tables: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            tables[name].select(owner_column(name)).toDF("account_id")
            for name in tables
        )

    counts_df = count_by_key(
        ["account_id"],
        rows_before=union_owner_ids(
            {name: store.initial[name] for name in ERASED_TABLES}
        ),
        rows_after=union_owner_ids(
            {name: store.table(name).read_every_file() for name in ERASED_TABLES}
        ),
    )
    return outcomes_df.join(counts_df, "account_id", "left").fillna(
        0, ["rows_before", "rows_after"]
    )


_OWNERS_SQL = " UNION ALL ".join(
    f"SELECT {owner_column(name)} AS account_id FROM {name}" for name in ERASED_TABLES
)

ACCOUNT_ERASURE_SQL = f"""
    SELECT account_id, outcome, coalesce(owned, 0) AS rows_before,
           CASE outcome WHEN 'held' THEN rows_before WHEN 'blanked' THEN 1 ELSE 0 END AS rows_after
    FROM (SELECT DISTINCT account_id,
                 CASE WHEN account_id IN ({HELD_ACCOUNTS_SQL}) THEN 'held'
                      WHEN account_id IN (SELECT id FROM accounts
                                          INTERSECT SELECT account_id FROM ({GUARD_REFERENCES_SQL}))
                      THEN 'blanked' ELSE 'erased' END AS outcome
          FROM purge_queue)
    LEFT JOIN (SELECT account_id, count(*) AS owned FROM ({_OWNERS_SQL}) GROUP BY 1)
         USING (account_id)"""
