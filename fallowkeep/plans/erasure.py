"""Erasure request processing. Unlike a purge, an erasure leaves no copy to restore from."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match, named
from fallowkeep.operators.candidates import guard_mentions
from fallowkeep.operators.grouping import count_by_key
from fallowkeep.operators.holds import held_accounts
from fallowkeep.operators.keys import account_ids, delete_by_keys, select_by_keys
from fallowkeep.plans.runs import StepCallback, mark_backup, reported
from fallowkeep.policy import DEFAULT_GUARDS, Guard
from fallowkeep.session import run_concurrently
from fallowkeep.sources.schemas import ARCHIVE, DEPENDENT_TABLES, LEGAL_HOLDS
from fallowkeep.sources.store import WriteValidationError, Store, StoredTable, Transform

ERASURES = "erasures"
PERSONAL_DATA_TABLES = (*DEPENDENT_TABLES, ARCHIVE)


class _ErasureSpec(NamedTuple):
    """Transforms that select the rows to erase (``traces``) and to retain (``survivors``)."""

    traces: Transform
    survivors: Transform


def erase_accounts(
    store: Store,
    requests: DataFrame,
    as_of: datetime,
    guards: Sequence[Guard] = DEFAULT_GUARDS,
    on_step: StepCallback | None = None,
) -> DataFrame:
    """Physically delete the data of each ``account_id`` in ``requests`` from the store.

    Writes each id's ``outcome`` to the ``erasures`` table and returns that table:

    * ``held``: a legal hold is active, so nothing is deleted.
    * ``blanked``: financial records reference the account, so its row is kept with every column
      except the id set to null.
    * ``erased``: no account row remains.

    Unless an account is held, its rows are deleted from ``PERSONAL_DATA_TABLES`` and from their
    recycle bins and quarantines. Financial records are never modified. If the job is interrupted,
    rerun it.

    Raises:
        WriteValidationError: Erased data remains in files written by another application, which
            this library never deletes. Delete the store's ``retired_files`` and rerun the job.
    """
    with reported(store, "erasure", as_of, on_step) as report:
        store.table(ERASURES).replace_rows(
            _classify_requests(store, requests, as_of, guards)
        )
        approved_df = store[ERASURES].filter("outcome != 'held'")
        ids = approved_df.select("account_id")
        mark_backup(store, complete=False)

        dependent_spec = _ErasureSpec(
            lambda df: select_by_keys(df, "account_id", ids),
            lambda df: delete_by_keys(df, "account_id", ids),
        )
        dependent_tables = [*PERSONAL_DATA_TABLES, *_list_copy_tables(store)]
        specs = dict.fromkeys(dependent_tables, dependent_spec)
        specs["accounts"] = _account_erasure_spec(
            store["accounts"].columns, approved_df
        )

        def erase_table(name: str) -> None:
            table = store.table(name)
            removed_count = table.delete(*specs[name])
            table.remove_retired()
            report(name, removed=removed_count)

        def verify_table(name: str) -> None:
            _verify_erased(store.table(name), specs[name].traces)

        run_concurrently(store.spark, erase_table, dependent_tables)
        erase_table("accounts")
        run_concurrently(store.spark, verify_table, specs)
    return store[ERASURES]


def _classify_requests(
    store: Store, requests: DataFrame, as_of: datetime, guards: Sequence[Guard]
) -> DataFrame:
    counts = count_by_key(
        ["account_id"],
        requests=requests,
        holds=held_accounts(store[LEGAL_HOLDS], as_of),
        live=account_ids(store["accounts"]),
        money=guard_mentions(store, guards),
    )
    exemptions = {
        "held": F.expr("holds > 0"),
        "blanked": F.expr("live > 0 AND money > 0"),
    }
    outcome = first_match(exemptions, "erased").alias("outcome")
    return counts.filter("requests > 0").select("account_id", outcome)


def _list_copy_tables(store: Store) -> list[str]:
    """List the recycle bins and quarantines that hold rows or documents from the erased tables."""
    prefixes = tuple(f"{name}_" for name in ("accounts", *PERSONAL_DATA_TABLES))
    return [
        n for n in store if n.startswith(prefixes) and "account_id" in store[n].columns
    ]


def _account_erasure_spec(
    columns: Sequence[str], approved_df: DataFrame
) -> _ErasureSpec:
    pii_columns = {name: named(name) for name in columns if name != "id"}
    has_pii = reduce(
        or_, (col.isNotNull() for col in pii_columns.values()), F.lit(False)
    )
    outcomes_df = approved_df.toDF("id", "_outcome")
    outcome = F.col("_outcome")

    def select_rows_to_erase(df: DataFrame) -> DataFrame:
        return df.join(outcomes_df, "id").filter((outcome == "erased") | has_pii)

    def apply_erasure(df: DataFrame) -> DataFrame:
        retained_df = df.join(outcomes_df, "id", "left").filter(
            ~outcome.eqNullSafe("erased")
        )
        redacted_columns = {
            name: F.when(outcome.isNull(), col) for name, col in pii_columns.items()
        }
        return retained_df.withColumns(redacted_columns).select(*map(named, columns))

    return _ErasureSpec(select_rows_to_erase, apply_erasure)


def _verify_erased(table: StoredTable, select_rows_to_erase: Transform) -> None:
    """Verify against storage that no file of the table, current or retired, has erased data."""
    if files := table.files_holding(select_rows_to_erase, among=[table.location.path]):
        raise WriteValidationError(
            f"erased data is left in {len(files)} files, such as {files[0]}"
        )
    if table.location.count("*/_temporary"):
        raise WriteValidationError(
            f"erased data may be left in {table.location.path}/*/_temporary"
        )
