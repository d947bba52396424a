"""Per-account state for streaming jobs.

Retention must handle arbitrarily late data, so a watermark could never evict state. State is kept
in stored tables instead, where other jobs can also read it. Its aggregates (min, max and OR) are
unaffected by ordering and duplicates, and each micro-batch writes only its own accounts' rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame

from fallowkeep.sources.store import Store, StoredTable

Aggregations = Mapping[str, Callable[[str], Column]]


def aggregate_by_key(df: DataFrame, aggregations: Aggregations) -> DataFrame:
    """Aggregate the columns named in ``aggregations``, grouping by all other columns."""
    key_columns = [name for name in df.columns if name not in aggregations]
    return df.groupBy(*key_columns).agg(
        *(aggregations[name](name).alias(name) for name in aggregations)
    )


def merge_aggregates(
    table: StoredTable, updates_df: DataFrame, aggregations: Aggregations
) -> None:
    """Aggregate ``updates_df`` with its accounts' existing rows and upsert the result.

    ``table`` must have the same columns as ``updates_df``.
    """
    account_ids_df = updates_df.select("account_id").distinct()
    existing_df = table.read().join(account_ids_df, "account_id", "left_semi")
    table.amend(
        account_ids_df,
        aggregate_by_key(existing_df.unionByName(updates_df), aggregations),
    )


def refresh_on_clock_change(
    store: Store, job_name: str, as_of: datetime, refresh: Callable[[], object]
) -> None:
    """Call ``refresh`` unless the job last ran with the same ``as_of`` time."""
    journal = store.journal(job_name)
    if journal.latest().get("clock") != as_of.isoformat():
        refresh()
        journal.add({"clock": as_of.isoformat()})
