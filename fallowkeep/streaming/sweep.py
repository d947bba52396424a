"""Streaming jobs that clean up logs on ingestion, instead of in a daily batch."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.times import moment
from fallowkeep.operators.filters import drop_expired
from fallowkeep.operators.keys import flag_has_owner, filter_new_keys
from fallowkeep.plans.logs import DailyLog
from fallowkeep.sources.schemas import SCHEMAS
from fallowkeep.sources.store import CommitMarker, Store, StoredTable
from fallowkeep.sources.tables import Tables
from fallowkeep.streaming.inbox import AVAILABLE_NOW_TRIGGER, Trigger, follow


def get_gateway_output_tables(store: Store) -> tuple[StoredTable, StoredTable]:
    """Return the clean ``gateway_log`` table and its quarantine, which adds a ``route`` column."""
    schema = SCHEMAS["gateway_log"]
    quarantine_table = store.quarantine("gateway_log", empty=f"{schema}, route string")
    return store.table("gateway_log", empty=schema), quarantine_table


def sweep_gateway_calls(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append calls from existing accounts to ``gateway_log`` and quarantine the rest."""
    job_name = "gateway_sweep"
    clean_table, quarantine_table = get_gateway_output_tables(store)
    quarantine_rules = {
        "no_owner": F.col("account_id").isNull(),
        "orphan": ~F.col("has_owner"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_has_owner(batch_df, store["accounts"], "account_id", "id")
        routed_df = flagged_df.withColumn("route", first_match(quarantine_rules)).drop(
            "has_owner"
        )
        clean_table.append_rows(
            routed_df.filter("route IS NULL").drop("route"),
            CommitMarker(job_name, batch_id),
        )
        quarantine_table.append_rows(
            routed_df.filter("route IS NOT NULL"), CommitMarker(job_name, batch_id)
        )

    return follow(streams["gateway_log"], store, job_name, process_batch, trigger)


def keep_recent_visits(
    streams: Tables,
    store: Store,
    keep_for: timedelta = timedelta(days=2),
    now: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Deduplicate ``ip_log`` by id and expire rows older than ``keep_for`` in event time.

    Age is measured from a high-water mark, the latest ``added_at`` seen so far. Timestamps after
    ``now`` (by default each micro-batch's processing time) do not advance it, because a single
    bad future timestamp could otherwise expire every row.
    """
    job_name = "ip_log_expiry"
    log = DailyLog(store, "ip_log")
    journal = store.journal(job_name)

    def advance_high_water_mark(batch_df: DataFrame) -> datetime | None:
        valid_df = batch_df.filter(F.col("added_at") <= moment(now or datetime.now()))
        (max_event_time,) = valid_df.agg(F.max("added_at")).first()
        saved_timestamp = journal.latest().get("clock")
        high_water_mark = saved_timestamp and datetime.fromisoformat(saved_timestamp)
        if max_event_time is None or (
            high_water_mark is not None and max_event_time <= high_water_mark
        ):
            return high_water_mark
        journal.add({"clock": max_event_time})
        return max_event_time

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if high_water_mark := advance_high_water_mark(batch_df):
            log.expire(high_water_mark - keep_for)
            batch_df = drop_expired(batch_df, "added_at", high_water_mark - keep_for)
        log.append(filter_new_keys(batch_df.distinct(), log.table.read(), "id"))

    return follow(streams["ip_log"], store, job_name, process_batch, trigger)
