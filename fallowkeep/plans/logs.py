"""Log table maintenance: daily partition expiry, monthly rollups and a last-logon table."""

import re
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import Time, moment
from fallowkeep.operators.filters import drop_expired
from fallowkeep.operators.grouping import first_row_per_group, sum_by_key, union_all
from fallowkeep.policy import Guard
from fallowkeep.sources.schemas import SCHEMAS, TIME_COLUMNS
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import (
    PARTITION_COLUMN,
    WriteValidationError,
    CommitMarker,
    Store,
)

CASH_TOTALS = "cash_log_monthly"
CASH_TOTALS_SCHEMA = """
    account_id bigint, currency string, month_start date, entries bigint, credit decimal(38,2),
    debit decimal(38,2), last_at timestamp_ntz"""
CASH_DETAIL = "cash_log_detail"
ROLLUP_GUARDS = (
    Guard(CASH_TOTALS, CASH_TOTALS, "account_id", "last_at", split_by="currency"),
    Guard(CASH_DETAIL, CASH_DETAIL, "account_id", "logged_at", split_by="currency"),
)
_ROLLUP = "rollup"
_TICK = timedelta(microseconds=1)
_TOTAL_COLUMNS = ("entries", "credit", "debit")

LAST_LOGONS = "last_logons"
LAST_LOGONS_SCHEMA = """
    account_id bigint, last_seen_at timestamp_ntz, platform string, inserted_in int,
    updated_in int"""

UNKNOWN_DAY = "unknown"
_DAY_PARTITION_PATTERN = re.compile(
    rf"/{PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d|{UNKNOWN_DAY})/[^/]+$"
)


class DailyLog:
    """A log table partitioned by day, so that expiry rewrites at most one partition."""

    def __init__(self, store: Store, name: str) -> None:
        self.time_column = TIME_COLUMNS[name]
        self._day = f"coalesce(string(date({self.time_column})), '{UNKNOWN_DAY}')"
        self.table = store.table(name, empty=SCHEMAS[name], layout=self._day)

    @property
    def day(self) -> Column:
        """The partition value of each row."""
        return F.expr(self._day)

    def arrange(self) -> None:
        """Rewrite the whole log, partitioned by day."""
        self.table.replace_rows(self._by_day(self.table.read()))

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` to their daily partitions and return the row count."""
        return self.table.append_rows(self._by_day(rows))

    def expire(self, before: datetime) -> None:
        """Delete the rows with a timestamp strictly earlier than ``before``.

        Earlier partitions are dropped without being read, and later ones are left unchanged. In
        the cutoff day's partition, only files that contain an expired row are rewritten.
        """
        if not self.table.version:
            recent_df = drop_expired(self.table.read(), self.time_column, before)
            self.table.replace_rows(self._by_day(recent_df))
            return
        cutoff_day = before.date().isoformat()
        files_to_drop = []
        files_to_scan = []
        for file in self.table.files():
            partition_match = _DAY_PARTITION_PATTERN.search(file)
            if partition_match is None or partition_match[1] == cutoff_day:
                files_to_scan.append(file)
            elif partition_match[1] != UNKNOWN_DAY and partition_match[1] < cutoff_day:
                files_to_drop.append(file)
        is_expired = F.col(self.time_column) < moment(before)
        files_to_rewrite = self.table.files_holding(
            lambda df: df.filter(is_expired), among=files_to_scan
        )
        if files_to_drop or files_to_rewrite:
            retained_df = drop_expired(
                self.table.read_files(files_to_rewrite), self.time_column, before
            )
            self.table.replace_files([*files_to_drop, *files_to_rewrite], retained_df)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, so small partitions get one file and large ones span many tasks."""
        return rows.withColumn("_day", self.day).hint("rebalance", "_day").drop("_day")


def roll_up_cash_log(store: Store, before: Time) -> None:
    """Aggregate entries logged earlier than ``before`` by account, currency and month.

    Writes ``cash_log_monthly`` and ``cash_log_detail``, which together cover each entry exactly
    once. Neither is committed unless their combined counts and sums reconcile with the input for
    every account. ``cash_log`` itself is unchanged: before retiring it, add ``ROLLUP_GUARDS`` to
    the policy.

    Later runs are incremental and add detail rows that have since passed the cutoff to the stored
    totals. If ``cash_log`` still exists, only its rows not older than the previous cutoff are
    read, so the cutoff must be far enough in the past to allow for late-arriving data.
    """
    totals_table = store.table(CASH_TOTALS, empty=CASH_TOTALS_SCHEMA)
    existing_totals = totals_table.read()
    keys = ["account_id", "currency"]
    (cutoff_time,) = (
        store.spark.range(1, numPartitions=1).select(moment(before)).first()
    )
    pending_df = union_all(
        store[name] for name in ("cash_log", CASH_DETAIL) if name in store
    )
    if (watermark := totals_table.last_step(_ROLLUP)) >= 0:
        pending_df = drop_expired(
            pending_df, "logged_at", datetime.min + watermark * _TICK
        )
    elif totals_table.version:
        raise WriteValidationError(
            "the stored totals do not say which entries they stand for"
        )
    # Commit the watermark with the totals, so that a restart never counts an entry twice.
    commit_marker = CommitMarker(
        _ROLLUP, max(watermark, (cutoff_time - datetime.min) // _TICK)
    )

    with Materialized(pending_df.distinct()) as entries:
        increments = _entries_to_totals(
            entries.filter(F.col("logged_at") < moment(cutoff_time))
        )
        totals = (
            existing_totals.unionByName(increments)
            .groupBy(*keys, "month_start")
            .agg(
                F.sum("entries").alias("entries"),
                *(
                    F.sum(name).cast("decimal(38,2)").alias(name)
                    for name in ("credit", "debit")
                ),
                F.max("last_at").alias("last_at"),
            )
        )

        def validate_balances(detail_df: DataFrame, written_totals: DataFrame) -> None:
            dfs_by_sign = {
                -1: (existing_totals, _entries_to_totals(entries)),
                1: (written_totals, _entries_to_totals(detail_df)),
            }
            signed_dfs = (
                union_all(dfs).select(
                    *keys, *((F.col(n) * sign).alias(n) for n in _TOTAL_COLUMNS)
                )
                for sign, dfs in dfs_by_sign.items()
            )
            mismatches = sum_by_key(keys, signed_dfs).filter(
                "entries != 0 OR credit != 0 OR debit != 0"
            )
            if mismatch_count := mismatches.count():
                raise WriteValidationError(
                    f"the rollup would change {mismatch_count} balances"
                )

        def commit_totals(detail_df: DataFrame) -> None:
            totals_table.replace_rows(
                totals, partial(validate_balances, detail_df), commit_marker
            )

        recent_df = drop_expired(entries, "logged_at", cutoff_time)
        store.table(CASH_DETAIL).replace_rows(recent_df, check=commit_totals)


def _entries_to_totals(entries: DataFrame) -> DataFrame:
    """Project each ledger entry to the monthly totals schema, without aggregating."""
    return entries.selectExpr(
        "account_id",
        "currency",
        "trunc(logged_at, 'month') AS month_start",
        "1L AS entries",
        "greatest(amount, 0) AS credit",
        "least(amount, 0) AS debit",
        "logged_at AS last_at",
    )


def merge_last_logons(store: Store, logons: DataFrame, load_no: int) -> None:
    """Upsert one load of ``logons`` into ``last_logons``, which has one row per account.

    An existing row is updated only by a strictly later logon, so the merge is idempotent and
    tolerates late-arriving rows. Within a load, ties are broken by the lowest platform value.
    """
    valid_df = logons.select("account_id", "seen_at", "platform").filter(
        "account_id IS NOT NULL AND seen_at IS NOT NULL"
    )
    with_age_df = valid_df.withColumn(
        "age", moment(datetime(1970, 1, 1)) - F.col("seen_at")
    )
    updates_df = first_row_per_group(
        with_age_df, ["account_id"], ["age", "platform", "seen_at"]
    ).select("account_id", "seen_at", F.col("platform").alias("offered_platform"))
    is_newer = F.col("last_seen_at").isNull() | (
        F.col("seen_at") > F.col("last_seen_at")
    )

    def update_if_newer(new_value: Column, column_name: str) -> Column:
        return (
            F.when(is_newer, new_value).otherwise(F.col(column_name)).alias(column_name)
        )

    table = store.table(LAST_LOGONS, empty=LAST_LOGONS_SCHEMA)
    affected_ids = valid_df.select("account_id").distinct()
    existing_df = table.read().join(affected_ids, "account_id", "left_semi")
    merged_df = updates_df.join(existing_df, "account_id", "left").select(
        "account_id",
        update_if_newer(F.col("seen_at"), "last_seen_at"),
        update_if_newer(F.col("offered_platform"), "platform"),
        F.coalesce("inserted_in", F.lit(load_no)).alias("inserted_in"),
        update_if_newer(F.lit(load_no), "updated_in"),
    )
    table.amend(affected_ids, merged_df)
