"""The purge queue: a table of account ids, duplicates allowed, processed in ascending order."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import moment, seconds_to_midnight
from fallowkeep.operators.grouping import union_all
from fallowkeep.operators.keys import delete_by_keys
from fallowkeep.operators.ranking import with_running_total, with_rank
from fallowkeep.policy import DEFAULT_PACING, Pacing
from fallowkeep.sources.tables import create_small_df

# A sort with a limit ends in a single task, so it is only used for batches up to this size.
SMALL_BATCH_ROWS = 10_000


class PurgeResult(NamedTuple):
    """A purged batch, with the remaining accounts and queue."""

    batch: DataFrame
    accounts: DataFrame
    queue: DataFrame


def merge_queues(*queues: DataFrame) -> DataFrame:
    """Union several queues without deduplicating ids."""
    return union_all(queues)


def queue_backlog(queue: DataFrame) -> DataFrame:
    """Return one row with the ``backlog`` row count, ``distinct_ids`` and a ``drained`` flag."""
    return queue.agg(
        F.count("*").alias("backlog"),
        F.count_distinct("account_id").alias("distinct_ids"),
    ).withColumn("drained", F.col("backlog") == 0)


def batch_quota(
    queue: DataFrame, run_times: Sequence[datetime], pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Return the ``queue_backlog``, ``seconds_left`` in the day and ``quota`` per ``clock``."""
    periods_left = F.col("seconds_left") / pacing.period_seconds
    return (
        queue_backlog(queue)
        .select(F.explode(F.array(*map(moment, run_times))).alias("clock"), "*")
        .withColumn("seconds_left", seconds_to_midnight(F.col("clock")))
        .withColumn("quota", F.ceil(F.col("backlog") / periods_left) + pacing.slack)
    )


def next_batch(queue: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` lowest values of ``key``, counting duplicates and sorting nulls last.

    A large batch is selected by finding its boundary value and filtering the queue on it, so the
    data never passes through a single task.
    """
    values = queue.select(key)
    if size <= SMALL_BATCH_ROWS:
        return values.orderBy(F.col(key).asc_nulls_last()).limit(size)

    key_counts = values.groupBy(key).agg(F.count("*").alias("copies"))
    running_totals, backlog = with_running_total(key_counts, key, "copies")
    if backlog <= size:
        return values
    slots_left = size - F.col("weight_before")
    ((boundary, boundary_count),) = (
        running_totals.filter(slots_left.between(1, F.col("copies")))
        .select(key, slots_left)
        .collect()
    )
    below_boundary = (
        F.col(key).isNotNull() if boundary is None else F.col(key) < F.lit(boundary)
    )
    boundary_literal = F.lit(boundary).cast(values.schema[key].dataType).alias(key)
    return values.filter(below_boundary).unionByName(
        queue.sparkSession.range(boundary_count).select(boundary_literal)
    )


def due_batch(
    queue: DataFrame, backlog: int, clock: datetime, pacing: Pacing
) -> DataFrame:
    """Return the ``account_id`` values due at ``clock`` from a queue of ``backlog`` rows."""
    quota = pacing.quota(backlog, clock)
    if quota >= backlog:
        return queue.select("account_id")
    return next_batch(queue, "account_id", quota)


def purge_batch(
    accounts: DataFrame,
    key: str,
    queue: DataFrame,
    coverage: DataFrame,
    as_of: datetime,
    pacing: Pacing = DEFAULT_PACING,
) -> PurgeResult:
    """Compute one purge round. The caller is responsible for persisting the result.

    The batch is empty unless ``coverage``, from ``archive_coverage``, shows no missing documents.
    """
    if coverage.agg(F.max("missing")).first()[0] != 0:
        return PurgeResult(queue.select("account_id").limit(0), accounts, queue)
    batch = due_batch(queue, queue.count(), as_of, pacing)
    remaining_accounts = delete_by_keys(accounts, key, batch, unique=True)
    return PurgeResult(
        batch, remaining_accounts, delete_by_keys(queue, "account_id", batch)
    )


def purge_schedule(
    queue: DataFrame, start: datetime, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Assign each distinct queued id a ``round_no``, with that round's ``due_at`` and ``quota``."""
    ranked, total = with_rank(queue.select("account_id").distinct(), "account_id")
    rounds, num_scheduled = [], 0
    while num_scheduled < total:
        due_at = start + len(rounds) * pacing.period
        quota = pacing.quota(total - num_scheduled, due_at)
        rounds.append(
            (
                len(rounds) + 1,
                due_at,
                quota,
                num_scheduled,
                min(num_scheduled + quota, total) - 1,
            )
        )
        num_scheduled += quota

    # A day has few enough rounds to broadcast. Exploding each round into the rank buckets it
    # overlaps turns the range join between ids and rounds into an equi-join.
    bucket_size = total // max(len(rounds), 1) + 1
    schema = "round_no int, due_at timestamp_ntz, quota bigint, first_rank bigint, last_rank bigint"
    bucketed_rounds = create_small_df(queue.sparkSession, rounds, schema).withColumn(
        "block",
        F.explode(
            F.expr(
                f"sequence(first_rank div {bucket_size}, last_rank div {bucket_size})"
            )
        ),
    )
    return (
        ranked.withColumn("block", F.expr(f"rank div {bucket_size}"))
        .join(F.broadcast(bucketed_rounds), "block")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("account_id", "round_no", "due_at", "quota")
    )
