"""Tests for streaming job state across micro-batches and idempotency on batch retries."""

import os
from datetime import datetime, timedelta
from functools import partial
from time import time

import pytest
from pyspark.errors import StreamingQueryException

from fallowkeep.operators.candidates import guard_mentions
from fallowkeep.policy import INVENTORY
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SCHEMAS
from fallowkeep.streaming import accounts, purge, queue, sweep
from fallowkeep.streaming.inbox import AVAILABLE_NOW_TRIGGER, follow, read_inbox, replay
from tests.support import LONG_AGO, NOW, to_multiset, table, values

DAY = timedelta(days=1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes input rows and runs a job on all available data.

    Rows are passed as one keyword argument per table, in the format accepted by ``table``.
    """

    def run_job(job, **rows_by_table):
        streams = {}
        for name, schema in SCHEMAS.items():
            inbox = tmp_path / "inbox" / name
            inbox.mkdir(parents=True, exist_ok=True)
            if name in rows_by_table:
                table(spark, name, *rows_by_table[name]).coalesce(1).write.parquet(
                    str(inbox), "append"
                )
            streams[name] = read_inbox(spark, str(inbox), schema)
        job(streams).awaitTermination()

    return run_job


@pytest.fixture
def feed_with_crash(feed, monkeypatch):
    """Like ``feed``, but fail between applying the batch and checkpointing it, then restart."""

    def follow_with_failure(stream, store, job, apply_batch, trigger):
        def apply_batch_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return follow(stream, store, job, apply_batch_and_fail, trigger)

    def run_job_with_restart(job, **rows_by_table):
        with monkeypatch.context() as patch:
            for module in (accounts, purge, queue, sweep):
                patch.setattr(module, "follow", follow_with_failure)
            with pytest.raises(StreamingQueryException, match="power cut"):
                feed(job, **rows_by_table)
        feed(job)

    return run_job_with_restart


def test_replay_delivers_every_row_once_in_three_batches_and_two_runs(spark, new_store):
    runs = []

    def record_batch(batch_df, batch_id):
        runs[-1].append(values(batch_df, "id"))

    def start_query(streams):
        runs.append([])
        return follow(
            streams["numbers"],
            new_store(),
            "notes",
            record_batch,
            AVAILABLE_NOW_TRIGGER,
        )

    replay({"numbers": spark.range(0, 300, numPartitions=4)}, ["numbers"], start_query)

    assert [len(batches) for batches in runs] == [2, 1]
    assert sorted(
        id_ for batches in runs for batch in batches for id_ in batch
    ) == list(range(300))


@pytest.mark.parametrize("written", [time() - 30 * 86_400, 0], ids=["month", "1970"])
def test_reads_files_with_old_modification_times(
    spark, new_store, feed, tmp_path, written
):
    store = new_store()
    job = partial(accounts.track_protected_accounts, store=store)
    feed(job, payments=("account_id", 1))

    delayed_dir = tmp_path / "inbox" / "payments" / "delayed"
    table(spark, "payments", "account_id", 2).write.parquet(str(delayed_dir))
    for file in delayed_dir.iterdir():
        os.utime(file, (written, written))
    feed(job)

    assert values(
        accounts.get_protected_accounts_table(store).read(), "account_id"
    ) == [1, 2]


def test_small_batch_does_not_rewrite_state_files(spark, new_store, feed_with_crash):
    store = new_store()
    protected_table = accounts.get_protected_accounts_table(store)
    time_exprs = (
        f"timestamp_ntz '{NOW}' AS {name}" for name in ("first_at", "last_at")
    )
    initial_df = (
        spark.range(4000)
        .repartition(8)
        .selectExpr("id AS account_id", "1L AS sources", *time_exprs)
    )
    protected_table.replace_rows(initial_df)
    initial_files = set(protected_table.files())

    payer_ids = [*range(0, 3900, 100), 5000]
    feed_with_crash(
        partial(accounts.track_protected_accounts, store=store),
        payments=("account_id", *payer_ids),
    )

    assert len(initial_files) == 8 and initial_files < set(protected_table.files())
    assert values(store["protected_accounts"], "account_id") == [*range(4000), 5000]
    assert to_multiset(store["protected_accounts"], "sources") == {
        0b1: 3961,
        0b101: 39,
        0b100: 1,
    }


def test_gateway_calls_are_routed_exactly_once(spark, new_store, feed, feed_with_crash):
    store = new_store(accounts=table(spark, "accounts", "id", 1))
    job = partial(sweep.sweep_gateway_calls, store=store)
    feed_with_crash(job, gateway_log=("id account_id", (1, 1), (2, None)))
    feed(job, gateway_log=("id account_id", (3, 9), (4, 1)))

    clean_df, quarantine_df = (
        output.read() for output in sweep.get_gateway_output_tables(store)
    )
    assert values(clean_df, "id") == [1, 4]
    assert to_multiset(quarantine_df, "id", "route") == {
        (2, "no_owner"): 1,
        (3, "orphan"): 1,
    }


def test_visits_expire_as_event_time_advances(new_store, feed, feed_with_crash):
    store = new_store()
    job = partial(sweep.keep_recent_visits, store=store, now=NOW)
    initial_rows = [
        (1, NOW - 3 * DAY),
        (2, NOW - 2 * DAY),
        (2, NOW - 2 * DAY),
        (3, None),
    ]
    feed(job, ip_log=("id added_at", *initial_rows, (4, NOW + 50 * DAY)))
    assert values(store["ip_log"], "id") == [1, 2, 3, 4]

    feed_with_crash(job, ip_log=("id added_at", (5, NOW)))
    assert values(store["ip_log"], "id") == [2, 3, 4, 5]

    feed(job, ip_log=("id added_at", *initial_rows))
    assert values(store["ip_log"], "id") == [2, 3, 4, 5]


def test_late_and_null_timestamp_rows_protect_accounts(
    new_store, feed, feed_with_crash
):
    store = new_store()
    job = partial(accounts.track_protected_accounts, store=store)
    feed(job, transfers=("from_id to_id sent_at", (1, 1, NOW), (2, None, None)))
    feed_with_crash(job, payments=("account_id paid_at", (1, LONG_AGO)))
    protected_rows = sorted(
        to_multiset(accounts.get_protected_accounts_table(store).read()).elements()
    )
    assert protected_rows == [(1, 0b101, LONG_AGO, NOW), (2, 0b1, None, None)]
    assert values(guard_mentions(store, [accounts.STREAMED_GUARD]), "account_id") == [
        1,
        2,
    ]


def test_late_logons_split_remove_and_create_dormancy_periods(
    spark, new_store, feed, feed_with_crash
):
    def collect_periods():
        periods_df = accounts.get_dormancy_periods_table(store).read()
        return sorted(
            to_multiset(
                periods_df, "account_id", "started_at", "returned_at"
            ).elements()
        )

    now = datetime(2025, 3, 31, 1)
    # Month-end clamping: a month before 30 March 23:00 is later than a month before 31 March 01:00.
    february = datetime(2025, 2, 28, 12)
    late_march = datetime(2025, 3, 30, 23)
    store = new_store(
        accounts=table(spark, "accounts", "id level", (1, 0), (2, 0), (3, 1))
    )
    job = partial(accounts.track_dormant_spells, store=store, now=now)

    feed(
        job,
        logons=(
            "account_id seen_at",
            (1, LONG_AGO),
            (2, now - 10 * DAY),
            (3, february),
        ),
    )
    assert collect_periods() == [(1, LONG_AGO, None), (2, now - 10 * DAY, None)]

    late_logons = [(1, february), (2, now - 5 * DAY), (3, late_march)]
    feed_with_crash(job, logons=("account_id seen_at", *late_logons))
    assert collect_periods() == [
        (1, LONG_AGO, february),
        (1, february, None),
        (3, february, late_march),
    ]


def test_dormancy_periods_open_and_close_as_time_advances_without_new_data(
    spark, new_store, feed
):
    store = new_store(accounts=table(spark, "accounts", "id level", (1, 0)))
    job = partial(accounts.track_dormant_spells, store=store)
    started_at = NOW + timedelta(hours=1)
    returned_at = NOW + 10 * DAY
    feed(
        partial(job, now=NOW),
        logons=("account_id seen_at", (1, NOW), (1, started_at), (1, returned_at)),
    )

    for days, expected in [
        (0, []),
        (8, [(started_at, None)]),
        (11, [(started_at, returned_at)]),
    ]:
        feed(partial(job, now=NOW + days * DAY))
        periods_df = accounts.get_dormancy_periods_table(store).read()
        assert (
            list(to_multiset(periods_df, "started_at", "returned_at").elements())
            == expected
        )


def test_accounts_enter_and_leave_the_queue(spark, new_store, feed, feed_with_crash):
    accounts_df = table(
        spark, "accounts", "id level", *((id_, 0) for id_ in range(1, 5))
    )
    store = new_store(
        accounts=accounts_df, purge_queue=table(spark, QUEUE, "account_id", 77)
    )
    job = partial(queue.keep_queue_current, store=store, as_of=NOW)

    feed(
        job,
        logons=(
            "account_id seen_at",
            (1, LONG_AGO),
            (2, LONG_AGO),
            (3, LONG_AGO),
            (4, NOW),
        ),
    )
    assert values(store[QUEUE], "account_id") == [1, 2, 3]

    logons = ("account_id seen_at", (1, NOW), (4, LONG_AGO))
    feed_with_crash(job, logons=logons, cash_log=("account_id", 2, None))
    assert values(store[QUEUE], "account_id") == [3]

    feed(partial(job, as_of=NOW + 8 * DAY))
    assert values(store[QUEUE], "account_id") == [1, 3, 4]


def test_late_arriving_earlier_event_updates_cancellation(
    spark, new_store, feed, feed_with_crash
):
    store = new_store(purge_queue=table(spark, QUEUE, "account_id", 1, 1, 2, 3, 3))
    job = partial(queue.cancel_active, store=store, since=NOW - 9 * DAY, until=NOW)

    feed_with_crash(
        job, logons=("account_id seen_at", (1, NOW), (2, NOW), (3, LONG_AGO), (4, NOW))
    )
    assert values(store[QUEUE], "account_id") == [3, 3]

    feed(job, payments=("account_id paid_at", (1, NOW - DAY), (2, NOW), (3, NOW + DAY)))
    assert set(to_multiset(queue.get_cancellations(store))) == {
        (1, NOW - DAY, "payment"),
        (2, NOW, "payment"),
    }


def test_redelivered_rows_are_archived_once(spark, new_store, feed, feed_with_crash):
    store = new_store(purge_queue=table(spark, QUEUE, "account_id", 1, 1))
    job = partial(purge.archive_arrivals, store=store, collection=INVENTORY)
    feed_with_crash(job, inventory=("id account_id", (1, 1), (1, 1), (2, 2)))
    feed(job, inventory=("id account_id", (1, 1), (3, 1)))
    assert values(store[ARCHIVE], "doc_id") == [1, 3]


def test_deletion_requests_are_processed_exactly_once(
    spark, new_store, feed, feed_with_crash
):
    store = new_store(
        accounts=table(spark, "accounts", "id", 1, 2),
        wallets=table(spark, "wallets", "account_id", 1, 1),
        inventory=table(spark, "inventory", "id account_id", (5, 1)),
    )
    job = partial(purge.serve_deletion_requests, store=store)
    feed_with_crash(job, purge_queue=("account_id", 1, 1))
    feed(job, purge_queue=("account_id", 1, 9))

    assert values(store[ARCHIVE], "collection") == ["accounts", "inventory", "wallets"]
    assert values(store["accounts"], "id") == [2]
    assert values(purge.served_requests(store).read(), "account_id") == [1, 1, 1, 9]
