import calendar
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallowkeep.functions.times import (
    cutoff,
    first_eligible_date,
    moment,
    seconds_to_midnight,
    whole_days,
)
from fallowkeep.operators.queue import batch_quota
from fallowkeep.policy import DEFAULT_PACING, Age, Pacing
from fallowkeep.sources.tables import create_small_df
from tests.support import NOW


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def subtract_age(timestamp, age):
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - age.months, 12)
    day = min(timestamp.day, calendar.monthrange(year, month + 1)[1])
    return timestamp.replace(year=year, month=month + 1, day=day) - timedelta(
        days=age.days
    )


def test_cutoff_keeps_the_time_of_day_and_clamps_at_month_end(spark):
    ages = [Age(days=7), Age(months=1), Age(months=6), Age(months=18)]
    assert evaluate(spark, *(cutoff(NOW, age) for age in ages)) == [
        datetime(2025, 8, 24, 18),
        datetime(2025, 7, 31, 18),
        datetime(2025, 2, 28, 18),
        datetime(2024, 2, 29, 18),
    ]


def test_days_have_24_hours_across_session_dst_transitions(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert evaluate(
        spark,
        seconds_to_midnight(datetime(2025, 11, 2)),
        seconds_to_midnight(dst_gap_time),
        whole_days(datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12)),
        whole_days(
            datetime(2025, 11, 1, 12), datetime(2025, 11, 2, 11, 59, 59, 999_999)
        ),
        cutoff(dst_gap_time + timedelta(days=7), Age(days=7)),
    ) == [86_400, 77_400, 1, 0, dst_gap_time]


def test_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        moment(NOW.replace(tzinfo=UTC))


@pytest.mark.parametrize(
    "age", [Age(days=7), Age(months=1), Age(months=6), Age(1, 3)], ids=str
)
def test_first_eligible_date_is_the_first_run_that_selects_the_account(spark, age):
    first_run = datetime(2023, 9, 1, 18)
    timestamps = [
        first_run + timedelta(days=day, microseconds=offset_micros)
        for day in range(-200, 560)
        for offset_micros in (-1, 0)
    ]

    def brute_force_eligible_date(last_seen):
        run_at = max(first_run, datetime.combine(last_seen, first_run.time()))
        while last_seen >= subtract_age(run_at, age):
            run_at += timedelta(days=1)
        return run_at.date()

    df = create_small_df(spark, zip([*timestamps, None]), "seen timestamp_ntz")
    eligible_dates = dict(
        df.withColumn(
            "due", first_eligible_date(F.col("seen"), age, first_run)
        ).collect()
    )
    assert eligible_dates == {None: None} | {
        ts: brute_force_eligible_date(ts) for ts in timestamps
    }


@pytest.mark.parametrize(
    ("backlog", "time", "quota"),
    [
        (0, "00:00:00", 50),
        (288, "00:00:00", 51),
        (289, "00:00:00", 52),
        (1000, "12:00:00", 57),
        (1000, "23:52:30", 717),
        (1000, "23:55:00", 1050),
        (1000, "23:59:00", 5050),
        # With 64-bit floats, rounding error puts this quotient just above an integer.
        (7, "23:59:59.999999", 2_100_000_051),
    ],
)
def test_quota_is_the_same_in_python_and_in_spark(spark, backlog, time, quota):
    run_at = datetime.fromisoformat(f"2025-09-01 {time}")
    assert DEFAULT_PACING.quota(backlog, run_at) == quota
    assert (
        batch_quota(spark.range(backlog).toDF("account_id"), [run_at]).first().quota
        == quota
    )


@given(
    backlog=st.integers(0, 10**12),
    start=st.datetimes(datetime(2000, 1, 1), datetime(2100, 1, 1)),
    pacing=st.builds(Pacing, st.integers(60, 7200), st.integers(0, 100)),
)
def test_any_backlog_is_cleared_before_midnight(backlog, start, pacing):
    run_at = start
    while backlog > 0:
        assert run_at.date() == start.date()
        backlog -= pacing.quota(backlog, run_at)
        run_at += pacing.period
