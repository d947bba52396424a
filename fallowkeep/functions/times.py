"""Arithmetic on timezone-naive timestamps. Results never depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fallowkeep.policy import Age

SECONDS_PER_DAY = 86_400

Time = datetime | Column


def moment(time: Time) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal; return a column unchanged."""
    if isinstance(time, Column):
        return time
    if time.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {time}")
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def cutoff(time: Time, age: Age) -> Column:
    """Subtract ``age`` from ``time``, preserving the time of day and clamping to month end."""
    return moment(time) - F.make_interval(
        months=F.lit(age.months), days=F.lit(age.days)
    )


def seconds_to_midnight(time: Time) -> Column:
    """Return the fractional seconds remaining in the day: 86400 at midnight and never 0."""
    time = moment(time)
    elapsed = (
        F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    )
    return (SECONDS_PER_DAY - elapsed).cast("double")


def whole_seconds(start: Time, end: Time) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return (moment(end) - moment(start)).cast("long")


def whole_days(start: Time, end: Time) -> Column:
    """Return the number of whole 24-hour periods from ``start`` to a later ``end``."""
    return F.extract(F.lit("DAY"), moment(end) - moment(start))


def first_eligible_date(last_seen: Column, age: Age, first_run: datetime) -> Column:
    """Return the date of the first daily run whose ``cutoff`` is strictly after ``last_seen``.

    Month arithmetic is not always reversible: 31 January plus one month is 28 February, whose
    cutoff is only 28 January. In that case the due date moves to the first of the next month.
    """
    time_of_day = first_run - datetime.combine(first_run.date(), datetime.min.time())
    min_date = F.date_add((last_seen - F.lit(time_of_day)).cast("date"), 1 + age.days)
    due = F.add_months(min_date, age.months)
    due = F.when(
        F.add_months(due, -age.months) < min_date, F.date_add(due, 1)
    ).otherwise(due)
    return F.when(last_seen.isNotNull(), F.greatest(due, F.lit(first_run.date())))
