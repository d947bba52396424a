"""Helpers for column references, conditions and null-safe aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the column ``name``, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(condition: Column) -> Column:
    """Evaluate ``condition`` like SQL's ``IS TRUE``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(cases: dict[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition in ``cases``, or ``default`` if none is true."""
    return F.coalesce(
        *(F.when(cond, label) for label, cond in cases.items()), F.lit(default)
    )


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
