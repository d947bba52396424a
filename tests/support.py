"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

from fallowkeep.sources.schemas import SCHEMAS, to_struct_type
from fallowkeep.sources.tables import create_small_df

NOW = datetime(2025, 8, 31, 18)
LONG_AGO = datetime(2020, 1, 1)

# Floating-point quotients and products are rounded: their last digits depend on evaluation order.
ROUNDED_COLUMNS = {"still_away", "row_share"}


def table(spark, name, columns="", *rows):
    """Create a DataFrame in the table's schema. ``rows`` fill ``columns``; the rest are null."""
    schema = to_struct_type(SCHEMAS[name])
    row_tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    records = [dict(zip(columns.split(), row, strict=True)) for row in row_tuples]
    return create_small_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def to_multiset(df, *columns):
    """Collect a DataFrame into a multiset of tuples, or of values if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        _to_hashable(row[0] if len(row) == 1 else tuple(row)) for row in rows
    )


def values(df, column):
    """Return the values of one column, sorted with nulls last."""
    return sorted(
        to_multiset(df, column).elements(), key=lambda value: (value is None, value)
    )


def connect_duckdb(export_dir):
    """Open a DuckDB connection with one view per table in the export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_to_hashable, tbl.to_pylist())) for tbl in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value, name=None):
    if isinstance(value, dict):
        return tuple(_to_hashable(item, key) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if name in ROUNDED_COLUMNS else value
