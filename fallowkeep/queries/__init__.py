"""Entry points to run each job and report on an export: ``query(spark, data_dir) -> DataFrame``.

Queries use the default rules, with the export timestamp as the current time. Each job runs in a
new scratch store, leaves the export unmodified and returns its output as read back from storage.

Most queries are followed by a ``*_SQL`` constant containing the equivalent DuckDB query.
"""
