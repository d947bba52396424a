"""Check that estimates stay within their stated error bounds, using exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right

import pytest

from fallowkeep.operators.bloom import build_bloom_filter, filter_definitely_absent
from fallowkeep.plans.queue import approximate_candidates, build_guard_bloom_filter
from fallowkeep.queries import estimates
from fallowkeep.queries.common import (
    ACCOUNT_FACTS_SQL,
    GUARD_REFERENCES_SQL,
    NOW_SQL,
    TIERED_ACCOUNTS_SQL,
)
from fallowkeep.queries.queue import storage_reclaim_estimate
from fallowkeep.reports.estimates import approx_heavy_owners
from fallowkeep.sources.schemas import DEPENDENT_TABLES, QUEUE, owner_column
from fallowkeep.sources.tables import Export
from tests.support import NOW, to_multiset, connect_duckdb


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def export(request, data_root, awkward_export, empty_export):
    export_dirs = {
        "sample": data_root / "sf0.1",
        "awkward": awkward_export,
        "empty": empty_export,
    }
    return str(export_dirs[request.param])


@pytest.fixture(scope="module")
def exact(export):
    connection = connect_duckdb(export)
    return lambda sql: connection.sql(sql).fetchall()


def is_close(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected) and (
        expected > 0 or estimate == 0
    )


def test_guard_cardinality(spark, export, exact):
    expected = exact(f"""
        SELECT coalesce(guard, 'all'), count(account_id), count(DISTINCT account_id)
        FROM ({GUARD_REFERENCES_SQL}) GROUP BY ROLLUP (guard)""")
    actual = sorted(estimates.approx_guard_cardinality(spark, export).collect())
    assert [row[:2] for row in actual] == [
        expected_row[:2] for expected_row in sorted(expected)
    ]
    assert all(
        is_close(row[2], expected_row[2])
        for row, expected_row in zip(actual, sorted(expected))
    )


def test_active_accounts(spark, export, exact):
    expected = exact("""
        SELECT (report_date, span), count(DISTINCT account_id)
        FROM (SELECT *, seen_on + unnest(range(span))::INTEGER AS report_date
              FROM (SELECT DISTINCT account_id, seen_at::DATE AS seen_on,
                           unnest([7, 30, 180]) AS span FROM logons))
        GROUP BY report_date, span""")
    expected = dict(expected)
    actual = estimates.approx_active_accounts(spark, export).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 365 * 3
    assert all(
        is_close(row.active_estimate, expected.get(row[:2], 0)) for row in actual
    )


def test_idle_quantiles(spark, export, exact):
    idle_times = exact(f"""
        SELECT tier, list_sort(list(date_sub('second', last_seen_at, {NOW_SQL})))
        FROM ({TIERED_ACCOUNTS_SQL})
        JOIN (SELECT account_id, max(seen_at) AS last_seen_at FROM logons
              WHERE seen_at <= {NOW_SQL} GROUP BY account_id) USING (account_id)
        WHERE tier IS NOT NULL GROUP BY tier""")
    actual = estimates.approx_idle_quantiles(spark, export).collect()
    assert len(actual) == 6 * len(idle_times)
    for tier, percentile, tier_size, seconds in actual:
        tier_times = dict(idle_times)[tier]
        ranks = range(
            bisect_left(tier_times, seconds) + 1, bisect_right(tier_times, seconds) + 1
        )
        assert tier_size == len(tier_times)
        assert any(
            abs(rank - tier_size * percentile / 100) <= 1 + tier_size / 100
            for rank in ranks
        )


def test_heavy_owners(spark, export, exact):
    actual = estimates.approx_heavy_owners(spark, export).collect()
    for name in ("cash_log", "logons", "inventory", "ip_log"):
        counts = dict(
            exact(f"SELECT account_id, count(account_id) FROM {name} GROUP BY 1")
        )
        total = sum(counts.values())
        reported = {row.account_id: row for row in actual if row.table_name == name}
        assert {
            owner for owner, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for owner, row in reported.items():
            assert row.table_rows == total and counts[owner] >= 0.005 * total
            assert abs(row.row_estimate - counts[owner]) <= 0.005 * total


def test_detects_heavy_hitters_among_millions_of_owners(spark):
    owner_expr = (
        "CASE WHEN id < 50000 THEN -1 WHEN id < 74999 THEN -2 ELSE id END AS account_id"
    )
    log_df = spark.range(5_000_000).selectExpr(owner_expr)
    (row,) = approx_heavy_owners({"log": log_df}, ["log"]).collect()
    assert row.account_id == -1 and abs(row.row_estimate - 50_000) < 5_000


def test_purge_size(spark, export, exact):
    actual = estimates.approx_purge_size(spark, export).collect()
    assert sorted(row.table_name for row in actual) == sorted(DEPENDENT_TABLES)
    for name, total_rows, sampled_rows, row_estimate in actual:
        ((expected_total, expected_purged),) = exact(
            f"SELECT count(*), count(*) FILTER (account_id IN (FROM {QUEUE})) FROM {name}"
        )
        assert total_rows == expected_total
        assert abs(10 * sampled_rows - expected_total) <= 50 + 15 * math.sqrt(
            expected_total
        )
        assert abs(row_estimate - expected_purged) <= 50 + 15 * math.sqrt(
            expected_purged
        )


def test_safe_candidates_are_subset_of_exact_candidates(spark, export, exact):
    expected = exact(f"""
        SELECT account_id, tier FROM ({ACCOUNT_FACTS_SQL})
        WHERE unshielded AND first_seen_at < cutoff""")
    actual = to_multiset(estimates.approx_safe_candidates(spark, export))
    assert set(actual) <= set(expected) and actual.total() == len(actual)
    assert len(expected) - len(actual) <= max(5, 0.02 * len(expected))


def test_stored_bloom_filter_replaces_guard_tables(spark, new_store, awkward_export):
    tables = Export(spark, str(awkward_export))
    build_guard_bloom_filter(new_store(**tables))
    store_without_guards = new_store(
        accounts=tables["accounts"], logons=tables["logons"]
    )
    assert approximate_candidates(store_without_guards, NOW).count() > 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 200_000, 2).selectExpr("int(id) AS id")
    absent_df = filter_definitely_absent(
        spark.range(200_000), "id", build_bloom_filter(members_df, "id")
    )
    counts_by_parity = to_multiset(absent_df.selectExpr("id % 2"))
    assert counts_by_parity[0] == 0 and counts_by_parity[1] > 99_600


def test_reclaim_estimate_row_and_byte_totals_reconcile(spark, export, exact):
    for row in storage_reclaim_estimate(spark, export).collect():
        purge_predicate = f"{owner_column(row.table_name)} IN (FROM {QUEUE})"
        counts = exact(
            f"SELECT count(*), count(*) FILTER ({purge_predicate}) FROM {row.table_name}"
        )
        assert [(row.total_rows, row.purged_rows)] == counts
        assert row.freed_bytes + row.rewritten_bytes == row.stored_bytes


def test_reclaim_estimate_approximates_bytes_freed_by_actual_delete(
    spark, data_root, tmp_path
):
    def write_and_get_size(name, predicate):
        file = tmp_path / f"{name}.parquet"
        connection.sql(f"FROM {name} WHERE {predicate}").write_parquet(str(file))
        return file.stat().st_size

    connection = connect_duckdb(data_root / "sf0.1")
    freed_bytes = {}
    write_and_get_size(QUEUE, "true")
    for name in ("accounts", *DEPENDENT_TABLES):
        size_after = write_and_get_size(
            name, f"({owner_column(name)} IN (FROM {QUEUE})) IS NOT TRUE"
        )
        freed_bytes[name] = write_and_get_size(name, "true") - size_after

    estimate_df = storage_reclaim_estimate(spark, str(tmp_path)).select(
        "table_name", "freed_bytes"
    )
    assert dict(estimate_df.collect()) == pytest.approx(freed_bytes, rel=0.25)
