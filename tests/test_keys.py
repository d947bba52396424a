from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallowkeep.operators.grouping import first_row_per_group, union_labelled
from fallowkeep.operators.keys import (
    delete_by_keys,
    exclude_keys,
    exclude_referenced,
    join_parent,
    filter_new_keys,
    select_by_keys,
)
from fallowkeep.operators.skew import detect_hot_keys, lookup_join
from fallowkeep.sources.tables import create_small_df
from tests.support import to_multiset, get_physical_plan

KEY_LISTS = st.lists(st.none() | st.integers(0, 4), max_size=6)


def create_keys_df(spark, keys):
    return create_small_df(spark, zip(keys), "key bigint")


@pytest.fixture
def lopsided(scattering):
    """Skewed data: a third of the rows have key 7, in one partition; a third have a null key."""
    key_expr = "CASE WHEN id < 20000 THEN 7 WHEN id >= 40000 THEN id END AS key"
    return scattering.range(0, 60_000, numPartitions=3).selectExpr("id", key_expr)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(rows=KEY_LISTS, keys=KEY_LISTS)
@example(rows=[1, 2, None], keys=[])
@example(rows=[1, 2, 2, None], keys=[1, 1])
@example(rows=[1, 2, None], keys=[1, None])
def test_key_filters_follow_sql_null_semantics(spark, rows, keys):
    left = create_keys_df(spark, rows)
    right = create_keys_df(spark, keys)
    matched = [key for key in rows if key is not None and key in keys]
    unmatched = [key for key in rows if key not in matched]
    not_in = [
        key for key in unmatched if not keys or (key is not None and None not in keys)
    ]
    guards = [
        (create_keys_df(spark, keys[:1]), "key"),
        (create_keys_df(spark, keys[1:]), "key"),
    ]
    cases = {
        "select": (select_by_keys(left, "key", right), matched),
        "delete": (delete_by_keys(left, "key", right), unmatched),
        "not in": (exclude_keys(left, "key", right), not_in),
        "not in any": (exclude_referenced(left, "key", guards), not_in),
        "lenient": (exclude_keys(left, "key", right, nulls="ignore"), unmatched),
    }
    actual = to_multiset(
        union_labelled({name: result for name, (result, _) in cases.items()})
    )
    assert actual == Counter(
        (name, key) for name, (_, expected) in cases.items() for key in expected
    )


def test_invalid_arguments_raise_value_error(spark):
    df = create_keys_df(spark, [1])
    with pytest.raises(ValueError, match="exactly one column"):
        select_by_keys(df, "key", df.withColumn("other", F.lit(1)))
    with pytest.raises(ValueError, match="expected one of"):
        exclude_keys(df, "key", df, nulls="skip")


def test_detects_hot_keys_including_null(lopsided):
    assert set(detect_hot_keys(lopsided, "key")) == {7, None}
    assert detect_hot_keys(lopsided, "id") == {}


def test_hot_key_count_scales_with_shuffle_partitions(shuffling):
    session = shuffling.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(0, 12_000_000, numPartitions=2).selectExpr("id % 1200 AS key")
    assert set(detect_hot_keys(df, "key")) == set(range(1200))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "first_key", [7, 8], ids=["hot key matches", "hot key is an orphan"]
)
def test_skew_join_matches_plain_join(scattering, lopsided, how, first_key):
    lookup = scattering.range(first_key, 50_000, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined = lookup_join(lopsided, "key", lookup, "key", how)
    assert to_multiset(joined) == to_multiset(
        lopsided.join(lookup, "key", how), *joined.columns
    )


def test_skew_join_splits_hot_keys_across_partitions(scattering, lopsided):
    duplicates_df = scattering.range(0, 60_000, numPartitions=64).selectExpr(
        "7L AS key"
    )
    lookup = scattering.range(100).selectExpr("id AS key", "id AS value")
    for df in (lopsided, duplicates_df):
        joined = lookup_join(df, "key", lookup, "key", "left")
        stats = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("value"))
            .collect()
        )
        assert max(row_count for _, row_count, _ in stats) < 60_000 / 4


def test_skew_join_partitioning_is_deterministic_on_task_retry(scattering, lopsided):
    def get_partition_assignments(df):
        joined = lookup_join(
            df, "key", scattering.range(100).toDF("key"), "key", "left_semi"
        )
        return to_multiset(joined, "id", F.spark_partition_id())

    # A retried task may read its rows in a different order.
    assert get_partition_assignments(lopsided) == get_partition_assignments(
        lopsided.sortWithinPartitions(F.desc("id"))
    )


def test_only_small_lookups_are_broadcast(spark):
    df = spark.range(10**5).selectExpr("id AS owner")
    assert "Broadcast" in get_physical_plan(
        join_parent(df, spark.range(100), "owner", "id")
    )
    assert "Broadcast" not in get_physical_plan(
        exclude_keys(df, "owner", spark.range(10**10))
    )


def test_filter_new_keys_prefilters_large_table_with_broadcast_join(spark):
    existing_df = spark.range(5_000_000).toDF("key")
    new_df = filter_new_keys(
        create_keys_df(spark, [-1, 0, 4_999_999, None]), existing_df, "key"
    )
    plan = get_physical_plan(new_df)
    assert plan.index("Exchange hashpartitioning") < plan.rindex("BroadcastHashJoin")
    assert to_multiset(new_df) == {-1: 1, None: 1}


def test_first_row_per_group_sorts_nulls_last_and_returns_whole_rows(spark):
    df = create_small_df(
        spark,
        [
            (1, None, "a", "x"),
            (1, 5, None, "y"),
            (1, 5, "b", None),
            (2, None, None, "z"),
        ],
        "key int, gold int, note string, other string",
    )
    first_rows = first_row_per_group(df, ["key"], ["gold", "note"])
    assert set(to_multiset(first_rows)) == {(1, 5, "b", None), (2, None, None, "z")}
