import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fallowkeep.operators import queue
from fallowkeep.operators.documents import build_paged_documents
from fallowkeep.operators.ranking import with_position_in_group, with_running_total
from fallowkeep.policy import DEFAULT_PACING
from fallowkeep.sources.tables import create_small_df
from tests.support import to_multiset, get_physical_plan


def test_running_total_accumulates_across_partitions(scattering):
    rng = random.Random(1)
    keys = [*sorted(rng.sample(range(-5000, 5000), 2000)), None]
    weights = [rng.choice([0, 1, 7, 10**12]) for _ in keys]
    shuffled = rng.sample(list(zip(keys, weights)), len(keys))
    df = create_small_df(scattering, shuffled, "key bigint, weight bigint")

    result_df, total = with_running_total(df, "key", "weight")

    assert total == sum(weights)
    assert set(to_multiset(result_df)) == set(
        zip(keys, weights, accumulate(weights, initial=0))
    )


def test_skewed_group_is_ranked_across_partitions(scattering):
    df = scattering.range(30_000).selectExpr(
        "if(id % 2 = 0, 40, id % 101) AS owner", "id"
    )
    ranked_df = with_position_in_group(df, "owner", "id").withColumn(
        "task", F.spark_partition_id()
    )

    seen = Counter()
    group_sizes = to_multiset(df, "owner")
    hot_key_counts = Counter()
    for owner, _, position, group_size, partition_id in sorted(ranked_df.collect()):
        assert (position, group_size) == (seen[owner], group_sizes[owner])
        seen[owner] += 1
        hot_key_counts[partition_id] += owner == 40
    assert seen == group_sizes
    assert max(hot_key_counts.values()) < 0.6 * group_sizes[40]


def test_only_last_page_is_partial_and_every_parent_has_a_page(scattering):
    parents = create_small_df(
        scattering, [(1, "a"), (2, None), (3, "c")], "key int, name string"
    )
    parent_keys = [1, 2, 1, 1, 2, 1, 1, 9, None]
    children = create_small_df(
        scattering, zip(parent_keys, range(9, 0, -1)), "key int, id int"
    )
    pages = build_paged_documents(parents, children, "key", "id", "items", page_size=2)
    assert sorted(
        to_multiset(pages, "key", "page_no", "page_count", "name", "items.id")
    ) == [
        (1, 1, 3, "a", (3, 4)),
        (1, 2, 3, "a", (6, 7)),
        (1, 3, 3, "a", (9,)),
        (2, 1, 1, None, (5, 8)),
        (3, 1, 1, "c", ()),
    ]


@pytest.mark.parametrize("size", [1, 3, 4, 6, 7, 9, 50])
@pytest.mark.parametrize("small_batch_rows", [0, 100], ids=["spread", "one task"])
def test_next_batch_returns_first_n_rows_by_key(
    scattering, monkeypatch, small_batch_rows, size
):
    monkeypatch.setattr(queue, "SMALL_BATCH_ROWS", small_batch_rows)
    sorted_keys = ["a", "b", "b", "b", "c", "d", None, None, None]
    df = create_small_df(scattering, zip(reversed(sorted_keys)), "key string")
    assert to_multiset(queue.next_batch(df, "key", size)) == Counter(sorted_keys[:size])


def test_large_batch_avoids_single_partition(spark):
    size = 2 * queue.SMALL_BATCH_ROWS + 1
    df = spark.range(4 * size).selectExpr("id div 2 AS key")
    batch = queue.next_batch(df, "key", size)
    assert tuple(batch.agg(F.count("*"), F.max("key")).first()) == (size, size // 2)
    assert not any(
        node in get_physical_plan(batch) for node in ("TakeOrdered", "SinglePartition")
    )


@pytest.mark.parametrize(
    "start", [datetime(2025, 9, 1), datetime(2025, 9, 1, 23, 47, 30)], ids=str
)
def test_purge_schedule_matches_simulated_rounds(scattering, start):
    pending, run_at, expected = list(range(-90, 60_000, 3)), start, set()
    queue_df = create_small_df(
        scattering, zip(pending + pending[:500]), "account_id bigint"
    )
    while pending:
        quota = DEFAULT_PACING.quota(len(pending), run_at)
        round_no = (run_at - start) // DEFAULT_PACING.period + 1
        expected |= {(id_, round_no, run_at, quota) for id_ in pending[:quota]}
        pending, run_at = pending[quota:], run_at + DEFAULT_PACING.period
    assert to_multiset(queue.purge_schedule(queue_df, start)) == Counter(expected)
