import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from fallowkeep.operators import graph
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.tables import create_small_df
from tests.support import to_multiset


@pytest.fixture
def writes(monkeypatch):
    """Record the tables that a graph traversal materializes (a few per iteration)."""
    materialized = []

    def materialize_spy(df):
        materialized.append(Materialized(df))
        return materialized[-1]

    monkeypatch.setattr(graph, "Materialized", materialize_spy)
    return materialized


def links(spark, edges):
    return graph.undirected_edges(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )


def test_connected_components_converges_quickly_on_long_chain_and_star(spark, writes):
    chain = range(1000)
    star = range(2000, 4000)
    ring = [5000, 5001, 5002]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [(6000, 6000), (6001, None), (None, 0), (1, 0)]

    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        graph.connected_components(links(spark, edges)).collect()
    ):
        nodes_by_component[component].append(node)

    assert sorted(nodes_by_component.values()) == [list(chain), list(star), ring]
    assert len(writes) < 30


def compute_expected_nearest_sources(edges, sources):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {}
    queue = sorted((0, source, source) for source in sources)
    for hops, source, node in queue:
        if node not in visited:
            visited[node] = (node, hops, source)
            queue.extend(
                (hops + 1, source, neighbour) for neighbour in neighbours[node]
            )
    return Counter(visited.values())


def run_nearest_source(spark, edges, sources):
    sources_df = create_small_df(spark, zip(sources), "id bigint")
    return to_multiset(graph.nearest_source(links(spark, edges), sources_df))


@pytest.mark.parametrize("leap_from_hops", [2, graph.LEAP_FROM_HOPS])
def test_nearest_source_matches_reference_bfs(shuffling, monkeypatch, leap_from_hops):
    monkeypatch.setattr(graph, "LEAP_FROM_HOPS", leap_from_hops)
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(330)]
    edges += [(0, leaf) for leaf in range(1000, 2500)] + list(
        pairwise([1, *range(3000, 3009)])
    )
    edges += [
        *pairwise([3008, *range(4000, 4005), 3008]),
        *pairwise([5000, 5001, 5002, 5000]),
    ]
    sources = [1, 1, 17, 40, 250, 9999]
    assert run_nearest_source(
        shuffling, edges, sources
    ) == compute_expected_nearest_sources(edges, sources)


def test_nearest_source_shortcuts_long_chain_between_two_sources(spark, writes):
    edges = [*pairwise(range(2001)), *pairwise([1000, *range(3000, 3300)])]
    assert run_nearest_source(
        spark, edges, [2000, 0]
    ) == compute_expected_nearest_sources(edges, [2000, 0])
    assert len(writes) < 50


def test_nearest_source_reads_only_recent_iterations_on_deep_ladder_graph(
    spark, monkeypatch
):
    def read_spy(parts):
        row_counts.append(sum(part.count for part in parts))
        return original_read(parts)

    original_read = graph.read_together
    row_counts = []
    monkeypatch.setattr(graph, "LEAP_FROM_HOPS", 2)
    monkeypatch.setattr(graph, "SETTLE_EVERY", 4)
    monkeypatch.setattr(graph, "read_together", read_spy)
    rungs = range(16)
    edges = [
        *pairwise(rungs),
        *pairwise(100 + n for n in rungs),
        *((n, 100 + n) for n in rungs),
    ]
    assert run_nearest_source(spark, edges, [0]) == compute_expected_nearest_sources(
        edges, [0]
    )
    # Exclude the last two reads, which assemble the final result.
    assert max(row_counts[-16:-2]) <= 8


def test_follow_chains_uses_pointer_doubling_and_excludes_cycles(spark, writes):
    depth = 1025
    pointers = [(0, None), *((node + 1, node) for node in range(depth)), (2000, None)]
    pointers += [
        (3000, 3000),
        (3001, 3002),
        (3002, 3003),
        (3003, 3001),
        (3004, 3001),
        (3005, 9999),
    ]

    roots_df = graph.follow_chains(
        create_small_df(spark, pointers, "node bigint, next bigint")
    )

    assert to_multiset(roots_df) == Counter(
        [(2000, 2000, 0), *((node, 0, node) for node in range(depth + 1))]
    )
    assert len(writes) <= 13
