"""Iterative graph algorithms.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. Adjacency lists are never collected, and joins distribute the edges
of high-degree nodes to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.operators.grouping import first_row_per_group
from fallowkeep.operators.skew import NO_HOT_KEYS, detect_hot_keys, lookup_join
from fallowkeep.sources.scratch import Materialized, read_together, settled

# Most nodes are within a few hops of a source; pruning their incoming edges makes later hops cheap.
PRUNE_AT_HOPS = (4, 8, 16)
LEAP_FROM_HOPS = 24
SETTLE_EVERY = 8


def undirected_edges(rows: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return distinct ``node``, ``neighbour`` pairs in both directions, no nulls or self-loops."""
    directions = F.array(
        *(
            F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
            for node, neighbour in ((src_column, dst_column), (dst_column, src_column))
        )
    )
    return (
        rows.filter(F.col(src_column) != F.col(dst_column))
        .select(F.inline(directions))
        .distinct()
    )


@settled
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of ``undirected_edges`` with its ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a nearby
    node with a low hash. This removes a constant fraction of the nodes regardless of topology, so
    even a long chain needs only a logarithmic number of iterations, each smaller than the last.
    """
    graph, leader_mappings = Materialized(links), []
    while graph.count:
        with graph as edges:
            leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))
            graph = Materialized(_contract_edges(edges, leader_mappings[-1]))

    components = graph.rows.select("node", F.col("node").alias("component"))
    for leaders in reversed(leader_mappings):
        components = lookup_join(leaders, "leader", components, "node", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


@settled
def nearest_source(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search over ``undirected_edges``; ties go to the lowest source.
    From ``LEAP_FROM_HOPS`` onwards, it compresses unbranched chains and switches to Bellman-Ford.
    """
    start = (
        sources.toDF("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS source")
    )
    graph = Materialized(links)
    frontiers = [Materialized(start)]
    hot_keys = detect_hot_keys(graph.rows, "node")
    while frontiers[-1].count:
        hops = len(frontiers)
        if hops in (*PRUNE_AT_HOPS, LEAP_FROM_HOPS):
            visited = read_together(frontiers).select("node")
            with graph as edges:
                remaining_edges = lookup_join(
                    edges, "neighbour", visited, "node", "left_anti", hot_keys
                )
                graph = Materialized(remaining_edges)
        if hops == LEAP_FROM_HOPS:
            remaining_paths = _shortest_paths(
                Materialized(_compress_chains(graph.rows)).rows, frontiers.pop()
            )
            return read_together(frontiers).unionByName(remaining_paths)
        candidates = lookup_join(
            graph.rows, "node", frontiers[-1].rows, "node", "inner", hot_keys
        )
        # An already visited neighbour of the current frontier must be in the last two frontiers.
        shortest = (
            candidates.select(
                F.col("neighbour").alias("node"), F.lit(hops).alias("hops"), "source"
            )
            .unionByName(read_together(frontiers[-2:]))
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
        )
        frontiers.append(Materialized(shortest.filter(F.col("hops") == hops)))
    return read_together(frontiers)


@settled
def follow_chains(pointers: DataFrame, may_merge: bool = True) -> DataFrame:
    """Follow ``next`` pointers until null, returning the ``end`` and ``steps`` of each ``node``.

    Nodes that lead to a cycle or to an unlisted node are dropped. Pointer jumping doubles the
    distance covered in each iteration, so the number of iterations is logarithmic in the depth.

    Args:
        may_merge: Whether many nodes can share the same ``next``, which makes it a hot key.
    """
    start = pointers.selectExpr(
        "node",
        "coalesce(next, node) AS end",
        "if(next IS NULL, 0L, 1L) AS steps",
        "next IS NULL AS arrived",
    )
    iterations = [Materialized(start)]
    hot_keys = None if may_merge else NO_HOT_KEYS
    while True:
        unresolved = iterations[-1].rows.filter("NOT arrived")
        current_pointers = (
            read_together(iterations).filter("arrived").unionByName(unresolved)
        )
        successors = current_pointers.select(
            "node", F.struct("end", "steps", "arrived").alias("ahead")
        )
        jumped = lookup_join(
            unresolved, "end", successors, "node", "inner", hot_keys
        ).selectExpr(
            "node", "ahead.end", "steps + ahead.steps AS steps", "ahead.arrived"
        )
        iterations.append(Materialized(jumped))
        # Distances are contiguous, so if an iteration resolves no nodes, no later one can.
        if iterations[-1].rows.filter("arrived").count() in (0, iterations[-1].count):
            return read_together(iterations).filter("arrived").drop("arrived")


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour, or to that node's min-hash neighbour if lower.

    Looking a second hop ahead lets all leaves of a hub pick the same leader in one iteration.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_neighbours = links.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("near")
    )
    leader = F.when(hash_node("far") < hash_node("near"), F.col("far")).otherwise(
        F.col("near")
    )
    with Materialized(min_neighbours) as nodes:
        two_hop_neighbours = lookup_join(
            nodes, "near", nodes.toDF("node", "far"), "node", "inner"
        )
        return Materialized(
            two_hop_neighbours.select("node", leader.alias("leader"))
        ).rows


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of each edge with their leaders."""
    edges = links.filter(F.col("node") < F.col("neighbour"))
    hot_keys = detect_hot_keys(links, "node")
    for endpoint in ("node", "neighbour"):
        lookup = leaders.withColumnRenamed("leader", f"{endpoint}_leader")
        edges = lookup_join(edges, endpoint, lookup, "node", "inner", hot_keys)
    return undirected_edges(edges, "node_leader", "neighbour_leader")


def _compress_chains(links: DataFrame) -> DataFrame:
    """Extend each edge backwards through degree-2 nodes to the start of its chain.

    Each output edge leads from a chain start, ``node``, to a ``neighbour`` that is ``length`` hops
    away. ``links`` must contain either all of a node's incoming edges or none of them.
    """
    degree_two_nodes = (
        links.groupBy(F.col("neighbour").alias("middle"))
        .agg(
            F.count("*").alias("sides"),
            F.min("node").alias("one"),
            F.max("node").alias("other"),
        )
        .filter("sides = 2")
    )
    previous_edge = "struct(if(one = neighbour, other, one) AS node, node AS neighbour)"
    pointers = lookup_join(
        links, "node", degree_two_nodes, "middle", "left"
    ).selectExpr(
        "struct(node, neighbour) AS node",
        f"if(sides = 2, {previous_edge}, NULL) AS next",
    )
    return follow_chains(pointers, may_merge=False).selectExpr(
        "end.node", "node.neighbour", "int(steps + 1) AS length"
    )


def _shortest_paths(edges: DataFrame, start: Materialized) -> DataFrame:
    """Run Bellman-Ford, propagating improved ``hops`` and ``source`` along weighted ``edges``.

    A node is final once its distance is at most the frontier's minimum. Final nodes and their
    incoming edges are pruned periodically, so the cost per iteration does not grow over time.
    """
    frontier = start
    pending = [start]
    finalized = []
    hot_keys = detect_hot_keys(edges, "node")
    while frontier.count:
        if len(pending) == SETTLE_EVERY:
            is_final = F.col("hops") <= frontier.rows.agg(F.min("hops")).first()[0]
            distances = first_row_per_group(
                read_together(pending), ["node"], ["hops", "source"]
            )
            finalized.append(Materialized(distances.filter(is_final)))
            pending = [Materialized(distances.filter(~is_final))]
            remaining_edges = lookup_join(
                edges, "neighbour", finalized[-1].rows, "node", "left_anti", hot_keys
            )
            edges = Materialized(remaining_edges).rows
        candidates = lookup_join(
            edges, "node", frontier.rows, "node", "inner", hot_keys
        ).selectExpr(
            "neighbour AS node", "hops + length AS hops", "source", "true AS new"
        )
        distances = read_together(pending).withColumn("new", F.lit(False))
        shortest = first_row_per_group(
            candidates.unionByName(distances), ["node"], ["hops", "source", "new"]
        )
        pending.append(frontier := Materialized(shortest.filter("new").drop("new")))
    return first_row_per_group(
        read_together(finalized + pending), ["node"], ["hops", "source"]
    )
