"""Count the links within groups of similar items exactly, without materializing the pairs.

A small group is compared all-pairs in a single tile. A large group is almost always a dense cluster
of near-duplicates, so it is assigned a centre. Members within half the distance threshold of the
centre form the *core*. By the triangle inequality they are all linked to each other, so those links
are counted without comparison. Only the remaining members, the *rim*, are compared with the rest of
the group, in bounded-size tiles distributed across executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import sum_or_zero
from fallowkeep.llm.batches import min_component_ids, map_groups
from fallowkeep.llm.words import indices
from fallowkeep.operators.graph import connected_components, undirected_edges
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled

# Approximate size of the sample used to compute a group's centre, as a fraction of a tile.
CENTRE_SAMPLE_FRACTION = 0.125


class Metric(Protocol):
    """A distance metric over serialized items, with a threshold within which they are linked."""

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return the boolean adjacency matrix between ``left`` and ``right``."""

    def centre(self, items: Sequence[bytes]) -> bytes:
        """Return an item that is close to most of ``items``."""

    def in_core(self, item: bytes, centre: bytes) -> bool:
        """Return whether ``item`` is safely within half the distance threshold of ``centre``."""


@dataclass(frozen=True)
class TileSize:
    """Approximate item and byte limits for a tile. Comparisons run on one tile pair at a time."""

    items: int = 1024
    bytes: int = 4 << 20


def count_neighbours(members: DataFrame, metric: Metric, tile: TileSize) -> DataFrame:
    """Count each member's weighted neighbours within its group.

    Returns rows of ``id``, ``links`` and ``root``: one per member, or several if it was ``tiled``.
    A member's ``links`` sum to the total weight of the other group members it is linked to. The
    (``id``, ``root``) edges yield the same connected components as the full set of links.

    Args:
        members: A materialized DataFrame of ``id``, ``group``, ``weight`` and binary ``item``.
    """
    load = F.greatest(F.length("item") / tile.bytes, F.lit(1 / tile.items))
    members = members.withColumn("load", F.least(load, F.lit(1.0)))
    group_loads = members.groupBy("group").agg(F.sum("load").alias("group_load"))
    large_groups = Materialized(group_loads.filter("group_load > 1"))
    with_group_load = lookup_join(members, "group", large_groups.rows, "group", "left")
    untiled = with_group_load.filter("group_load IS NULL").selectExpr(
        "id", "group", "weight", "item", "false AS tiled", "0L AS own", "0L AS facing"
    )
    if not large_groups.count:
        return _compare_tiles(untiled, metric)

    with_tiles = _assign_tiles(
        _flag_core_members(with_group_load.filter("group_load IS NOT NULL"), metric)
    )
    other_tile = F.explode(
        indices(F.expr("if(core, rim_tiles, rim_tiles + core_tiles)"))
    )
    tiled = with_tiles.withColumn("tiled", F.lit(True)).withColumn("facing", other_tile)
    core_counts = with_tiles.filter("core").selectExpr(
        "id", "core_weight - weight AS links", "core_root AS root", "true AS tiled"
    )
    tile_counts = _compare_tiles(
        untiled.unionByName(tiled.select(*untiled.columns)), metric
    )
    return tile_counts.unionByName(core_counts)


@settled
def lowest_connected(links: DataFrame) -> DataFrame:
    """Map each ``id`` connected by (``id``, ``root``) edges to its component's ``lowest`` id."""
    nodes = connected_components(undirected_edges(links, "id", "root"))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("lowest"))
    labelled = lookup_join(nodes, "component", min_ids, "component", "inner")
    return labelled.selectExpr("node AS id", "lowest")


def _flag_core_members(members: DataFrame, metric: Metric) -> DataFrame:
    """Add the ``core`` flag. Sampling only affects performance: any centre gives equal counts."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = metric.centre(sample["item"].to_pylist())
        return pa.table({"group": sample["group"][:1], "centre": [centre]})

    def is_near_centre(items: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = ((item.as_py(), centre.as_py()) for item, centre in zip(items, centres))
        return pa.array(
            [bool(centre and metric.in_core(item, centre)) for item, centre in pairs]
        )

    uniform = F.pmod(F.xxhash64("group", "id"), 1 << 52) / (1 << 52)
    sample = members.filter(
        uniform * F.col("group_load") < CENTRE_SAMPLE_FRACTION
    ).select("group", "item")
    centres = sample.groupBy("group").applyInArrow(
        compute_centre, "group long, centre binary"
    )
    with_centre = lookup_join(
        members, "group", Materialized(centres).rows, "group", "left"
    )
    is_core = F.arrow_udf(is_near_centre, "boolean")("item", "centre")
    return Materialized(with_centre.withColumn("core", is_core).drop("centre")).rows


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Add each member's ``own`` tile index and its group's statistics. Rim tiles come first."""
    is_core = F.col("core")
    group_stats = members.groupBy("group").agg(
        F.ceil(sum_or_zero("load", ~is_core)).alias("rim_tiles"),
        F.ceil(sum_or_zero("load", is_core)).alias("core_tiles"),
        sum_or_zero("weight", is_core).alias("core_weight"),
        F.min(F.when(is_core, F.col("id"))).alias("core_root"),
    )
    tile_expr = (
        "if(core, rim_tiles, 0) + pmod(xxhash64(id), if(core, core_tiles, rim_tiles))"
    )
    with_stats = lookup_join(
        members, "group", Materialized(group_stats).rows, "group", "inner"
    )
    return with_stats.withColumn("own", F.expr(tile_expr))


def _compare_tiles(members: DataFrame, metric: Metric) -> DataFrame:
    """Count the links between each pair of tiles given by the ``own`` and ``facing`` columns."""

    def compare_tile_pairs(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, weights, own_tile, low_tile, high_tile = (
            batch[name].to_numpy() for name in ("id", "weight", "own", "low", "high")
        )
        links, roots = np.zeros_like(ids), ids.copy()
        for start, stop in pairwise(offsets):
            rows = slice(start, stop)
            left, right = (
                np.flatnonzero(own_tile[rows] == side[start])
                for side in (low_tile, high_tile)
            )
            if not len(left) or not len(right):
                continue
            items = batch["item"][rows].to_numpy(False)
            adjacency = metric.linked(items[left], items[right]) & (
                left[:, None] != right
            )
            links[start + left] = adjacency @ weights[start + right]
            links[start + right] = weights[start + left] @ adjacency
            src, dst = np.nonzero(adjacency)
            roots[rows] = min_component_ids(ids[rows], left[src], right[dst])
        yield pa.record_batch(
            {"id": ids, "links": links, "root": roots, "tiled": batch["tiled"]}
        )

    tile_pairs = members.selectExpr(
        "*", "least(own, facing) AS low", "greatest(own, facing) AS high"
    )
    schema = "id long, links long, root long, tiled boolean"
    return map_groups(tile_pairs, ["group", "low", "high"], compare_tile_pairs, schema)
