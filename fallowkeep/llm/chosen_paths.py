"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold positions of the MinHash
signature and, for each position, partitions its sets by their shingle there. On average, two
similar sets share at least one child bucket, while dissimilar sets separate quickly. Small buckets
are compared by brute force, large ones are split again, and runs are added until the target recall
is reached.

Near-duplicates rarely separate, so each large bucket is first compared with its consensus sketch.
Members close to the consensus are not split further. Instead they are linked to each other and to
every member that could be similar to them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.llm import batches
from fallowkeep.llm.shingles import SIGNATURE_SIZE
from fallowkeep.llm.words import let
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, read_together, settled

# Tree depth assumed when planning the first runs. Deeper trees are compensated with extra runs.
EXPECTED_DEPTH = 4
# Fraction of the false-negative budget allocated to comparing sketches instead of full sets.
SKETCH_MISS_RATE = 0.1
# Approximate number of members sampled to compute a large bucket's consensus sketch.
CONSENSUS_SAMPLE_SIZE = 12
MAX_BATCH_PAIRS = 1 << 20


@dataclass(frozen=True)
class PathSearchConfig:
    """Similarity threshold and tuning parameters for the Chosen Path search.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to be linked.
        recall: Probability of finding a pair that is exactly at the threshold and in the deepest
            buckets. Recall is higher for all other pairs.
        bucket_limit: Maximum bucket size for brute-force comparison.
        seed: Random seed for the hash functions and paths.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.25 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.bucket_limit > 1
        ):
            raise ValueError(
                "needs a threshold from 0.25 to 1, a recall below 1, a limit above 1"
            )

    @property
    def max_distance(self) -> int:
        """Maximum plausible Hamming distance between the sketches of two similar sets."""
        tail_probs = 1 - np.cumsum(self._distance_odds())
        return int(np.argmax(tail_probs <= SKETCH_MISS_RATE * (1 - self.recall)))

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold shares a full path in any run."""
        match_prob = 1 - np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        num_splits, extra_split_prob = divmod(1 / self.threshold, 1)
        miss_probs = [np.zeros(SIGNATURE_SIZE + 1)]
        for _ in range(max(depths, default=0)):
            branch_miss = 1 - match_prob * (1 - miss_probs[-1])
            miss_probs.append(
                branch_miss**num_splits
                * (1 - extra_split_prob + extra_split_prob * branch_miss)
            )
        hit_prob = 1 - np.prod([miss_probs[depth] for depth in depths], axis=0)
        return float((self._distance_odds() * hit_prob)[: self.max_distance + 1].sum())

    def _distance_odds(self) -> np.ndarray:
        match_prob, size = self.threshold, SIGNATURE_SIZE
        pmf = (
            comb(size, n) * (1 - match_prob) ** n * match_prob ** (size - n)
            for n in range(size + 1)
        )
        return np.fromiter(pmf, float)


def find_candidate_edges(sets: DataFrame, search: PathSearchConfig) -> DataFrame:
    """Return (``id``, ``root``) edges connecting all similar sets, plus some near the threshold.

    Args:
        sets: A materialized DataFrame with ``id``, ``signature`` and ``sketch`` columns.
    """
    depths: dict[int, int] = {}
    edges = None
    while search.recall_after(completed := list(depths.values())) < search.recall:
        planned = [max(completed, default=EXPECTED_DEPTH)]
        while search.recall_after(completed + planned) < search.recall:
            planned.append(planned[0])
        new_edges = _run_searches(
            sets, range(len(completed), len(completed) + len(planned)), search, depths
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
    return edges


@settled
def _run_searches(
    sets: DataFrame, runs: range, search: PathSearchConfig, depths: dict[int, int]
) -> DataFrame:
    """Execute several runs together and return their edges. Records run depths in ``depths``."""
    cluster_radius = int((1 - search.threshold) * SIGNATURE_SIZE)
    members = _initial_split(sets, runs, search)
    levels = []
    depths.update(dict.fromkeys(runs, 1))
    while (large_buckets := _find_large_buckets(members, search.bucket_limit)).count:
        levels.append(
            Materialized(_with_consensus_distance(members, large_buckets.rows))
        )
        remaining = (
            levels[-1].rows.filter(F.col("distance") > cluster_radius).drop("distance")
        )
        members = _split_buckets(remaining, "sketch", 1, search)
        (active_runs,) = large_buckets.rows.agg(F.collect_set("run")).first()
        depths.update(dict.fromkeys(active_runs, len(levels) + 1))
    if not levels:
        return _brute_force_edges(members, search.max_distance).distinct()

    all_levels = read_together(levels)
    small_bucket_members = members.unionByName(
        all_levels.filter("distance IS NULL").drop("distance")
    )
    cluster_edges = _link_dense_clusters(
        all_levels.filter("distance IS NOT NULL"), cluster_radius, search.max_distance
    )
    return (
        _brute_force_edges(small_bucket_members, search.max_distance)
        .unionByName(cluster_edges)
        .distinct()
    )


def _initial_split(sets: DataFrame, runs: range, search: PathSearchConfig) -> DataFrame:
    """Split the root buckets. Most sets become singletons, dropped before joining the sketches."""
    roots = sets.select("id", "signature", F.explode(F.lit(list(runs))).alias("run"))
    roots = roots.withColumn("path", F.xxhash64(F.lit(search.seed), "run"))
    members = Materialized(
        _split_buckets(roots, "signature", 4, search).drop("signature")
    ).rows
    shared_paths = Materialized(
        members.groupBy("path").count().filter("count > 1").select("path")
    ).rows
    candidates = lookup_join(members, "path", shared_paths, "path", "left_semi")
    return Materialized(candidates.join(sets.select("id", "sketch"), "id")).rows


def _split_buckets(
    members: DataFrame, signature_col: str, width: int, search: PathSearchConfig
) -> DataFrame:
    """Extend each ``path`` with the ``width``-byte shingle at each position it samples."""
    uniform = F.pmod(F.xxhash64("path"), 1 << 20) / (1 << 20)
    splits = F.sequence(F.lit(1), F.floor(1 / search.threshold + uniform))
    position = F.pmod(F.xxhash64("path", "split"), SIGNATURE_SIZE).cast("int")
    shingle = F.substring(signature_col, position * width + 1, width)
    return (
        members.withColumn("split", F.explode(splits))
        .withColumn("path", F.xxhash64("path", "split", shingle))
        .drop("split")
    )


def _find_large_buckets(members: DataFrame, limit: int) -> Materialized:
    buckets = members.groupBy("path", "run").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    return Materialized(buckets.filter(F.col("size") > limit))


def _with_consensus_distance(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Add the Hamming ``distance`` to the bucket's consensus sketch, or null for small buckets.

    The sample only affects performance: any sketch could be the centre without losing an edge.
    """
    positions = F.sequence(F.lit(1), F.lit(SIGNATURE_SIZE))
    is_sampled = (F.pmod(F.xxhash64("path", "id"), "size") < CONSENSUS_SAMPLE_SIZE) | (
        F.col("id") == F.col("first")
    )

    def append_mode(acc: Column, position: Column) -> Column:
        sampled_bytes = F.transform(
            "voters", lambda sketch: F.substring(sketch, position, 1)
        )
        return F.concat(acc, let(sampled_bytes, _array_mode))

    def differs_at(position: Column) -> Column:
        return F.substring("sketch", position, 1) != F.substring("centre", position, 1)

    consensus = (
        lookup_join(members, "path", large_buckets.drop("run"), "path", "inner")
        .filter(is_sampled)
        .groupBy("path")
        .agg(F.collect_list("sketch").alias("voters"))
        .select("path", F.aggregate(positions, F.lit(b""), append_mode).alias("centre"))
    )
    distance = F.when(
        F.col("centre").isNotNull(), F.size(F.filter(positions, differs_at))
    )
    with_centre = lookup_join(
        members, "path", Materialized(consensus).rows, "path", "left"
    )
    return with_centre.select(*members.columns, distance.alias("distance"))


def _array_mode(values: Column) -> Column:
    def with_frequency(value: Column) -> Column:
        frequency = F.size(F.filter(values, lambda other: other == value))
        return F.struct(frequency, value.alias("value"))

    return F.array_max(F.transform(values, with_frequency)).value


def _link_dense_clusters(
    members: DataFrame, cluster_radius: int, max_distance: int
) -> DataFrame:
    """Link the members near each consensus, plus any within the triangle inequality bound."""
    clusters = (
        members.filter(F.col("distance") <= cluster_radius)
        .groupBy("path")
        .agg(
            (F.max("distance") + max_distance).alias("reach"), F.min("id").alias("root")
        )
    )
    joined = lookup_join(members, "path", Materialized(clusters).rows, "path", "inner")
    return joined.filter("distance <= reach").select("id", "root")


def _brute_force_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Compare all sketch pairs in each small bucket and return spanning edges for the matches."""

    def compare_buckets(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunk_by_size(np.diff(offsets) ** 2, MAX_BATCH_PAIRS):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield _link_similar_sketches(
                batch[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
                max_distance,
            )

    buckets = members.select("path", "id", "sketch")
    return batches.map_groups(buckets, ["path"], compare_buckets, "id long, root long")


def _link_similar_sketches(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link similar sketches by comparing rows ``lag`` apart, vectorized across all buckets."""
    sketches = np.frombuffer(b"".join(batch["sketch"].to_numpy(False)), np.uint8)
    sketches = sketches.reshape(-1, SIGNATURE_SIZE)
    sizes = np.diff(offsets)
    rows = np.arange(len(batch))
    bucket_ends = np.repeat(offsets[1:], sizes)
    src, dst = [rows[:0]], [rows[:0]]
    for lag in range(1, sizes.max()):
        rows = rows[rows + lag < bucket_ends[rows]]
        mismatches = (sketches[rows] != sketches[rows + lag]).view(np.uint64)
        src.append(
            rows[
                np.bitwise_count(mismatches).sum(axis=1, dtype=np.uint8) <= max_distance
            ]
        )
        dst.append(src[-1] + lag)
    return batches.spanning_edges(
        batch["id"].to_numpy(), np.hstack(src), np.hstack(dst)
    )
