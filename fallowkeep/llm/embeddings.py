"""Find near-duplicate embeddings using sorted random projections (Charikar, 2002).

Each pass hashes every vector against 64 random hyperplanes, sorts the vectors by hash, and compares
each one with a sliding window of its successors. Vectors with the same hash prefix form a *run*. In
dense regions a run can exceed the window, in which case the whole run is compared. A pair with the
same prefix is therefore always compared, however many other vectors sort between them.

Verified pairs from all passes are merged into connected components, and links are then counted
exactly within each component.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from math import acos, ceil, cos, inf, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import is_true, named
from fallowkeep.llm.batches import map_groups, spanning_edges
from fallowkeep.llm.links import TileSize, count_neighbours, lowest_connected
from fallowkeep.llm.rows import (
    integer_id,
    deduplicate_by_id,
    restored,
    to_working_frame,
    join_results,
)
from fallowkeep.llm.scans import prefix_scan
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, read_together, settled

HASH_BITS = 64
# Each sorted pass is split into blocks of this many windows. Adjacent blocks overlap by one window.
WINDOWS_PER_BLOCK = 4


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """Similarity threshold and tuning parameters for the random projection search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Minimum probability of finding an isolated pair at the threshold, regardless of how
            the other vectors are distributed. Determines the number of passes, which grows slowly
            with the number of vectors.
        window: Minimum number of successors each vector is compared with in a pass.
        passes_at_once: Maximum number of passes whose vectors are shuffled at the same time.
        seed: Random seed for the hyperplanes.
    """

    threshold: float = 0.95
    recall: float = 0.999
    window: int = 128
    passes_at_once: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "expected a threshold and a recall between 0 and 1, and a window"
            )

    def run_bits(self, vectors: int) -> int:
        """Return the hash prefix length, in bits, at which an average run fits in the window."""
        return max(ceil(log2(max(vectors, 1) / self.window)), 1)

    def passes(self, vectors: int) -> int:
        """Return the number of passes needed to reach the target recall.

        A pair in the same run is always compared, and its angle determines how likely that is.
        """
        collision_prob = (1 - acos(self.threshold) / pi) ** self.run_bits(vectors)
        return ceil(log(1 - self.recall) / log(1 - collision_prob))


class CosineMetric:
    """Double-precision cosine similarity for equal-length vectors stored as ``dtype`` bytes."""

    def __init__(self, threshold: float, dtype: type) -> None:
        self.threshold, self.dtype = threshold, dtype

    def directions(self, items: Sequence[bytes]) -> np.ndarray:
        """Return unit vectors. Prescaling by a power of two is exact and prevents overflow."""
        vectors = (
            np.frombuffer(b"".join(items), self.dtype)
            .reshape(len(items), -1)
            .astype(float)
        )
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose cosine similarity meets the threshold."""
        return self.directions(left) @ self.directions(right).T >= self.threshold

    def centre(self, items: Sequence[bytes]) -> bytes:
        """Return the mean direction, falling back to the first item if the mean is zero."""
        mean = self.directions(items).mean(axis=0).astype(self.dtype)
        return mean.tobytes() if mean.any() else items[0]

    def in_core(self, item: bytes, centre: bytes) -> bool:
        """Return whether ``item`` is within half the threshold angle of ``centre``.

        Angular distance obeys the triangle inequality, so any two such items are linked.
        """
        item_unit, centre_unit = self.directions([item, centre])
        return item_unit @ centre_unit > cos(acos(self.threshold) / 2) + 1e-9


def find_near_duplicates(
    rows: DataFrame,
    search: ProjectionSearchConfig = ProjectionSearchConfig(),
    id: str = "vec_id",
    vector: str = "embedding",
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Annotate each row with its near-duplicate cluster, based on cosine similarity.

    Adds ``n_links``, the number of other vectors directly linked to the row; ``component_id``, the
    lowest id in its connected component; and ``kept``, which is true for the row with that id.
    Every link meets the search threshold.

    Vectors of different lengths are never linked. Rows with a null id, or whose vector is null,
    empty, all zeros or contains a null or non-finite element, have no links and are kept. Rows with
    the same id are deduplicated: only the one with the lowest vector is used and returned.
    """
    is_float32 = rows.select(named(vector)).dtypes[0][1] == "array<float>"
    vector_col = named(vector) if is_float32 else named(vector).cast("array<double>")
    working_df = deduplicate_by_id(
        to_working_frame(rows, id=integer_id(rows, id), vector=vector_col), "vector"
    )
    valid_df = working_df.filter(
        F.col("id").isNotNull() & _is_finite_nonzero(F.col("vector"))
    )
    metric = CosineMetric(search.threshold, np.float32 if is_float32 else np.float64)
    joined = join_results(working_df, _cluster_vectors(valid_df, metric, search, tile))
    component_id = F.coalesce("group", "id")
    output_cols = {
        "n_links": F.coalesce("links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("id")),
    }
    return restored(joined, rows, output_cols)


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: is_true(F.abs(value) < inf))
    return all_finite & F.exists(vector, lambda value: value != 0)


@settled
def _cluster_vectors(
    rows: DataFrame,
    metric: CosineMetric,
    search: ProjectionSearchConfig,
    tile: TileSize,
) -> DataFrame:
    """Return each linked ``id``, its ``links`` count and its component's lowest id as ``group``."""

    def to_bytes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [values.tobytes() for values in vectors.to_numpy(False)], pa.binary()
        )

    item = F.arrow_udf(to_bytes, "binary")("vector")
    vectors = Materialized(rows.select("id", item.alias("item")))
    passes = search.passes(vectors.count)
    ranks = _ranks(
        vectors.rows, metric, passes, search.run_bits(vectors.count), search.seed
    )
    run_lengths = ranks.groupBy("run").count()
    long_runs = Materialized(
        run_lengths.filter(F.col("count") > search.window + 1).select("run")
    )
    verified_edges = []
    for pass_batch in batched(range(passes), search.passes_at_once):
        batch_ranks = ranks.filter(F.col("pass").isin(*pass_batch))
        edges = _find_window_edges(
            batch_ranks.drop("run"), vectors.rows, metric, search.window
        )
        if long_runs.count:
            long_run_ranks = lookup_join(
                batch_ranks, "run", long_runs.rows, "run", "left_semi"
            )
            edges = edges.unionByName(
                _find_run_edges(long_run_ranks, vectors.rows, metric, tile)
            )
        verified_edges.append(Materialized(edges))
    components = lowest_connected(read_together(verified_edges)).toDF("id", "group")
    members = Materialized(components.join(vectors.rows, "id")).rows
    neighbour_counts = count_neighbours(
        members.withColumn("weight", F.expr("1L")), metric, tile
    )
    return (
        neighbour_counts.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )


@settled
def _ranks(
    vectors: DataFrame, metric: CosineMetric, passes: int, run_bits: int, seed: int
) -> DataFrame:
    """Compute the ``rank`` and ``run`` of each ``id`` in each ``pass``.

    Ties are broken by id, so a large group of duplicates is spread across tasks.
    """

    def compute_hash_keys(items: pa.Array) -> pa.Array:
        sizes = pc.binary_length(items).to_numpy()
        keys = np.empty((len(items), passes), np.int64)
        for size in np.unique(sizes):
            unit_vectors = metric.directions(items.filter(sizes == size).to_pylist())
            for pass_idx in range(passes):
                rng = np.random.default_rng([seed, pass_idx])
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], HASH_BITS))
                    > 0
                )
                keys[sizes == size, pass_idx] = np.packbits(sign_bits, axis=1).view(
                    ">i8"
                )[:, 0]
        return pa.ListArray.from_arrays(
            np.arange(len(items) + 1) * passes, keys.ravel()
        )

    keys = F.arrow_udf(compute_hash_keys, "array<long>")("item")
    hashed = Materialized(
        vectors.select("id", F.length("item").alias("size"), keys.alias("keys"))
    )
    exploded = hashed.rows.selectExpr(
        "id", "size", "1 AS one", "posexplode(keys) AS (pass, key)"
    )
    ranked = prefix_scan(
        exploded, ["size", "key", "id"], within="pass", rank=(F.sum, "one")
    )
    run = F.xxhash64("pass", "size", F.shiftright("key", HASH_BITS - run_bits))
    return ranked.select("pass", "rank", "id", run.alias("run"))


@settled
def _find_run_edges(
    ranks: DataFrame, vectors: DataFrame, metric: CosineMetric, tile: TileSize
) -> DataFrame:
    """Return (``id``, ``root``) edges connecting all similar vectors in a run of any length."""
    members = Materialized(
        ranks.join(vectors, "id").selectExpr("id", "run AS group", "item")
    ).rows
    neighbour_counts = count_neighbours(
        members.withColumn("weight", F.expr("1L")), metric, tile
    )
    return neighbour_counts.filter("id != root").select("id", "root")


def _find_window_edges(
    ranks: DataFrame, vectors: DataFrame, metric: CosineMetric, window: int
) -> DataFrame:
    """Return (``id``, ``root``) edges connecting all similar vectors within ``window`` ranks."""

    def compare_blocks(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(offsets):
            block = batch[start:stop]
            items = block["item"].to_numpy(False)
            block_ranks = block["rank"].to_numpy()
            src, dst = np.nonzero(metric.linked(items, items))
            rank_diffs = block_ranks[dst] - block_ranks[src]
            in_window = (rank_diffs > 0) & (rank_diffs <= window)
            yield spanning_edges(block["id"].to_numpy(), src[in_window], dst[in_window])

    block_size = WINDOWS_PER_BLOCK * window
    block_ids = F.expr(
        f"sequence(greatest(rank - {window}, 0) div {block_size}, rank div {block_size})"
    )
    with_blocks = ranks.join(vectors, "id").select(
        "*", F.length("item").alias("size"), F.explode(block_ids).alias("block")
    )
    return map_groups(
        with_blocks, ["pass", "block", "size"], compare_blocks, "id long, root long"
    )
