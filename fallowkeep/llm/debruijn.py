"""Build the compacted de Bruijn graph of the repeated text in a corpus.

Each k-mer (a window of k words) is an edge from its first k - 1 words to its last k - 1, and a
document is a path through the graph. An edge is identified by its *source coordinates*: the
document and position of its first occurrence. Edges that occur only once are discarded.

A passage that repeats earlier text is a *walk* along edges with consecutive coordinates. The graph
of repeated edges branches or ends exactly where a walk enters or leaves such a run, at a
*junction*. The nonbranching path between two junctions is a *unitig*. All of its edges occur in the
same passages, so the unitig can represent them all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.llm import batches
from fallowkeep.llm.packed import BLOCKS_SCHEMA, PackedShuffle
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized

PATHS_SCHEMA = "id long, start long, edges long, source long, source_start long"
# Bin size, in source positions, for the range join of walks to unitigs. Bounds the matches per row.
STRETCH = 256

# Field indices of an edge occurrence. HOME identifies the document chunk it came from.
FIELDS = KEY, HOME, ID, START, SOURCE, SOURCE_START = range(6)
UNKNOWN = -1


@dataclass(frozen=True)
class EdgeShuffleConfig:
    """Tuning parameters for the edge shuffle.

    Attributes:
        group_bytes: Approximate bytes of text whose edges a task holds in memory at a time.
        fan_out: Number of groups a single shuffle splits a task's edges into.
        fingerprint_bits: Width of the hash used to match edges.
    """

    group_bytes: int = 4 << 20
    fan_out: int = 1024
    fingerprint_bits: int = 63


def find_duplicate_unitigs(
    texts: DataFrame, k: int, config: EdgeShuffleConfig
) -> DataFrame:
    """Return every occurrence of each unitig in ``texts`` other than the first.

    Each row has the occurrence's ``id`` and ``start``, its number of ``edges``, and the unitig's
    ``source`` and ``source_start``. Edges are matched by fingerprint, so false positives are
    possible but false negatives are not. ``texts`` must have a unique ``id`` and return its rows in
    the same order whenever a partition is recomputed.
    """
    walks = Materialized(_build_walks(texts, k, config)).rows
    bins_expr = f"sequence(source_start div {STRETCH}, (source_start + edges - 1) div {STRETCH})"
    binned_walks = walks.withColumn("stretch", F.explode(F.expr(bins_expr))).selectExpr(
        "id",
        "start - source_start AS shift",
        "source AS walked",
        "source_start AS entered",
        "source_start + edges AS gone",
        "xxhash64(source, stretch) AS stretch",
    )
    unitigs = _build_unitigs(walks).withColumn(
        "stretch", F.expr(f"xxhash64(source, source_start div {STRETCH})")
    )
    return (
        lookup_join(
            binned_walks, "stretch", Materialized(unitigs).rows, "stretch", "inner"
        )
        .filter("source = walked AND entered <= source_start AND source_start < gone")
        .selectExpr(
            "id", "source_start + shift AS start", "edges", "source", "source_start"
        )
    )


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Pair each junction that has an outgoing walk with the next junction in the same source."""
    endpoints = walks.selectExpr(
        "source", "stack(2, source_start, 1, source_start + edges, -1) AS (at, change)"
    )
    source_window = Window.partitionBy("source").orderBy("at")
    junctions = (
        endpoints.groupBy("source", "at")
        .agg(F.sum("change").alias("entering"))
        .withColumn("onward", F.sum("entering").over(source_window))
        .withColumn("number", F.row_number().over(source_window))
    )
    starts = junctions.filter("onward > 0").selectExpr(
        "source", "at AS source_start", "number"
    )
    stops = junctions.selectExpr("source", "at AS stop", "number - 1 AS number")
    return starts.join(stops, ["source", "number"]).selectExpr(
        "source", "source_start", "stop - source_start AS edges"
    )


def _build_walks(texts: DataFrame, k: int, config: EdgeShuffleConfig) -> DataFrame:
    """Shuffle edges by key to find their sources, then regroup the repeats by chunk into walks."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_groups = ceil(total_bytes / config.group_bytes)
    key_shuffle = PackedShuffle(
        len(FIELDS), lambda edges: edges[KEY] % num_groups, num_groups, config.fan_out
    )
    chunk_shuffle = PackedShuffle(
        len(FIELDS), lambda edges: edges[HOME], num_groups, config.fan_out
    )

    @batches.frugal
    def emit_edges(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for chunk in batches.chunk_texts(batch["text"]):
                edges = _extract_kmer_edges(batch[chunk], k, config.fingerprint_bits)
                # Look up each distinct edge only once per chunk to avoid hot keys. Its other
                # occurrences are rekeyed so they pass through the shuffle evenly distributed.
                duplicate_idx = _assign_edge_sources(edges)
                edges[KEY, duplicate_idx] = (
                    edges[HOME, duplicate_idx] + duplicate_idx // STRETCH
                )
                yield from key_shuffle.send(edges)

    def resolve_sources(edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        _assign_edge_sources(edges)
        repeated = edges.compress(edges[SOURCE_START] != UNKNOWN, axis=1)
        repeated[KEY] = 0
        return chunk_shuffle.send(repeated)

    edge_blocks = texts.select("id", "text").mapInArrow(emit_edges, BLOCKS_SCHEMA)
    return chunk_shuffle.receive(
        key_shuffle.receive(edge_blocks, resolve_sources, BLOCKS_SCHEMA),
        _chain_edges,
        PATHS_SCHEMA,
    )


def _extract_kmer_edges(
    docs: pa.RecordBatch, k: int, fingerprint_bits: int
) -> np.ndarray:
    """Return one edge record per k-mer in a chunk of documents."""
    ids = docs["id"].to_numpy()
    words = batches.split_words(docs["text"])
    counts = np.maximum(np.diff(words.bounds) - k + 1, 0)
    hashes = batches.hash_windows(batches.hash_words(words), k)
    edges = np.zeros((len(FIELDS), counts.sum()), np.int64)
    edges[KEY] = hashes[batches.concat_ranges(words.bounds[:-1], counts)] >> np.uint64(
        64 - fingerprint_bits
    )
    edges[HOME] = batches.hash_windows(ids[:1].view(np.uint64), 1) >> np.uint64(16)
    edges[ID] = np.repeat(ids, counts)
    edges[START] = batches.concat_ranges(np.zeros_like(counts), counts)
    edges[SOURCE_START] = UNKNOWN
    return edges


def _assign_edge_sources(edges: np.ndarray) -> np.ndarray:
    """Point unresolved duplicates at their key's first occurrence in place; return the indices."""
    unresolved = np.flatnonzero(edges[SOURCE_START] == UNKNOWN)
    by_key = unresolved[np.argsort(edges[KEY, unresolved])]
    sizes = np.diff(batches.run_offsets(edges[KEY, by_key]))
    repeated = by_key[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    repeated = repeated[
        np.lexsort((edges[START, repeated], edges[ID, repeated], edges[KEY, repeated]))
    ]
    first_idx = np.repeat(repeated[batches.sizes_to_offsets(sizes)[:-1]], sizes)
    duplicate_idx = repeated[repeated != first_idx]
    first_idx = first_idx[repeated != first_idx]
    edges[SOURCE, duplicate_idx], edges[SOURCE_START, duplicate_idx] = (
        edges[ID, first_idx],
        edges[START, first_idx],
    )
    return duplicate_idx


def _chain_edges(edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge a chunk's consecutive repeated edges into walks."""
    order = np.lexsort((edges[START], edges[ID]))
    ids, starts, sources, source_starts = edges[ID:].take(order, axis=1)

    # An edge that points to the first occurrence in its chunk inherits that occurrence's source.
    doc_ids = np.unique(ids)
    position_keys = np.searchsorted(doc_ids, ids) << 32 | starts
    source_keys = np.searchsorted(doc_ids, sources) << 32 | source_starts
    parent_idx = np.minimum(np.searchsorted(position_keys, source_keys), len(ids) - 1)
    is_indirect = (ids[parent_idx] == sources) & (starts[parent_idx] == source_starts)
    parent_idx = np.where(is_indirect, parent_idx, np.arange(len(ids)))
    sources = sources[parent_idx]
    source_starts = source_starts[parent_idx]

    row_idx = np.arange(len(ids))
    offsets = batches.run_offsets(
        ids, starts - row_idx, sources, source_starts - row_idx
    )
    first_idx = offsets[:-1]
    yield pa.record_batch(
        {
            "id": ids[first_idx],
            "start": starts[first_idx],
            "edges": np.diff(offsets),
            "source": sources[first_idx],
            "source_start": source_starts[first_idx],
        }
    )
