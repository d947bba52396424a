"""Vectorized helpers for the Arrow batches that Spark passes to Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in chunks.
CHUNK_BYTES = 3 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``n`` has ``vocabulary[codes[bounds[n]:bounds[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by less than their last item."""
    return [
        slice(*ends)
        for ends in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Decorate a task so that Arrow and NumPy share an allocator and reuse each other's freed memory.

    Unused memory is released to the OS afterwards, because a Python worker outlives its task.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()
            system_pool.release_unused()

    return wrapper


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. It must return one value per text."""

    @frugal
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[chunk]) for chunk in chunk_texts(texts))

    return F.arrow_udf(map_chunks, result_type)(text.cast("string"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by integer ``keys`` and call ``func`` with complete groups and their offsets.

    Group sizes must be bounded. Each call receives many groups, which amortizes the overhead when
    most groups are tiny.
    """

    @frugal
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending_group = batch.take(np.arange(offsets[-1], len(batch)))
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each word, in order."""
    distinct_words = words.vocabulary.cast(pa.large_binary()).to_numpy(False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.codes
    ]


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned ``values``."""
    num_windows = max(len(values) - width + 1, 0)
    # The multipliers and shifts come from the SplitMix64 generator.
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_windows]
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    return hashes


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component.

    The edge endpoints ``src`` and ``dst`` are indices into ``ids``.
    """
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def spanning_edges(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest of the graph, with at most one (``id``, ``root``) edge per id."""
    roots = min_component_ids(ids, src, dst)
    return pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})
