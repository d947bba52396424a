"""Shingle (word n-gram) sets, MinHash signatures and Jaccard similarity."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fallowkeep.llm import batches

SIGNATURE_SIZE = 128
SUMMARY_SCHEMA = "digest binary, signature binary, sketch binary"
# Sized so that a batch stays in the CPU cache while every hash function is applied to it.
MAX_BATCH_SHINGLES = 1 << 15
MAX_MATRIX_COLUMNS = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = batches.split_words(texts)
    word_hashes = batches.hash_words(words)
    shingle_hashes = batches.hash_windows(word_hashes, shingle_size)

    def build_set(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_size:
            return batches.hash_windows(word_hashes[start:stop], max(stop - start, 1))
        sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [build_set(start, stop) for start, stop in pairwise(words.bounds.tolist())]


def compute_minhash_summaries(
    texts: pa.Array, shingle_size: int, seed: int
) -> pa.StructArray:
    """Compute a ``SUMMARY_SCHEMA`` struct for each text. Every text must have at least one word.

    ``digest`` is identical for identical shingle sets. ``signature`` stores four bytes of each
    MinHash value, and ``sketch`` stores one byte of each.
    """
    shingle_sets = build_shingle_sets(texts, shingle_size)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 64, SIGNATURE_SIZE, np.uint64) | 1
    )
    min_hashes = np.empty((len(shingle_sets), SIGNATURE_SIZE), np.uint64)
    for chunk in batches.chunk_by_size(sizes, MAX_BATCH_SHINGLES):
        shingles, starts = (
            np.concatenate(shingle_sets[chunk]),
            batches.sizes_to_offsets(sizes[chunk])[:-1],
        )
        for i, multiplier in enumerate(multipliers):
            min_hashes[chunk, i] = np.minimum.reduceat(shingles * multiplier, starts)
    columns = {
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": [row.tobytes() for row in min_hashes.astype(np.uint32)],
        "sketch": [row.tobytes() for row in min_hashes.astype(np.uint8)],
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


class JaccardMetric:
    """Match serialized shingle sets whose Jaccard similarity is at least ``threshold``."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold.

        Intersection sizes are products of incidence matrices over the shingles on both sides.
        """
        (left_shingles, left_offsets), (right_shingles, right_offsets) = _flatten_sets(
            left
        ), _flatten_sets(right)
        shared = np.intersect1d(
            _sorted_unique(left_shingles),
            _sorted_unique(right_shingles),
            assume_unique=True,
        )
        intersection_sizes = np.zeros((len(left), len(right)))
        matrices = _incidence_matrices(
            left_shingles, left_offsets, shared
        ), _incidence_matrices(right_shingles, right_offsets, shared)
        for left_matrix, right_matrix in zip(*matrices, strict=True):
            intersection_sizes += left_matrix @ right_matrix.T
        union_sizes = (
            np.diff(left_offsets)[:, None] + np.diff(right_offsets) - intersection_sizes
        )
        return intersection_sizes / union_sizes >= self.threshold

    def centre(self, items: Sequence[bytes]) -> bytes:
        """Return the shingles that appear in more than half of the sets."""
        shingles, counts = np.unique_counts(_flatten_sets(items)[0])
        return np.sort(shingles[2 * counts > len(items)]).tobytes()

    def in_core(self, item: bytes, centre: bytes) -> bool:
        """Return whether ``item`` is within half the maximum Jaccard distance of ``centre``.

        By the triangle inequality, any two such items meet the similarity threshold.
        """
        item_shingles = np.frombuffer(item, np.uint64)
        centre_shingles = np.frombuffer(centre, np.uint64)
        num_shared = len(
            np.intersect1d(item_shingles, centre_shingles, assume_unique=True)
        )
        return (
            num_shared / (len(item_shingles) + len(centre_shingles) - num_shared)
            > (1 + self.threshold) / 2 + 1e-9
        )


def _flatten_sets(shingle_sets: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = batches.sizes_to_offsets(
        np.array([len(item) // 8 for item in shingle_sets])
    )
    return np.frombuffer(b"".join(shingle_sets), np.uint64), offsets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[batches.run_offsets(sorted_values)[:-1]]


def _incidence_matrices(
    shingles: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sets' incidence matrix over the sorted ``vocabulary``, in chunks of bounded width."""
    if not len(vocabulary):
        return
    col_indices = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
    in_vocabulary = vocabulary[col_indices] == shingles
    row_indices = batches.owners(offsets)[in_vocabulary]
    col_indices = col_indices[in_vocabulary]
    for start in range(0, len(vocabulary), MAX_MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(offsets) - 1, min(MAX_MATRIX_COLUMNS, len(vocabulary) - start)),
            np.float32,
        )
        in_chunk = (start <= col_indices) & (col_indices < start + MAX_MATRIX_COLUMNS)
        matrix[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        yield matrix
