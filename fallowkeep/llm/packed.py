"""Shuffle large numbers of small records as compressed blocks.

One Spark row per record would cost several times the record's size. Instead, *records* are the
columns of an int64 matrix, and each task packs its records for a group into one binary value. When
there are so many groups that blocks would hold only a few records, the shuffle runs in multiple
stages, as in a radix sort.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fallowkeep.llm.batches import map_groups, run_offsets

BLOCKS_SCHEMA = "address long, block binary"


class PackedShuffle:
    """Shuffle records so that those with the same group id are processed together.

    Args:
        num_fields: Number of values per record.
        partitioner: Maps records to group ids, evenly distributed modulo ``num_groups``.
        num_groups: Approximate number of groups.
        fan_out: Maximum number of addresses that one shuffle stage splits its records across.
    """

    def __init__(
        self,
        num_fields: int,
        partitioner: Callable[[np.ndarray], np.ndarray],
        num_groups: int,
        fan_out: int,
    ) -> None:
        self._fields = num_fields
        self._group_of = partitioner
        self._groups = num_groups
        self._strides = [1]
        while self._strides[0] * fan_out < num_groups:
            self._strides.insert(0, self._strides[0] * fan_out)

    def send(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pack ``records`` into first-stage ``BLOCKS_SCHEMA`` batches. Call this inside a task."""
        return self._blocks(records, self._strides[0])

    def receive(
        self,
        blocks_df: DataFrame,
        func: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks produced by ``send`` and apply ``func`` to each group's records."""
        for stride in self._strides[1:]:
            blocks_df = self._gather(
                blocks_df,
                lambda records, stride=stride: self._blocks(records, stride),
                BLOCKS_SCHEMA,
            )
        return self._gather(blocks_df, func, schema)

    def _gather(self, blocks_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_groups(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for start, stop in pairwise(offsets):
                blocks = batch["block"][start:stop].to_pylist()
                yield from func(
                    np.hstack([_unpack(block, self._fields) for block in blocks])
                )

        return map_groups(blocks_df, ["address"], process_groups, schema)

    def _blocks(self, records: np.ndarray, stride: int) -> Iterator[pa.RecordBatch]:
        """Pack one block per ``stride`` groups, salting its address with the partition id."""
        if not records.size:
            return
        addresses = self._group_of(records)
        if stride > 1:
            salt = TaskContext.get().partitionId() % stride
            addresses = addresses % self._groups // stride * stride + salt
        # Downcast the sort keys: NumPy radix-sorts narrow integers, which is several times faster.
        sort_keys = addresses - addresses.min()
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max())), kind="stable"
        )
        offsets = run_offsets(addresses[order])
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            _pack(records.take(order[start:stop], axis=1), compressor)
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"address": addresses[order[offsets[:-1]]], "block": blocks}
        )


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records as byte planes, so small or constant fields take almost no space."""
    byte_planes = records.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return compressor.compress(np.ascontiguousarray(byte_planes))


def _unpack(block: bytes, num_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        num_fields, 8, -1
    )
    values = np.empty((num_fields, byte_planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        values[:, :, byte_index] = byte_planes[:, byte_index]
    return values.view(np.int64)[:, :, 0]
