"""Read and write flat token files for training: fixed-width ids, a separator after each document.

These files have no index. To count tokens per document, each file is split into blocks that are
searched for the separator in parallel. A prefix scan then gives each block the end offset of the
preceding document, so documents can span any number of blocks.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm.batches import sizes_to_offsets
from fallowkeep.llm.scans import prefix_scan
from fallowkeep.session import get_shuffle_partitions
from fallowkeep.sources.scratch import Materialized, settled


def write_token_files(
    df: DataFrame,
    output_dir: str,
    separator: int,
    dtype: str = "<u2",
    ids_col: str = "ids",
) -> None:
    """Write each row's ids followed by ``separator`` to a new directory, one file per partition.

    A null array becomes an empty document, and null ids are dropped. The job fails if an id does
    not fit ``dtype`` or equals the separator. Files are committed by Spark's built-in writer, so
    task retries leave no duplicate or partial output.
    """

    def serialize_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        values = flat_ids.drop_null().to_numpy()
        cast_values = values.astype(dtype)
        if (cast_values != values).any() or (values == separator).any():
            raise ValueError(
                f"ids must fit {dtype} and differ from the separator {separator}"
            )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if flat_ids.null_count:
            offsets = sizes_to_offsets(flat_ids.is_valid().to_numpy(False))[offsets]
        return pa.array(
            [doc.tobytes() for doc in np.split(cast_values, offsets[1:-1])], pa.binary()
        )

    # An iterator UDF can share a Python worker with an encoding step directly upstream.
    def serialize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(serialize_batch, batches)

    content = F.arrow_udf(serialize_batches, "binary")(named(ids_col))
    # The text writer copies value bytes unchanged, and Latin-1 can encode any separator bytes.
    line_sep = np.array(separator, dtype).tobytes().decode("latin-1")
    writer = df.select(content.cast("string")).write.option("encoding", "ISO-8859-1")
    writer.text(output_dir, compression="none", lineSep=line_sep)


@settled
def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Index the token files at ``path``, returning one row per document with its token count.

    The columns are ``file``, ``document`` (index within the file), ``start`` (offset in tokens),
    ``n_tokens`` (excluding the separator) and ``terminated`` (whether a separator follows).
    Consecutive separators delimit an empty document. Tokens after a file's last separator form an
    unterminated document. A trailing partial token is ignored, and an empty file has no documents.

    Args:
        path: A file, directory or glob pattern, on a file system that pyarrow also supports.
        dtype: The numpy dtype of a token id.
        block_tokens: The number of tokens a task reads at a time. Does not affect the result.
    """
    bytes_per_token = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                size = min(block_tokens, block["tokens"] - block["first"])
                content = _read_byte_range(
                    block["file"],
                    block["first"] * bytes_per_token,
                    size * bytes_per_token,
                )
                tokens = np.frombuffer(content, dtype, size)
                ends = np.flatnonzero(tokens == separator)
                if block["first"] + size == block["tokens"] and tokens[-1] != separator:
                    ends = np.append(ends, size)
                ends_array = pa.ListArray.from_arrays(
                    [0, len(ends)], ends.astype(np.int32)
                )
                yield batch[i : i + 1].append_column("ends", ends_array)

    files_df = spark.read.format("binaryFile").load(path)
    blocks_df = (
        files_df.selectExpr("path AS file", f"length div {bytes_per_token} AS tokens")
        .filter("tokens > 0")
        .withColumn(
            "first", F.explode(F.expr(f"sequence(0, tokens - 1, {block_tokens:d})"))
        )
        .repartition(get_shuffle_partitions(spark), "file", "first")
    )
    ends_df = blocks_df.mapInArrow(
        find_document_ends, "file string, tokens long, first long, ends array<int>"
    )
    block_stats_df = Materialized(ends_df.filter("size(ends) > 0")).rows.selectExpr(
        "*", "size(ends) AS found", "first + element_at(ends, -1) + 1 AS next_start"
    )
    offsets_df = prefix_scan(
        block_stats_df,
        ["first"],
        within="file",
        earlier=(F.sum, "found"),
        open_at=(F.max, "next_start"),
    )
    documents_expr = """transform(ends, (offset, n) -> struct(
        earlier + n AS document,
        coalesce(first + get(ends, n - 1) + 1, open_at) AS start,
        first + offset AS stop))"""
    return offsets_df.selectExpr(
        "file", "tokens", f"inline({documents_expr})"
    ).selectExpr(
        "file",
        "document",
        "start",
        "stop - start AS n_tokens",
        "stop < tokens AS terminated",
    )


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    """Read a byte range from ``uri``, given as Spark lists it: with a scheme and unescaped."""
    scheme, _, location = uri.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, path = FileSystem.from_uri(f"{scheme}:{quote(location, '/:@')}")
    with filesystem.open_input_file(path) as source:
        return source.read_at(size, offset)
