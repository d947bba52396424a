"""Scratch storage on the cluster's shared filesystem, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.operators.skew import fits_broadcast
from fallowkeep.session import get_shuffle_partitions
from fallowkeep.sources.files import Location, ManagedFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fallowkeep-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty shared folder, deleted when its ``scratch_scope`` or the application ends."""
    folder = ManagedFolder(
        Location(spark, get_shared_folder(spark)), f"fallowkeep-{label}"
    )
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def settled[**Arguments](
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_folders = _scoped_folders.get([])
        with scratch_scope():
            result = Materialized(compute(*args, **kwargs))
            _scoped_folders.get().remove(result.folder)
            caller_folders.append(result.folder)
        return result.rows

    return wrapper


def write_and_count(rows: DataFrame, path: str, *partition_columns: str) -> int:
    """Write ``rows`` to a new Parquet folder and return the row count, in a single pass."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, partitionBy=list(partition_columns) or None
    )
    return observation.get["rows"]


class Materialized:
    """A DataFrame computed once and written to Parquet to truncate its lineage.

    Unlike a checkpoint, the files give the planner accurate size statistics for choosing later
    join strategies, so estimation errors do not compound across iterations.

    As a context manager, it returns the DataFrame and deletes its files on exit.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self.folder = create_scratch_folder(spark, "step")
        self.path = f"{self.folder.path}/rows"
        with _eager_shuffle_cleanup(spark):
            self.count = write_and_count(_compact_small_output(rows), self.path)
        self.rows = _read(spark, rows.schema, [self.path])

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the files early; ``rows`` cannot be read afterwards."""
        self.folder.remove()


def read_together(parts: Sequence[Materialized]) -> DataFrame:
    """Read results with the same schema in one scan, so the plan does not grow with each part."""
    first_df = parts[0].rows
    return _read(first_df.sparkSession, first_df.schema, [part.path for part in parts])


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files, coalescing broadcast-sized data to one partition to avoid shuffles.

    Spark would push a later semi or anti join below the ``coalesce``, making one task read the
    join's entire other side, however large. The ``observe`` call blocks that pushdown.
    """
    df = spark.read.schema(schema).parquet(*paths)
    if not fits_broadcast(df):
        return df
    return df.coalesce(1).observe(
        f"working_table_{uuid4().hex}", F.count("*").alias("rows")
    )


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a small result to avoid tiny files when AQE partition coalescing is disabled.

    The computation keeps its parallelism; the number of output files is based on the input size.
    """
    spark = rows.sparkSession
    if (
        spark._jconf.adaptiveExecutionEnabled()
        and spark._jconf.coalesceShufflePartitionsEnabled()
    ):
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_files = input_bytes // spark._jconf.filesMaxPartitionBytes() + 1
    return (
        rows.repartition(num_files)
        if 4 * num_files <= get_shuffle_partitions(spark)
        else rows
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when an action ends, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
