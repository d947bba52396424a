"""File stream sources and query helpers. Jobs resume from their checkpoints in the store."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fallowkeep.session import run_concurrently
from fallowkeep.sources.scratch import create_scratch_folder
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Tables

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "5 minutes"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or any of its subfolders."""
    return spark.readStream.schema(schema).load(
        folder,
        format="parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default Spark skips files more than a week older than the newest one. Copied files
        # can have a 1970 modification time, so the limit must cover that from any date.
        maxFileAge="10000000d",
    )


def follow(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the store under ``job_name``."""
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.location.path}/_progress/{job_name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    tables: Tables,
    names: Sequence[str],
    start_query: Callable[[Tables], StreamingQuery],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Replay whole tables through a streaming job in random order, to test it on historical data.

    Args:
        start_query: Starts the job, with ``AVAILABLE_NOW_TRIGGER``, on one stream per name.
        batches_per_run: The number of micro-batches in each run. The job stops after every run
            and restarts from its checkpoint once the next run's files have arrived.
    """
    spark = tables[names[0]].sparkSession
    folder = create_scratch_folder(spark, "replay")
    run_by_batch = F.lit(
        [
            run
            for run, num_batches in enumerate(batches_per_run)
            for _ in range(num_batches)
        ]
    )

    def stage_table(name: str) -> None:
        df = tables[name].withColumn(
            "batch", F.floor(F.rand(1) * sum(batches_per_run)).cast("int")
        )
        df = df.withColumn("run", run_by_batch[F.col("batch")])
        df.write.parquet(f"{folder.path}/waiting/{name}", partitionBy=["run", "batch"])

    def prepare_stream(name: str, run: int) -> DataFrame:
        staging = folder / f"waiting/{name}/run={run}"
        inbox = folder / f"inbox/{name}"
        inbox.make_folder()
        if file_count := staging.count("*/*.parquet"):
            staging.move_to(inbox / str(run))
        return read_inbox(
            spark,
            inbox.path,
            tables[name].schema,
            math.ceil(file_count / batches_per_run[run]) or 1,
        )

    run_concurrently(spark, stage_table, names)
    for run in range(len(batches_per_run)):
        start_query(
            {name: prepare_stream(name, run) for name in names}
        ).awaitTermination()
    folder.remove()
