"""Run streaming jobs once, continuously, or as a replay of stored events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartflow.operators.arrivals import Arrivals
from cartflow.runtime import Result, default_settings, is_local, unsorted_writes
from cartflow.sources import files
from cartflow.sources.landing import FILE_STREAM_OPTIONS
from cartflow.sources.tables import Table
from cartflow.sources.upserts import UpsertTable
from cartflow.sources.warehouse import Warehouse

Job = Callable[[DataFrame], DataStreamWriter]

# Without a watermark, state is never evicted, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several shell processes per file.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Each row group is read by one task, so small row groups let even a small batch be read in parallel.
_REPLAY_OPTIONS = {"parquet.block.size": 1024**2, "compression": "zstd"}

# Each open file buffers one row group. A task that writes more arrival partitions than this falls back to sorting.
_MAX_OPEN_ARRIVALS = 64


def run(
    spark: SparkSession, writer: DataStreamWriter, every: str | None = None
) -> None:
    """Process the available data and stop, or keep running if given a trigger interval such as ``"30 seconds"``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Spark's defaults (200 state stores, one listing task per new file) overload a single machine.
        for setting in (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        ):
            settings[setting] = str(spark.sparkContext.defaultParallelism)
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_FILE_MANAGER
        )
    # A streaming query copies the session config at startup, but its file sink keeps reading the original config.
    with unsorted_writes(spark):
        with default_settings(spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    A failed batch is retried with the same ID, so ``write_batch`` must be idempotent.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.progress_folder(table))
        .foreachBatch(write_batch)
    )


def upsert_into(
    stream: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Return a writer that upserts the changed rows of each micro-batch into the table."""
    return for_each_batch(stream, warehouse, table, UpsertTable(warehouse, table).apply)


def replay(
    spark: SparkSession,
    arrivals: Arrivals,
    job: Job,
    after_each: Callable[[], Result] = lambda: None,
) -> list[Result]:
    """Replay historical arrivals through a job one batch at a time to reproduce its output.

    The job is restarted for each batch, so only checkpointed state carries over.
    Returns the results of calling ``after_each`` after every batch.
    """
    with files.temporary_folder(spark, "replay") as temp_dir:
        input_dir = f"{temp_dir}/inbox"
        files.make_folder(spark, input_dir)
        reader = spark.readStream.schema(arrivals[0].schema).options(
            **FILE_STREAM_OPTIONS, recursiveFileLookup="true"
        )
        writer = arrivals.numbered.write.options(**_REPLAY_OPTIONS)
        with unsorted_writes(spark, _MAX_OPEN_ARRIVALS):
            writer.partitionBy("arrival").parquet(f"{temp_dir}/waiting")

        def replay_batch(index: int) -> Result:
            if files.exists(
                spark, staged_path := f"{temp_dir}/waiting/arrival={index}"
            ):
                files.rename(spark, staged_path, f"{input_dir}/{index}")
            run(spark, job(reader.parquet(input_dir)))
            return after_each()

        return [replay_batch(index) for index in range(len(arrivals))]
