"""Utilities for SparkSession setup, shared working folders and checkpointing."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parsing costs far more than opening a file, so small inputs benefit from smaller splits.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs start many streams with the same expressions; these two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Limit the input size of tasks that may need to sort, since events are many times larger once decompressed.
_WRITE_TASK_BYTES = 32 * 1024**2

_WRITE_BLOCKS_LOCK = threading.Lock()
_write_blocks: dict[SparkSession, list[ExitStack]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("cartflow").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted when Python exits.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="cartflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/cartflow-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame like ``materialize`` and compute a numeric or string aggregate in the same job.

    The metric is read from the executed plan because an ``Observation`` stops MLlib sending fitted models to tasks.
    """
    observed = rows.observe("measured", aggregate)
    checkpointed = materialize(observed)
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        "measured"
    ).get(0)


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from column values. The data is embedded in the plan and needs no Python worker."""
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 16) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so partitioned writes skip the per-task sort.

    A task that writes more than ``open_files`` partitions sorts the remaining rows, so input splits are kept small.
    Spark reads these settings during both planning and execution, so when contexts overlap across threads,
    the settings stay in effect until the last one exits.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(open_files),
        "spark.sql.files.maxPartitionBytes": str(_WRITE_TASK_BYTES),
    }
    stack = ExitStack()
    with _WRITE_BLOCKS_LOCK:
        stack.enter_context(default_settings(spark, settings))
        _write_blocks.setdefault(spark, []).append(stack)
    try:
        yield
    finally:
        with _WRITE_BLOCKS_LOCK:
            _write_blocks[spark].pop().close()
            if not _write_blocks[spark]:
                del _write_blocks[spark]


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
