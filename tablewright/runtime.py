"""Spark session setup, shared scratch storage and tuning settings."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import estimate_row_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK = "spark.tablewright.rowsPerTask"
BROADCAST_BYTES = "spark.tablewright.broadcastBytes"
CONCURRENT_JOBS = "spark.tablewright.concurrentJobs"
MAX_TRAINING_ROWS = "spark.tablewright.maxTrainingRows"
MAX_CLASSES = "spark.tablewright.maxClasses"
MAX_STRATA = "spark.tablewright.maxStrata"
MAX_BAND_VALUE = "spark.tablewright.maxBandValue"
MAX_DENSE_WIDTH = "spark.tablewright.maxDenseWidth"
MLLIB_FOREST_ROWS = "spark.tablewright.mllibForestRows"
MLLIB_BOOSTING_ROWS = "spark.tablewright.mllibBoostingRows"

_DEFAULTS = {
    ROWS_PER_TASK: 100_000,
    BROADCAST_BYTES: 32 * 2**20,
    CONCURRENT_JOBS: 8,
    MAX_TRAINING_ROWS: 0,
    MAX_CLASSES: 1000,
    MAX_STRATA: 256,
    MAX_BAND_VALUE: 10_000,
    MAX_DENSE_WIDTH: 65_536,
    MLLIB_FOREST_ROWS: 30_000,
    MLLIB_BOOSTING_ROWS: 30_000,
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds on wide
# projections. Compute-heavy jobs on wide rows set this themselves, as they may use an external session.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SQL_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # Keep streaming state, such as a growing vocabulary, on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_checkpoint_setup_lock = threading.Lock()
_fit_semaphores: dict[int, threading.Semaphore] = {}


def build_session(
    name: str = "tablewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for wide tables, preserving SQL settings from the cluster."""
    builder = SparkSession.builder.appName(name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a tablewright tuning setting, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            shared_dir = tempfile.mkdtemp(prefix="tablewright-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint ``df`` and compute its row count and estimated size for tuning downstream steps."""
    checkpointed_df = df if df.isLocal() else checkpoint(df)
    [(row_count, size_bytes)] = checkpointed_df.agg(
        F.count("*"), F.sum(estimate_row_bytes(df.schema))
    ).collect()
    return SizedCheckpoint(checkpointed_df, row_count, size_bytes or 0)


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    A DataFrame with enough partitions is returned unchanged, so large inputs avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore to hold while fitting. It caps concurrent fits across nested thread pools."""
    limit = setting(spark, CONCURRENT_JOBS)
    return _fit_semaphores.setdefault(limit, threading.Semaphore(limit))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs can run concurrently."""
    with ThreadPoolExecutor(setting(spark, CONCURRENT_JOBS)) as pool:
        # Wrapping once per item gives each thread its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
