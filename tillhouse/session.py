"""Spark session setup and shared helpers for configuration, materialization and parallel jobs."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import Self
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One product can account for a third of sales, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent checkpoints from accumulating in long-running refreshes and streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of products, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle files are unused once a result is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows take over ten times as much space in a hash table or sort buffer as in compressed files.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}
_INPUT_BYTES_PER_PARTITION = 2 << 20

# About a million sales rows, which a task can group, join and sort in memory.
_TASK_BYTES = 16 << 20

# Maps (session, setting) to (token, value) pairs: the original value first, then each active override.
_active_overrides: dict[tuple[SparkSession, str], list[tuple[object, str]]] = {}
_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which lasts as long
    as this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _local_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so its rows and their order survive executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_parquet(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, for repeated reads and iterative self-joins.

    Parquet supports column pruning and gives accurate size statistics, whereas a checkpoint keeps the planner's
    size estimate, which each self-join squares.
    """
    return _write_and_read_back(frame, scratch_folder(frame.sparkSession, "step"))


def materialize_in_small_tasks(frame: DataFrame) -> DataFrame:
    """Run `materialize_parquet` for high-cardinality aggregations, scaling task count with input to bound task size."""
    spark = frame.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), _input_bytes(frame) // _INPUT_BYTES_PER_PARTITION
    )
    with using_settings(
        spark,
        _SMALL_TASK_SETTINGS
        | SHUFFLE_CLEANUP_SETTINGS
        | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return materialize_parquet(frame)


@contextmanager
def sized_tasks(frame: DataFrame) -> Iterator[None]:
    """Temporarily scale the task count to the input file size of `frame` to avoid spills."""
    spark = frame.sparkSession
    num_tasks = _input_bytes(frame) // _TASK_BYTES
    with ExitStack() as stack:
        # Hold the lock so that a thread processing a smaller table cannot lower the partition count.
        with _settings_lock:
            num_partitions = shuffle_partitions(spark)
            if num_tasks > min(num_partitions, spark.sparkContext.defaultParallelism):
                overrides = {
                    "spark.sql.shuffle.partitions": max(num_partitions, num_tasks),
                    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _TASK_BYTES,
                    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4
                    * _TASK_BYTES,
                }
                stack.enter_context(
                    using_settings(
                        spark, {name: str(value) for name, value in overrides.items()}
                    )
                )
        yield


class IntermediateTables:
    """Context manager for intermediate tables, which are deleted on exit or by calling `free`.

    Tables are stored in a new subdirectory of the shared directory, and nothing outside it is ever deleted. Use
    `materialize_parquet` for results that must outlive the `with` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = scratch_folder(spark, "steps")
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._root)

    def write(self, frame: DataFrame) -> DataFrame:
        """Write `frame` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        table = _write_and_read_back(frame, path)
        self._folders[table] = path
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by `write`. They must not be read afterwards."""
        for table in tables:
            self._remove(self._folders.pop(table))

    def advance(self, table: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete the `table` it was derived from."""
        next_table = self.write(next_df)
        self.free(table)
        return next_table

    def _remove(self, path: str) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising, which makes it safe to retry.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts in different threads may overlap and exit in any order."""
    overrides = {(spark, name): (object(), value) for name, value in settings.items()}
    with _settings_lock:
        for (_, name), override in overrides.items():
            _active_overrides.setdefault(
                (spark, name), [(None, spark.conf.get(name))]
            ).append(override)
            spark.conf.set(name, override[1])
    try:
        yield
    finally:
        with _settings_lock:
            for (_, name), override in overrides.items():
                remaining = _active_overrides[spark, name]
                remaining.remove(override)
                spark.conf.set(name, remaining[-1][1])
                if len(remaining) == 1:
                    del _active_overrides[spark, name]


def _input_bytes(frame: DataFrame) -> int:
    """Return the total size of the input files of `frame` without reading their contents.

    Paths are escaped because Spark readers treat them as glob patterns.
    """
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in frame.inputFiles()
    ]
    if not paths:
        return 0
    return (
        frame.sparkSession.read.format("binaryFile")
        .load(paths)
        .agg({"length": "sum"})
        .first()[0]
        or 0
    )


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)
