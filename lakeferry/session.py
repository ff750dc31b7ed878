"""Session settings, the shared scratch directory for intermediate results, and concurrent Spark actions."""

import sys
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Exception types raised by failed Spark calls.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Static settings that must be set at session creation. They affect performance, not results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Graph jobs and streams run the same plans many times, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
JOB_SETTINGS = {
    # Split skewed join partitions even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the batch size: an Arrow batch of 10,000 long strings would be held off-heap in several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams accept arbitrarily late events, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count only feeds a metric and costs an extra lookup per event.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_partitions_lock = threading.RLock()
_shuffle_cleanup_lock = threading.Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_exit_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(
    ExitStack
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession for the jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lakeferry").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the settings that the jobs rely on, without overriding any that the user has set."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lakeferry/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of status or parameter rows that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not coalesce by size."""
    with _partitions_lock:
        return int(spark.conf.get(PARTITIONS_SETTING))


@contextmanager
def using_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count, e.g. to start a stream, which then retains that count."""
    with _partitions_lock, _using_setting(spark, PARTITIONS_SETTING, str(count)):
        yield


@contextmanager
def using_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each action's shuffle files as soon as it finishes, for steps that store their results.

    Safe for concurrent use: the setting is restored when the last thread exits the context.
    """
    with _shuffle_cleanup_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _shuffle_cleanup_exit_stacks[spark].enter_context(
                _using_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")
            )
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                _shuffle_cleanup_exit_stacks.pop(spark).close()


@contextmanager
def _using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def summarise_error(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
