"""Spark session setup and helpers for shared storage, checkpoints, partitioning and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stationflow.schemas import struct_type

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_FILE_WRITERS = 8
_TASKS_PER_SPLIT = 6


def session_builder(app_name: str = "stationflow") -> SparkSession.Builder:
    """Return a session builder. ``spark-submit`` sets the master, memory and shared directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Many query plans repeat per target and per tree, so cache and reuse their generated code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(MAX_FILE_WRITERS_CONF, _MAX_FILE_WRITERS)
    )


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="stationflow-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _create_local_temp_dir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def enable_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    By default, each task sorts its rows by partition before writing, which spills on large inputs.
    """
    if spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_CONF, _MAX_FILE_WRITERS)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, to parallelize small but compute-heavy inputs."""
    return (
        rows.repartition(get_parallelism(rows))
        if rows.rdd.getNumPartitions() < get_parallelism(rows)
        else rows
    )


def get_partition_count(rows: DataFrame, per_split: int = _TASKS_PER_SPLIT) -> int:
    """Return a partition count of ``per_split`` per input split, with at least one per core."""
    return max(get_parallelism(rows), per_split * rows.rdd.getNumPartitions())


def repartition_and_group(
    rows: DataFrame, *keys: str, per_split: int = _TASKS_PER_SPLIT
) -> GroupedData:
    """Group by high-cardinality keys, using ``per_split`` partitions per input split.

    Map-side aggregation would hold a whole split in memory and barely reduce the shuffle. These
    rows also compress so well that partitions sized by shuffle bytes get millions of groups each.
    """
    return rows.repartition(get_partition_count(rows, per_split), *keys).groupBy(*keys)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(struct_type(schema))


def create_local_df(
    spark: SparkSession, records: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as settings or search results."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema(schema)), schema
    )


def map_concurrently[K, V](
    spark: SparkSession, func: Callable[[K], V], keys: Iterable[K], at_once: int = 4
) -> dict[K, V]:
    """Call ``func(key)`` for each key in a thread pool so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> tuple:
    """Run independent steps concurrently and return their results in order."""
    return tuple(map_concurrently(spark, lambda step: step(), steps).values())
