"""Spark session setup and the shared directory where jobs store intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.sources.files import FileSystem, without_wildcards

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Exports are a few kilobytes each. By default Spark reads only 32 of them per task, and a stream
# launches one task per file just to look up its size.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A report or micro-batch generates more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library does not require them."""
    return SparkSession.builder.appName("ledgerloom").config(map=_SETTINGS)


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any small-file settings that the session has not already set."""
    unset_keys = [
        key for key in _SMALL_FILE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_FILE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def advised_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no configured location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references if the result is later joined to the input.
    return df.checkpoint().toDF(*df.columns)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: slower to write, but supports column pruning."""
    return _round_trip_parquet(df, new_work_folder(df.sparkSession, "table"))


@contextmanager
def working_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but delete the copy when the context exits."""
    shared_dir = get_shared_folder(df.sparkSession)
    with FileSystem(df.sparkSession, shared_dir).scratch_folder(shared_dir) as temp_dir:
        yield _round_trip_parquet(df, f"{temp_dir}/rows")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(without_wildcards(path))
