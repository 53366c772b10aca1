"""Spark session utilities for configuration, scratch storage and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docledger.sources import files

_SETTINGS = {
    # Adaptive query execution (AQE) is required to split skewed join partitions.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    # A run generates more classes than the default codegen cache holds, and later runs reuse them.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}
# Keep splits small enough to sort in memory, where rows are ten times their Parquet size.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}
# Limit Arrow batches for rows with file content, or Spark would send Python thousands at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# The current scratch folder is stored in a Spark local property so that worker threads inherit it.
_SCRATCH_SCOPE = "docledger.scratch"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create the Spark session. Unspecified settings come from `spark-submit`."""
    builder = SparkSession.builder.appName("docledger").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _scratch_root(spark: SparkSession, shared_folder: str) -> str:
    return files.make_temporary_folder(spark, shared_folder, "docledger")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which lasts as long as the application.

    Within a `scratch_scope` it lasts as long as that.
    """
    scope_folder = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE)
    folder = scope_folder or _scratch_root(spark, _shared_folder(spark))
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCRATCH_SCOPE)
    with files.temporary_folder(
        spark, _scratch_root(spark, _shared_folder(spark))
    ) as folder:
        context.setLocalProperty(_SCRATCH_SCOPE, folder)
        try:
            yield
        finally:
            context.setLocalProperty(_SCRATCH_SCOPE, outer_scope)


def materialize_to_scratch(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back through `spark`.

    Unlike a cache, the table survives executor loss, and its size on disk lets Spark choose
    downstream join strategies.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run `materialize_to_scratch` and collect aggregate metrics without an extra Spark job."""
    observation = Observation()
    exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize_to_scratch(rows.observe(observation, *exprs), label, spark),
        observation.get,
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter("false")


def fan_out(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition small but expensive-to-process rows across all shuffle partitions.

    The partition count is explicit because AQE would otherwise coalesce them based on byte size.
    If the rows were just grouped by a key, pass a hash of that key, or Spark skips the shuffle.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def ensure_min_parallelism(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the cluster has cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores, *keys)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, wait for all of them and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
