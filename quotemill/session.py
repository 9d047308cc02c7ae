"""Spark session configuration, shared scratch storage and helpers for running actions concurrently."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.text import Schema, to_ddl, comma_separated

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings required for correct results: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Defaults applied only where the session has no explicit value. They affect query plans, never results.
TUNING_SETTINGS = {
    # Let data partitioned by symbol join on symbol and date without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of shuffle data is about 100,000 daily rows, too many for one core to run window functions over.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # 1 MB of compressed JSON is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Records expand about 10x when read, and each task must be able to sort its partition without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Listing a few hundred partition directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen would generate for the wide fact table.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Python workers hold several copies of an Arrow batch in memory while processing it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Without watermarks, streaming state grows without bound, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build generates more classes than the default codegen cache holds, which would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "quotemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for a batch job. Master, memory and parallelism come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings. The readers call this, so they work with any existing session."""
    tuning_defaults = {
        key: value
        for key, value in TUNING_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in {**REQUIRED_SETTINGS, **tuning_defaults}.items():
        spark.conf.set(key, value)
    # Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, *partition_by: str, gather: bool = True, **options: str
) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table that survives executor loss, and read it back.

    Pass ``gather=False`` to skip the rebalance if the data is already clustered by the partition columns.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    output_df = df.hint("rebalance", *partition_by) if partition_by and gather else df
    output_df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report or model parameters, without using Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from downstream plans."""
    return spark.sql(
        f"SELECT {comma_separated(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in schema.items())} LIMIT 0"
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
