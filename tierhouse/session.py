"""SparkSession configuration, shared scratch directories and concurrent execution of independent Spark actions."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierhouse.storage.folder import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default state store keeps all state on the JVM heap, and deduplication state covers months of events.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs generate more classes than the default cache size of 100, which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site makes building each column expression about ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_FEWEST_ROWS_PER_TASK = 25_000
_MOST_ROWS_PER_TASK = 2_000_000

_temp_scratch_dirs: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "temporary scratch folders", default=None
)


def build_session(
    app_name: str = "tierhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory shared by all executors."""
    base_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.conf.get("spark.master").startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        base_dir = _get_local_temp_dir().name
    parent = Folder(
        spark, f"{base_dir.rstrip('/')}/tierhouse/{spark.conf.get('spark.app.id')}"
    )
    name = parent.new_subfolder(f"{prefix}-")
    if (created_dirs := _temp_scratch_dirs.get()) is not None:
        created_dirs.append((parent, name))
    return f"{parent.path}/{name}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, invalidating DataFrames that read from them."""
    created_dirs = []
    token = _temp_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _temp_scratch_dirs.reset(token)
        for parent, name in created_dirs:
            parent.remove_if_own(name)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tierhouse-", ignore_cleanup_errors=True)


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write `df` to the shared scratch directory and read it back. Unlike a cache, the data survives executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count that uses the available cores while avoiding oversized or tiny partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + row_count // _FEWEST_ROWS_PER_TASK
    )
    return max(parallelism, row_count // _MOST_ROWS_PER_TASK)


def repartition_if_few_files(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Rebalance `df` before expensive per-row work if it has too few input files to use all cores.

    Tables with enough files are not shuffled. For a stream, pass a batch read of the same files as `source_df`.
    """
    files = (df if source_df is None else source_df).inputFiles()
    return (
        df.hint("rebalance")
        if len(files) < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
