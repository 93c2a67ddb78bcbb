"""Helpers for Spark session setup, task sizing and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SORT_LIMIT_SETTING = "spark.indicator_mart.sortLimitRows"
_DEFAULT_SORT_LIMIT = 500_000
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_PARALLEL_JOBS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a call site for every Column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short stages. These two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    # Indicator tables are highly compressed, so even a few megabytes benefit from multiple cores.
    _OPEN_COST_SETTING: "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The tuning is optional and does not affect results."""
    builder = SparkSession.builder.appName("indicator-mart")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_sort_limit(spark: SparkSession) -> int:
    """Return the per-task row limit for sorting a large table."""
    return int(spark.conf.get(SORT_LIMIT_SETTING, str(_DEFAULT_SORT_LIMIT)))


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Prevent scans planned in this context from packing multiple files into one partition.

    Spark packs files by on-disk size, which is a poor proxy for row count when highly compressed.
    """
    previous_open_cost = spark.conf.get(_OPEN_COST_SETTING, None)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(_OPEN_COST_SETTING, max_partition_bytes)
    try:
        yield
    finally:
        if previous_open_cost is None:
            spark.conf.unset(_OPEN_COST_SETTING)
        elif previous_open_cost != max_partition_bytes:
            spark.conf.set(_OPEN_COST_SETTING, previous_open_cost)


@contextmanager
def unsorted_partitioned_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to up to ``folders`` partition directories concurrently.

    This avoids the sort by partition columns that otherwise precedes the write.
    """
    previous_max_writers = spark.conf.get(_MAX_WRITERS_SETTING, None)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_SETTING, folders + 1)
    try:
        yield
    finally:
        if previous_max_writers is None:
            spark.conf.unset(_MAX_WRITERS_SETTING)
        else:
            spark.conf.set(_MAX_WRITERS_SETTING, previous_max_writers)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently so small jobs use task slots a large job leaves idle.

    Results are returned in submission order. Exceptions are raised only after all jobs finish.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
