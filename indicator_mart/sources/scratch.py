"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.session import is_local_mode
from indicator_mart.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    return filesystem.create_temporary_folder(spark, _shared_root(spark), purpose)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None, **options: str | int
) -> DataFrame:
    """Write a DataFrame to scratch with the given Parquet writer options and read it back.

    The result is computed once, survives executor loss and has accurate size statistics
    for broadcast join planning. It is deleted when the enclosing ``scratch_scope`` exits,
    or on application exit if there is no scope.
    """
    return _write_and_read_back(
        rows, _create_scoped_folder(rows.sparkSession, purpose), partition_by, **options
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within this context on exit, even if an exception is raised."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            filesystem.remove_folder_if_owned(spark, folder)


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize a job's result and delete its intermediate scratch data."""
    folder = _create_scoped_folder(spark, purpose)
    with scratch_scope(spark):
        return _write_and_read_back(job(), folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame so it has accurate size statistics, and unpersist it on exit.

    Use this for recurring work, such as micro-batches, where scratch files would accumulate.
    Lineage is preserved, so partitions are recomputed after executor loss.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _create_scoped_folder(spark: SparkSession, purpose: str) -> str:
    folder = create_scratch_folder(spark, purpose)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: str | None = None, **options: str | int
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="indicator-mart-")
