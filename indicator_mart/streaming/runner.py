"""Streaming sinks with exactly-once semantics across restarts.

Every job takes ``every``: a trigger interval such as "1 minute", or None to process all
available files and then stop. In both cases the job resumes from the checkpoint stored
under its target.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from indicator_mart.session import SHUFFLE_PARTITIONS, is_local_mode
from indicator_mart.sources.releases import Release, Target

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# The state of the revision streams outgrows the heap.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# This RocksDB-only format uses one join state store per partition instead of four.
_JOIN_STATE_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}


def append_to_table(
    df: DataFrame, target: str, name: str, every: str | None
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
    writer = df.writeStream.format("parquet").option("path", f"{target}/{name}")
    return _start_query(df.sparkSession, writer, f"{target}/_progress/{name}", every)


def publish_batches(
    df: DataFrame,
    target: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, Release], None],
    every: str | None,
) -> StreamingQuery:
    """Publish one release per micro-batch, written by ``write_batch``.

    The batch ID is used as the release number, so replaying a batch after a failure
    is idempotent.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with Target(batch.sparkSession, target).new_release(
            batch_id, appends=True
        ) as release:
            write_batch(batch, release)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return _start_query(df.sparkSession, writer, f"{target}/_progress/releases", every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(spark):
        return triggered_writer.option("checkpointLocation", checkpoint_path).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, without overriding session settings.

    In local mode, also default to one state partition per core. Every state partition is
    committed in every batch, and Spark's default is 200 partitions.
    """
    defaults = dict(_ROCKSDB_SETTINGS)
    if spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        defaults |= _JOIN_STATE_SETTINGS
    if is_local_mode(spark):
        defaults[SHUFFLE_PARTITIONS] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
