"""Exact deduplication against a persistent digest index. No Python runs on executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    ifnull,
    lit,
    lower,
    nvl2,
    regexp_replace,
    sha2,
    unhex,
)

from indicator_mart.operators.joins import lookup_join
from indicator_mart.session import get_shuffle_partitions
from indicator_mart.sources import filesystem
from indicator_mart.sources.scratch import materialize

# Matches any run of ASCII whitespace that is not already a single space.
_WHITESPACE_TO_NORMALIZE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256, collapsing whitespace runs and treating null as empty."""
    return unhex(
        sha2(regexp_replace(ifnull(text, lit("")), _WHITESPACE_TO_NORMALIZE, " "), 256)
    )


@dataclass(frozen=True)
class DigestIndex:
    """A ``(digest, keep_id)`` table of every text seen so far, bucketed and sorted by digest.

    Each batch is repartitioned to match the buckets, so the join never shuffles the index.
    """

    spark: SparkSession
    table: str
    buckets: int

    @property
    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti join."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new digests of a ``(doc_id, text)`` batch and flag its duplicates.

        Returns doc_id, keep_id, group_size, kept and text_sha256 for each row. ``keep_id`` is the
        text's smallest id in the first batch that contained it, and ``group_size`` is its row count
        in this batch. Null texts are treated as empty, and texts are hashed without truncation.
        Null ids sort last. Duplicate rows are each counted and get the same result.

        This is idempotent: adding a batch again leaves the index unchanged and returns the same
        rows, so failed jobs are safe to retry. Concurrent writers are not supported.
        """
        digests = docs.select(
            col("doc_id").cast("long"), text_digest("text").alias("digest")
        )
        digests = materialize(digests, "digests")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        groups = materialize(groups, "digest-groups")
        self.unseen(groups).select("digest", "first_id").write.insertInto(self.table)

        # Most texts are new and unique. Filtering them out keeps the final join small.
        is_unique = (col("group_size") == 1) & equal_null("first_id", "keep_id")
        duplicates = materialize(
            self._merge(groups, "inner").filter(~is_unique), "copied"
        )
        keep_id = nvl2("group_size", "keep_id", "doc_id")
        return lookup_join(digests, duplicates, "digest", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            ifnull("group_size", lit(1)).alias("group_size"),
            equal_null("doc_id", keep_id).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries.hint("merge"), "digest", how)


@contextmanager
def open_index(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Iterator[DigestIndex]:
    """Open the index in ``folder``, or create one with ``buckets`` (default: shuffle partitions).

    The folder is self-describing, so any session can open it without a metastore. The table is
    registered in the catalog only for the duration of the context. Its files are kept on exit.
    """
    existing = filesystem.glob_paths(spark, f"{folder}/buckets-[0-9]*")
    location = min(
        existing, default=f"{folder}/buckets-{buckets or get_shuffle_partitions(spark)}"
    )
    index = DigestIndex(
        spark, f"digest_index_{uuid4().hex}", int(location.rpartition("-")[2])
    )
    escaped_path = (
        filesystem.qualified(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"""CREATE TABLE {index.table} (digest BINARY, keep_id BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {index.buckets} BUCKETS
        LOCATION '{escaped_path}'"""
    )
    try:
        yield index
    finally:
        spark.sql(f"DROP TABLE {index.table}")
