"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)


def document_key() -> Column:
    """Build a composite ``key`` column that identifies documents even with duplicate or null ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text count as one document.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ).alias("key")


KEY_TYPE = "struct<anonymous: boolean, doc_id: long, version: long>"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline it into a lambda and recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def salt_bucket_count(count: Column | str, bucket_size: int) -> Column:
    """Return the number of salt buckets for ``count`` items, at up to about ``bucket_size`` each."""
    count = col(count) if isinstance(count, str) else count
    return ceil(count / bucket_size).cast("int")


def all_salts(num_buckets: str) -> Column:
    return sequence(lit(0), col(num_buckets) - 1)


def deterministic_salt(num_buckets: Column | str, *key_cols: str) -> Column:
    """Return a hash-based salt for the row that is stable across task retries."""
    return pmod(xxhash64(*key_cols), num_buckets).cast("int")
