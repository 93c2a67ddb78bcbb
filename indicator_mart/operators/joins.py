"""Join helpers that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from indicator_mart.functions import bitsets
from indicator_mart.sources.tables import create_inline_table

BROADCAST_LIMIT_SETTING = "spark.indicator_mart.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

# A key is hot if it holds more than 1 / _NUM_SALT_BUCKETS of the rows, so there
# are always fewer hot keys than salt buckets.
_NUM_SALT_BUCKETS = 4096
_HOT_KEY_SAMPLE_FRACTION = 0.01

# Maximum number of 64-bit words in a Bloom filter (8 MiB).
_BLOOM_FILTER_WORDS = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes.

    The size is measured for stored and cached tables. For a derived table it is estimated from
    the inputs, so materialize a small aggregate of a large table before calling this.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(lookup: DataFrame) -> bool:
    limit_bytes = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return estimated_bytes(lookup) <= int(limit_bytes)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast the lookup if small. Use only for unskewed joins, where a plain shuffle is safe."""
    return broadcast(lookup) if can_broadcast(lookup) else lookup


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key: inner, left, left_semi or left_anti.

    A small lookup is broadcast. A larger one is shuffled, with the hot keys of ``rows``
    salted. Hot keys cannot be estimated for a stream, so it is shuffled without salting.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if rows.isStreaming:
        return rows.join(lookup, keys, how)
    return _salted_join(rows, lookup, keys, how)


def with_country(
    rows: DataFrame, countries: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add attributes from the country dimension, by default dropping unknown countries."""
    return lookup_join(
        rows, countries.select("country_code", *attributes), "country_code", how
    )


def with_indicator(
    rows: DataFrame, indicators: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add attributes from the indicator dimension, by default dropping unknown indicators."""
    lookup = indicators.select("indicator_code", *attributes)
    return lookup_join(rows, lookup, "indicator_code", how)


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a flag that is false only for keys absent from the lookup, without shuffling ``rows``.

    The lookup is broadcast as a Bloom filter of bounded size. The false positive rate grows
    with the number of keys, but there are no false negatives.
    """
    # Cast to a common type, since equal keys hash the same only if their types match.
    common_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = bitsets.bloom_mask(key_hash)
    bloom_filter_df = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    has_all_bits = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.select(*rows.columns, has_all_bits.alias(flag_column))


def null_aware_anti_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Anti join with the null semantics of SQL's ``key NOT IN (lookup)``.

    A null key is kept only if the lookup is empty, and a null lookup key excludes every row.
    Spark's built-in null-aware anti join broadcasts the lookup regardless of its size.
    """
    lookup_is_empty = lookup.agg(F.count("*")).scalar() == 0
    lookup_has_no_nulls = lookup.agg(F.count("*") - F.count(key)).scalar() == 0
    unmatched_df = lookup_join(rows, lookup.select(key), key, "left_anti")
    return unmatched_df.filter(
        lookup_is_empty | (lookup_has_no_nulls & col(key).isNotNull())
    )


def _estimate_hot_keys(rows: DataFrame, keys: list[str]) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each hot key, estimated from a sample.

    The estimate affects only how work is distributed, never the join result.
    """
    sampled_hashes_df = rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        xxhash64(*keys).alias("hash")
    )
    top_counts = dict(
        sampled_hashes_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .take(_NUM_SALT_BUCKETS + 1)
    )
    sample_size = top_counts.pop(None, 0)
    salt_counts = {
        key_hash: math.ceil(count * _NUM_SALT_BUCKETS / sample_size)
        for key_hash, count in top_counts.items()
    }
    return [
        (key_hash, num_salts)
        for key_hash, num_salts in salt_counts.items()
        if num_salts > 1
    ]


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    schema = StructType().add("_key_hash", "long").add("_salts", "integer")
    hot_keys_df = broadcast(
        create_inline_table(rows.sparkSession, _estimate_hot_keys(rows, keys), schema)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
        return hashed_df.join(hot_keys_df, "_key_hash", "left").drop("_key_hash")

    # Salting by input partition also spreads identical rows, and gives a retried task the
    # same salts as its first attempt.
    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt_count(rows).withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated_df = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
