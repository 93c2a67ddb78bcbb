import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from indicator_mart.operators.joins import (
    can_broadcast,
    lookup_join,
    null_aware_anti_join,
)
from tests.comparing import assert_same_rows, collect_rows


def skewed_df(spark):
    """Return a skewed DataFrame (50% one hot key, 25% null keys) and a lookup table."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 4 == 1, col("id") % 1000)
    df = spark.range(0, 8000, 1, 32).select(key.alias("key"))
    return df, spark.range(500).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how):
    df, lookup_df = skewed_df(unbroadcast)
    joined_df = lookup_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, collect_rows(expected_df))


def test_salting_distributes_identical_rows_across_partitions(unbroadcast):
    unbroadcast.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(*skewed_df(unbroadcast), "key", "left")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 8000 / 3


def test_can_broadcast_only_small_tables(spark):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(spark.range(10**15).join(spark.range(10**15), "id"))


@pytest.mark.parametrize(
    "members, kept", [(["a"], ["z"]), (["a", None], []), ([], ["a", "z", None])]
)
def test_null_aware_anti_join_follows_sql_not_in_semantics(spark, members, kept):
    def make_df(keys):
        return spark.createDataFrame(list(zip(keys)), "key string")

    assert_same_rows(
        null_aware_anti_join(make_df(["a", "z", None]), make_df(members), "key"),
        zip(kept),
    )
