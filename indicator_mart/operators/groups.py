"""Per-group means and ranks of the ``value`` column.

Callers pass an upper bound on the group size. Within the configured limit, a single window is
used. Above it, the statistics are aggregated across tasks and joined back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, rank, struct

from indicator_mart.operators.joins import lookup_join
from indicator_mart.operators.ordering import (
    compute_quantile_block,
    unbounded_window,
    with_running_total,
)
from indicator_mart.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.indicator_mart.groupLimitRows"
_DEFAULT_GROUP_LIMIT = 200_000


def fits_in_one_task(spark: SparkSession, largest_group: int) -> bool:
    return largest_group <= int(
        spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT))
    )


def with_group_mean(
    df: DataFrame, group_keys: Sequence[str], largest_group: int
) -> DataFrame:
    """Add ``group_size`` and ``group_mean``. Null keys are grouped like any other value."""
    agg_exprs = {"group_size": count("*"), "group_mean": avg("value")}
    if fits_in_one_task(df.sparkSession, largest_group):
        window = Window.partitionBy(*group_keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = materialize(df, "grouped-rows").withColumn("_group", struct(*group_keys))
    means_df = keyed_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return lookup_join(keyed_df, materialize(means_df, "group-means"), "_group").drop(
        "_group"
    )


def with_mid_rank(
    df: DataFrame, group_keys: Sequence[str], largest_group: int
) -> DataFrame:
    """Add ``group_size`` and ``beaten``, the zero-based mid-rank within the group.

    The mid-rank counts the rows with a smaller value plus half of the other tied rows.
    Values must be finite and group keys must be non-null.
    """
    if fits_in_one_task(df.sparkSession, largest_group):
        window = Window.partitionBy(*group_keys).orderBy("value")
        mid_rank = (rank().over(window) + count("*").over(window)) / 2 - 1
        return df.withColumns(
            {
                "beaten": mid_rank,
                "group_size": count("*").over(unbounded_window(window)),
            }
        )

    df = materialize(df, "grouped-rows")
    join_keys = [*group_keys, "value"]
    value_counts_df = materialize(df.groupBy(*join_keys).count(), "ties")
    ranks_df = with_running_total(
        value_counts_df,
        "count",
        group=group_keys,
        order="value",
        blocks=[compute_quantile_block(value_counts_df, "value")],
    ).select(
        *join_keys,
        (col("weight_before") + (col("count") - 1) / 2).alias("beaten"),
        col("group_weight").alias("group_size"),
    )
    return lookup_join(df, materialize(ranks_df, "ranks"), join_keys)
