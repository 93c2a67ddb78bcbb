"""Compare block-wise window operators with Spark's built-in window functions."""

import random
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, pmod, row_number, shiftright

from indicator_mart.operators import ordering
from tests.comparing import assert_same_rows, collect_rows

# Block sizes in bits: one row per block, small blocks, nested blocks, and a few very large blocks.
LEVELS = [(0,), (3,), (2, 5, 30), (40,)]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(65000, 66000),
        *rng.sample(range(-(2**36), 0), 500),
    ]
    groups = ["hot"] * 5 + ["cold", "", None]
    data = [(n, rng.choice(groups), rng.choice([None, rng.random()])) for n in ids]
    return spark.createDataFrame(data, "id bigint, team string, value double").cache()


def test_row_number_matches_builtin_window(rows):
    expected = rows.withColumn("n", row_number().over(Window.orderBy("id")))
    assert_same_rows(ordering.with_row_number(rows, "id", "n"), collect_rows(expected))


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("levels", LEVELS)
def test_adjacent_value_matches_lag_and_lead(rows, following, levels):
    offset_fn = lead if following else lag
    window = Window.partitionBy("team").orderBy("id")
    expected = rows.withColumn("next_to", offset_fn("value").over(window))
    actual = ordering.with_adjacent_value(
        rows,
        "value",
        "next_to",
        group=["team"],
        order=["id"],
        blocks=[[shiftright("id", bits)] for bits in levels],
        following=following,
    )
    assert_same_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("levels", LEVELS)
def test_running_total_matches_builtin_window(rows, levels):
    weighted = rows.withColumn("weight", pmod("id", lit(5)))
    window = Window.partitionBy("team")
    expected = weighted.select(
        "*",
        F.sum("weight").over(window.orderBy("id")) - col("weight"),
        F.sum("weight").over(window),
    )
    blocks = [shiftright("id", bits) for bits in levels]
    actual = ordering.with_running_total(
        weighted, "weight", group=["team"], order="id", blocks=blocks
    ).select(*weighted.columns, "weight_before", "group_weight")
    assert_same_rows(actual, collect_rows(expected))


def test_quantile_blocks_preserve_order_and_split_narrow_ranges(spark):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, 90.0, 92.0, 94.0, 1e15, sys.float_info.max]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    df = spark.createDataFrame(list(zip(values)), "value double")
    blocks = [
        block
        for (block,) in df.select(
            ordering.compute_quantile_block(df, "value")
        ).collect()
    ]
    assert blocks == sorted(set(blocks))
