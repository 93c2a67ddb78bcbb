"""Approximate aggregates and sampling for profiling tables that are too large to inspect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from indicator_mart.codes import TOTAL
from indicator_mart.functions import cells
from indicator_mart.operators.joins import lookup_join
from indicator_mart.operators.observations import (
    filter_finite_values,
    filter_observations,
)
from indicator_mart.schemas import NATURAL_KEY
from indicator_mart.sources.scratch import materialize

# Exact up to 16,384 distinct values; beyond that the standard error is 0.8%.
_LOG_THETA_ENTRIES = 14
# Keeps the frequency error below 0.03% of the total row count.
_MAX_TRACKED_PAIRS = 10_000
# Number of tasks that partially merge frequency sketches before the final single-task merge.
_MERGE_FAN_IN = 256
# Keeps the quantile rank error below 0.1%.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct countries and series, per indicator code and overall.

    Theta sketches depend only on the distinct values, not on row order or duplicates. The
    overall row is the union of the per-indicator sketches, so the feed is scanned once.
    """
    country, indicator, sex = map(cells.code, ("ref_area", "indicator", "sex"))
    # Hash the values because a sketch would ignore an empty code.
    sketch_inputs = struct(
        indicator.alias("indicator_code"),
        xxhash64(country).alias("country"),
        xxhash64(concat_ws(cells.DELIMITER, country, indicator, sex)).alias("series"),
    )
    # A plain projection would be collapsed into the sort-based aggregation, which would then
    # sort the long text cells instead of the hashes.
    hashed = feed.select(inline(array(sketch_inputs)))
    by_indicator = hashed.groupBy("indicator_code").agg(
        lit("indicator").alias("level"),
        count("*").alias("row_count"),
        theta_sketch_agg("country", _LOG_THETA_ENTRIES).alias("countries"),
        theta_sketch_agg("series", _LOG_THETA_ENTRIES).alias("series"),
    )
    overall = by_indicator.agg(
        lit("all").alias("level"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        theta_union_agg("countries", _LOG_THETA_ENTRIES).alias("countries"),
        theta_union_agg("series", _LOG_THETA_ENTRIES).alias("series"),
    )
    return by_indicator.unionByName(overall, allowMissingColumns=True).select(
        "level",
        "indicator_code",
        "row_count",
        theta_sketch_estimate("countries").alias("approx_countries"),
        theta_sketch_estimate("series").alias("approx_series"),
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return country-indicator pairs whose estimated share of rows is at least ``min_share``.

    Only frequent-items sketches are shuffled, regardless of the number of distinct pairs.
    """
    # Codes never contain the delimiter, so a pair can be parsed like any coded cell.
    pair = concat_ws(cells.DELIMITER, cells.code("ref_area"), cells.code("indicator"))
    max_tracked = lit(_MAX_TRACKED_PAIRS)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        feed.withColumn("merger", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", pair, max_tracked).alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), max_tracked)),
            "total_rows",
        )
        .filter(col("count") >= min_share * col("total_rows"))
        .select(
            cells.code("item").alias("country_code"),
            cells.label("item").alias("indicator_code"),
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def estimate_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the totals per indicator and decade."""
    decade = (col("year") - pmod("year", lit(10))).alias("decade")
    quantiles = percentile_approx("value", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        filter_finite_values(filter_observations(fact, sex=TOTAL))
        .groupBy("indicator_code", decade)
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def stratified_sample(fact: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible simple random sample per indicator, with sampling weights.

    Selects the rows with the smallest id hashes. Stratum sizes are used to prefilter the scan
    to an average of ``2 * size + 1000`` candidates per stratum; the probability of getting
    fewer than ``size`` is below 1e-200. Only the candidates are sorted or shuffled.
    """
    strata = fact.groupBy("indicator_code").agg(count("*").alias("stratum_rows"))
    stratum_rows = col("stratum_rows")
    id_hash = xxhash64(lit(seed), "id")
    sample_rank = row_number().over(
        Window.partitionBy("indicator_code").orderBy(id_hash, "id")
    )
    weight = stratum_rows / least(lit(size), stratum_rows)
    return (
        lookup_join(fact, materialize(strata, "strata"), "indicator_code")
        .filter(id_hash / 2.0**64 + 0.5 <= (2 * size + 1000) / stratum_rows)
        .withColumn("draw", sample_rank)
        .filter(col("draw") <= size)
        .select("id", *NATURAL_KEY, "value", stratum_rows, weight.alias("weight"))
    )
