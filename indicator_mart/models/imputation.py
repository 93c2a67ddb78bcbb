"""Imputation of indicators that a country has never reported.

Each estimate starts from the mean of the country's peers (same region and income group) and is
adjusted by how the country differs from them on related indicators. The adjustment comes from a
few latent factors per country and indicator, fitted with distributed alternating least squares
(ALS). The data is not collected to the driver, and countries are never compared pairwise.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    avg,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sinh,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from indicator_mart.codes import PERCENT_UNIT
from indicator_mart.functions.measures import clip_to_range
from indicator_mart.operators.joins import lookup_join, with_indicator
from indicator_mart.operators.observations import (
    get_current_totals,
    filter_finite_values,
)
from indicator_mart.operators.ordering import with_row_number
from indicator_mart.sources.scratch import materialize

_HALF_LIFE_YEARS = 3
# A peer mean based on this many countries is shrunk halfway towards the overall mean.
_PEER_PRIOR = 5
_NUM_FACTORS = 4
_ITERATIONS = 8
_REGULARISATION = 0.15


def impute_missing(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Estimate the recent total for each known country and indicator without a value.

    ``indicators_used`` and ``peer_count`` show how much data supports each estimate.
    Indicators with no total for any known country are omitted.
    """
    peer_groups = countries.select(
        "country_code", struct("region", "income_group").alias("peers")
    )
    levels = materialize(
        recent_levels(fact, indicators).join(peer_groups, "country_code"), "levels"
    )
    stats = levels.groupBy("indicator_code", "domain", "is_percent").agg(
        avg("scaled").alias("mean"),
        stddev_pop("scaled").alias("deviation"),
        F.min("scaled").alias("lowest"),
        F.max("scaled").alias("highest"),
    )
    stats = _index_codes(stats, "indicator_code", "slot")
    z_scores = lookup_join(
        levels.drop("domain", "is_percent"), stats, "indicator_code"
    ).withColumn(
        "score", zeroifnull(try_divide(col("scaled") - col("mean"), "deviation"))
    )
    peer_means = materialize(
        z_scores.groupBy("slot", "peers").agg(
            count("*").alias("peer_count"),
            (F.sum("score") / (count("*") + _PEER_PRIOR)).alias("peer_score"),
        ),
        "peer-means",
    )
    residuals = lookup_join(z_scores, peer_means, ["slot", "peers"]).withColumn(
        "value", col("score") - col("peer_score")
    )
    country_index = levels.groupBy("country_code").agg(
        count("*").cast("int").alias("indicators_used")
    )
    country_index = _index_codes(country_index, "country_code", "member")
    country_factors, indicator_factors = _fit_latent_factors(
        residuals.join(country_index, "country_code")
    )
    products = zip_with("position", "loading", lambda x, y: x * y)
    predicted_residual = zeroifnull(
        aggregate(products, lit(0.0), lambda acc, x: acc + x)
    )
    reported = (
        filter_finite_values(fact).select("country_code", "indicator_code").distinct()
    )
    scaled = col("mean") + col("deviation") * (
        zeroifnull("peer_score") + predicted_residual
    )
    clipped = clip_to_range(scaled, col("lowest"), col("highest"))
    estimate = when(col("is_percent"), clipped).otherwise(sinh(clipped))
    return (
        peer_groups.join(
            country_index.join(country_factors, "member"), "country_code", "left"
        )
        .withColumn("slot", explode(sequence(lit(1), lit(stats.count()))))
        .transform(lookup_join, stats, "slot")
        .transform(lookup_join, indicator_factors, "slot")
        .transform(lookup_join, peer_means, ["slot", "peers"], "left")
        .join(reported, reported.columns, "left_anti")
        .select(
            "country_code",
            "indicator_code",
            "domain",
            estimate.alias("estimate"),
            zeroifnull("indicators_used").alias("indicators_used"),
            zeroifnull("peer_count").alias("peer_count"),
        )
    )


def recent_levels(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the recency-weighted median of each series' totals, as ``level`` and ``scaled``.

    Rates and counts span orders of magnitude, so everything except percentages is ``scaled``
    with the inverse hyperbolic sine, a log-like transform that is defined at zero.
    """
    window = Window.partitionBy("country_code", "indicator_code")
    age = F.max("year").over(window) - col("year").cast("double")
    cumulative_share = F.sum("weight").over(window.orderBy("value")) / F.sum(
        "weight"
    ).over(window)
    is_percent = col("unit_of_measure").eqNullSafe(PERCENT_UNIT)
    scaled = when(is_percent, col("level")).otherwise(asinh("level"))
    return (
        get_current_totals(fact)
        .withColumn("weight", F.pow(0.5, age / _HALF_LIFE_YEARS))
        .withColumn("share_so_far", cumulative_share)
        .filter("share_so_far >= 0.5")
        .groupBy("country_code", "indicator_code")
        .agg(F.min("value").alias("level"))
        .transform(with_indicator, indicators, "domain", "unit_of_measure")
        .withColumns({"is_percent": is_percent, "scaled": scaled})
        .drop("unit_of_measure")
    )


def _index_codes(df: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Assign each code a consecutive integer ID for use in ALS."""
    ordered = df.orderBy(code_col).withColumn("place", monotonically_increasing_id())
    indexed = with_row_number(materialize(ordered, "codes"), "place", id_col)
    return materialize(
        indexed.withColumn(id_col, col(id_col).cast("int")).drop("place"), "numbers"
    )


def _fit_latent_factors(residuals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit country and indicator factors whose dot products approximate the residuals.

    Returns (``member``, ``position``) for countries and (``slot``, ``loading``) for indicators.
    """
    spark = residuals.sparkSession
    residuals = materialize(residuals.select("member", "slot", "value"), "residuals")
    if residuals.isEmpty():
        country_factors = indicator_factors = spark.createDataFrame(
            [], "id int, features array<float>"
        )
    else:
        model = ALS(
            rank=_NUM_FACTORS,
            maxIter=_ITERATIONS,
            regParam=_REGULARISATION,
            numUserBlocks=spark.sparkContext.defaultParallelism,
            numItemBlocks=spark.sparkContext.defaultParallelism,
            userCol="member",
            itemCol="slot",
            ratingCol="value",
            seed=0,
        ).fit(residuals)
        country_factors = model.userFactors
        indicator_factors = model.itemFactors
    return (
        materialize(country_factors.toDF("member", "position"), "positions"),
        materialize(indicator_factors.toDF("slot", "loading"), "loadings"),
    )
