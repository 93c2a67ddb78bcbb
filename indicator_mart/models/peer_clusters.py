"""Clustering of countries into peer groups by mortality and vaccine coverage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log,
    median,
    stddev_pop,
    struct,
)

from indicator_mart.codes import MORTALITY, VACCINE_COVERAGE
from indicator_mart.operators.observations import pivot_by_indicator
from indicator_mart.sources.scratch import materialize

_MAX_ITERATIONS = 200
_MAX_STARTS = 10


def peer_clusters(
    fact: DataFrame,
    num_clusters: int = 4,
    first_year: int = 2015,
    last_year: int = 2024,
) -> DataFrame:
    """Cluster countries with k-means on their standardised log mortality and coverage.

    Both are medians over the given years. Clusters are numbered from 1 by ascending mortality.
    """
    period_df = fact.filter(F.col("year").between(first_year, last_year))
    profiles = materialize(
        pivot_by_indicator(
            period_df, {"mortality": MORTALITY, "coverage": VACCINE_COVERAGE}
        )
        .groupBy("country_code")
        .agg(*(median(name).alias(name) for name in ("mortality", "coverage")))
        .filter("mortality > 0 AND coverage IS NOT NULL")
        .sortWithinPartitions("country_code"),
        "country-profiles",
    )
    k = profiles.select("mortality", "coverage").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(1))

    features_df = _with_features(profiles)
    # An initialisation can leave a cluster empty, so retry with a different seed.
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, initSteps=3).fit(
            features_df
        )
        clustered = model.transform(features_df)
        means = (
            clustered.groupBy("prediction")
            .agg(avg("mortality"), avg("coverage"))
            .collect()
        )
        if len(means) == k:
            break
    else:
        raise ArithmeticError(f"none of {_MAX_STARTS} starts used all {k} clusters")
    sorted_ids = [row.prediction for row in sorted(means, key=lambda row: row[1:])]
    cluster_number = array_position(lit(sorted_ids), F.col("prediction")).cast("int")
    return clustered.select(*profiles.columns, cluster_number.alias("cluster"))


def _with_features(profiles: DataFrame) -> DataFrame:
    features = (log("mortality"), F.col("coverage"))
    stats = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return profiles.withColumn("features", array_to_vector(array(*scaled)))
