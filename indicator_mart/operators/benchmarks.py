"""Cross-country benchmarks: group averages, comparisons to the mean and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from indicator_mart.codes import BIRTHS, MORTALITY, SNAPSHOT_YEAR, TOTAL
from indicator_mart.functions.measures import round_half_up, benchmark_label
from indicator_mart.operators.groups import with_group_mean, with_mid_rank
from indicator_mart.operators.joins import with_country, with_indicator
from indicator_mart.operators.observations import (
    TOTAL_KEY,
    get_current_totals,
    pivot_by_indicator,
    filter_observations,
)
from indicator_mart.operators.ordering import sort_slice

# Relative margin by which a value must exceed a mean, to rule out floating-point summation error.
_MEAN_TOLERANCE = 1e-9


def group_average(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
    attribute: str = "income_group",
) -> DataFrame:
    """Compute the unweighted mean per country attribute. ``country_count`` counts rows."""
    return (
        with_country(
            filter_observations(fact, indicator, TOTAL, year), countries, attribute
        )
        .groupBy(attribute)
        .agg(
            round_half_up(avg("value")).alias("avg_mortality_rate"),
            count("*").alias("country_count"),
        )
        .orderBy(desc("avg_mortality_rate"), attribute)
    )


def weighted_group_average(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    weight_indicator: str = BIRTHS,
    attribute: str = "income_group",
) -> DataFrame:
    """Compute the mean per group and year, both unweighted and weighted by another indicator."""
    rates = pivot_by_indicator(fact, {"rate": indicator, "weight": weight_indicator})
    weight = when(col("weight") > 0, col("weight"))
    return (
        rates.filter("rate IS NOT NULL")
        .join(countries, "country_code")
        .groupBy(attribute, "year")
        .agg(
            count("*").alias("country_count"),
            avg("rate").alias("plain_mean"),
            (count("*") == 1).alias("too_small"),
            count(weight).alias("weighted_count"),
            try_divide(F.sum(col("rate") * weight), F.sum(weight)).alias(
                "weighted_mean"
            ),
        )
    )


def against_all_rows(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compare known countries to the unrounded mean of all rows, including orphan rows."""
    observations = filter_observations(fact, indicator, TOTAL, year)
    return _compare_to_mean(
        with_country(observations, countries, "country_name"), observations
    )


def against_known_countries(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compare known countries to the unrounded mean of the rows that match ``countries``."""
    matched_df = with_country(
        filter_observations(fact, indicator, TOTAL, year), countries, "country_name"
    )
    return _compare_to_mean(matched_df, matched_df)


def compare_to_region_mean(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Compare each current total to its region's mean for that indicator and year."""
    totals = get_current_totals(fact).join(
        countries.select("country_code", "region"), "country_code"
    )
    # A region has at most one value per country.
    with_mean_df = with_group_mean(
        totals, ["indicator_code", "year", "region"], countries.count()
    )
    mean = col("group_mean")
    return with_mean_df.select(
        *TOTAL_KEY,
        "region",
        "value",
        col("group_size").alias("peer_count"),
        mean.alias("regional_avg"),
        benchmark_label(col("value") - mean > F.abs(mean) * _MEAN_TOLERANCE).alias(
            "status"
        ),
    )


def top_countries(fact: DataFrame, countries: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest and lowest countries for each indicator and year.

    Spark pushes the row number limit down into each task, so only each task's local
    top rows are shuffled.
    """
    value = col("value")
    window = Window.partitionBy("indicator_code", "year", "side").orderBy(
        when(col("side") == "highest", -value).otherwise(value), "country_code"
    )
    return (
        get_current_totals(fact)
        .join(countries, "country_code")
        .withColumn("side", explode(lit(["highest", "lowest"])))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
        .select(
            "indicator_code",
            "year",
            "side",
            "place",
            "country_code",
            "country_name",
            value,
        )
    )


def domain_percentile_score(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Average each country's percentile ranks per domain and year, giving a unitless score."""
    group_keys = ["indicator_code", "year"]
    # Doubling the estimate gives an upper bound even when it is five standard errors too low.
    size_bound = 2 * approx_count_distinct("country_code", rsd=0.1)
    sizes = (
        filter_observations(fact, sex=TOTAL)
        .groupBy(*group_keys)
        .agg(size_bound.alias("rivals"))
    )
    (max_group_size,) = sizes.agg(zeroifnull(F.max("rivals"))).first()
    totals = with_indicator(get_current_totals(fact), indicators, "domain")
    percentile = 100 * col("beaten") / (col("group_size") - 1)
    return (
        with_mid_rank(totals, group_keys, max_group_size)
        .filter("group_size > 1")
        .groupBy("country_code", "domain", "year")
        .agg(
            count("*").alias("indicator_count"),
            avg(percentile).alias("mean_percentile"),
        )
    )


def _compare_to_mean(df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Label each row of ``df`` by whether it exceeds the mean of ``baseline_df``.

    The mean is a scalar subquery, since an unpartitioned window would run in a single task.
    """
    mean = baseline_df.agg(avg("value")).scalar()
    return (
        df.withColumn("mortality_rate", round_half_up("value"))
        .transform(sort_slice, desc("mortality_rate"), "country_name")
        .select(
            "country_name",
            "mortality_rate",
            round_half_up(mean).alias("regional_avg"),
            benchmark_label(col("value") > mean).alias("status"),
        )
    )
