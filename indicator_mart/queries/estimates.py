"""Sketches, samples and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.models import (
    adjusted_trend,
    correlations,
    drop_risk,
    imputation,
    mortality,
    peer_clusters,
    significance,
)
from indicator_mart.operators import sketches
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources.tables import DataFolder


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct country and series counts in the feed, per indicator and overall."""
    return sketches.estimate_distinct_counts(DataFolder(spark, data_dir).feed)


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: country-indicator pairs with roughly 0.5% or more of the feed rows."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).feed)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value percentiles per indicator and decade."""
    return sketches.estimate_value_quantiles(DataFolder(spark, data_dir).fact)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 50 facts per indicator to check against the source."""
    return sketches.stratified_sample(DataFolder(spark, data_dir).fact)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations across countries and years."""
    return correlations.indicator_correlations(DataFolder(spark, data_dir).fact)


INDICATOR_CORRELATIONS_SQL = f"""
    WITH totals AS {sql.CURRENT_TOTALS}
    SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b,
           count(*) AS point_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM totals a JOIN totals b USING (country_code, year)
    WHERE a.indicator_code < b.indicator_code GROUP BY ALL HAVING point_count >= 30
"""


def coverage_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's yearly mean, adjusted for which countries reported that year."""
    return adjusted_trend.coverage_adjusted_trend(DataFolder(spark, data_dir).fact)


_SWEEPS = ",".join(f"""
    sweep_{iteration + 1} AS MATERIALIZED (
        SELECT *, avg(value - level) OVER (PARTITION BY indicator_code, country_code) AS shift
        FROM (SELECT country_code, indicator_code, year, value,
                     avg(value - shift) OVER (PARTITION BY indicator_code, year) AS level
              FROM sweep_{iteration})
    )""" for iteration in range(10))
COVERAGE_ADJUSTED_TREND_SQL = f"""
    WITH sweep_0 AS (SELECT *, 0 AS shift FROM {sql.CURRENT_TOTALS}), {_SWEEPS}
    SELECT indicator_code, year, count(*) AS country_count, avg(value) AS plain_mean,
           any_value(level) AS adjusted_mean
    FROM sweep_10 GROUP BY ALL
"""


def robust_mortality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's annual rate of mortality decline with an outlier-robust fit."""
    return mortality.robust_trend(DataFolder(spark, data_dir).fact)


def mortality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's mortality from 2019 to 2030, alongside the actual values."""
    return mortality.forecast(DataFolder(spark, data_dir).fact)


def mortality_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model mortality against vaccine coverage per income group, controlling for the trend."""
    data = DataFolder(spark, data_dir)
    return mortality.income_model(data.fact, data.countries)


def country_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four country clusters by mortality and coverage, as an alternative to income groups."""
    return peer_clusters.peer_clusters(DataFolder(spark, data_dir).fact)


def coverage_drop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's risk of a five-point annual drop in vaccine coverage, from 2018 on."""
    return drop_risk.coverage_drop_risk(DataFolder(spark, data_dir).fact)


def impute_missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the indicators a country never reported, using its other indicators and its peers."""
    data = DataFolder(spark, data_dir)
    return imputation.impute_missing(data.fact, data.countries, data.indicators)


def income_group_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for significant differences between income groups, per indicator and year."""
    data = DataFolder(spark, data_dir)
    return significance.income_group_tests(data.fact, data.countries)


INCOME_GROUP_SIGNIFICANCE_SQL = f"""
    WITH members AS (
        FROM {sql.CURRENT_TOTALS} JOIN stored_country USING (country_code)
        WHERE income_group <> 'Unknown'
        QUALIFY count(*) OVER (PARTITION BY indicator_code, year, income_group) > 1
    ), ranked AS (
        SELECT *, (rank() OVER ranking + count(*) OVER ranking - count(*) OVER field - 1) / 2 AS r
        FROM members
        WINDOW field AS (PARTITION BY indicator_code, year), ranking AS (field ORDER BY value)
    )
    SELECT indicator_code, year, count(DISTINCT income_group) AS group_count,
           count(*) AS country_count, sum(mean * mean) / nullif(sum(r * r), 0) AS explained_share,
           explained_share * (country_count - 1) AS h_statistic,
           -- The 95th percentiles of chi-square for one to five degrees of freedom.
           h_statistic > [3.841459, 5.991465, 7.814728, 9.487729, 11.070498][group_count - 1]
               AS significant
    FROM (
        SELECT *, avg(r) OVER (PARTITION BY indicator_code, year, income_group) AS mean FROM ranked
    )
    GROUP BY indicator_code, year HAVING group_count > 1
"""
