"""Filtering and deduplication of observations in the fact table.

The natural key of the fact table is not unique. Analyses that need one value per key use the
*current value*: the finite value with the highest id. This is a hash aggregation, so
duplicates are combined before the shuffle, regardless of how many a key has.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, when

from indicator_mart.codes import TOTAL
from indicator_mart.functions.measures import is_finite
from indicator_mart.schemas import NATURAL_KEY

TOTAL_KEY = ("country_code", "indicator_code", "year")


def filter_observations(
    fact: DataFrame,
    indicator: str | Iterable[str] | None = None,
    sex: str | Iterable[str] | None = None,
    year: int | Iterable[int] | None = None,
) -> DataFrame:
    """Filter the fact table. Each filter accepts a single value, an iterable, or None for all."""
    for column, filter_value in (
        ("indicator_code", indicator),
        ("sex_code", sex),
        ("year", year),
    ):
        if isinstance(filter_value, str | int):
            fact = fact.filter(col(column) == filter_value)
        elif filter_value is not None:
            fact = fact.filter(col(column).isin(*filter_value))
    return fact


def filter_finite_values(fact: DataFrame) -> DataFrame:
    """Return the rows that have a finite value."""
    return fact.filter(is_finite("value"))


def aggregate_fact_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``value_sum`` and ``first_id`` per group.

    ``df`` may also be this function's output at a finer grain, so reports can share one scan.
    """
    if "row_count" not in df.columns:
        df = df.withColumns(
            {
                "row_count": lit(1),
                "value_count": isnotnull("value").cast("int"),
                "value_sum": col("value"),
                "first_id": col("id"),
            }
        )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("row_count", "value_count", "value_sum")
    )
    return df.groupBy(*keys).agg(*sum_exprs, F.min("first_id").alias("first_id"))


def get_current_values(fact: DataFrame) -> DataFrame:
    """Return the current value for each natural key."""
    return (
        filter_finite_values(fact)
        .groupBy(*NATURAL_KEY)
        .agg(max_by("value", "id").alias("value"))
    )


def get_current_totals(fact: DataFrame) -> DataFrame:
    """Return the current value for both sexes combined, per country, indicator and year."""
    totals_df = filter_finite_values(filter_observations(fact, sex=TOTAL))
    return totals_df.groupBy(*TOTAL_KEY).agg(max_by("value", "id").alias("value"))


def last_loaded_if(column: str, condition: Column) -> Column:
    """Build an aggregate that takes ``column`` from the highest-id row matching ``condition``."""
    return max_by(column, when(condition, col("id")))


def max_if(column: str, condition: Column) -> Column:
    """Build an aggregate for the maximum of ``column`` over rows matching ``condition``."""
    return F.max(when(condition, col(column)))


def pivot_by_sex(fact: DataFrame, sex_codes: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per country, indicator and year with a current value for all given sexes.

    ``sex_codes`` maps a column prefix to a sex code: ``{"male": "M"}`` produces ``male_value``,
    ``male_lower_bound`` and ``male_upper_bound``.
    """
    agg_exprs = [
        last_loaded_if(column, col("sex_code") == sex).alias(f"{prefix}_{column}")
        for prefix, sex in sex_codes.items()
        for column in ("value", "lower_bound", "upper_bound")
    ]
    pivoted_df = (
        filter_finite_values(filter_observations(fact, sex=sex_codes.values()))
        .groupBy(*TOTAL_KEY)
        .agg(*agg_exprs)
    )
    return pivoted_df.dropna(subset=[f"{prefix}_value" for prefix in sex_codes])


def pivot_by_indicator(
    fact: DataFrame, indicator_codes: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per country and year; ``indicator_codes`` maps output columns to codes.

    Each column holds the indicator's current total, or null if there is none.
    """
    agg_exprs = [
        last_loaded_if("value", col("indicator_code") == code).alias(name)
        for name, code in indicator_codes.items()
    ]
    totals_df = filter_finite_values(
        filter_observations(fact, indicator_codes.values(), TOTAL)
    )
    return totals_df.groupBy("country_code", "year").agg(*agg_exprs)
