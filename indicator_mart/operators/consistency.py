"""Consistency checks on value bounds, units of measure and totals by sex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from indicator_mart.codes import COUNT_UNIT, FEMALE, MALE, PERCENT_UNIT, TOTAL
from indicator_mart.operators.joins import with_indicator
from indicator_mart.operators.observations import (
    filter_finite_values,
    filter_observations,
    pivot_by_sex,
)


def bounds_audit(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return rows with reversed bounds, an out-of-bounds value, or a percentage outside 0-100."""
    value = col("value")
    lower = col("lower_bound")
    upper = col("upper_bound")
    violation_type = (
        when(lower > upper, "bounds_reversed")
        .when(value < lower, "below_lower")
        .when(value > upper, "above_upper")
        .when(
            (col("unit_of_measure") == PERCENT_UNIT) & ~value.between(0, 100),
            "percent_range",
        )
    )
    return (
        with_indicator(fact, indicators, "unit_of_measure", how="left")
        .withColumn("problem", violation_type)
        .filter("problem IS NOT NULL")
        .select("id", "country_code", "indicator_code", value, lower, upper, "problem")
    )


def audit_sex_totals(
    fact: DataFrame, indicators: DataFrame, sum_tolerance: float = 1
) -> DataFrame:
    """Return reported totals that are inconsistent with the female and male values.

    A count of persons must equal their sum within ``sum_tolerance``; any other total must
    lie between them.
    """
    female = col("female_value")
    male = col("male_value")
    total = col("total_value")
    is_count = col("unit_of_measure") == COUNT_UNIT
    is_inconsistent = when(
        is_count, F.abs(total - (female + male)) > sum_tolerance
    ).otherwise(~total.between(least(female, male), greatest(female, male)))
    rule = when(is_count, "sum").otherwise("between").alias("rule")
    pivoted_df = pivot_by_sex(fact, {"female": FEMALE, "male": MALE, "total": TOTAL})
    return (
        with_indicator(pivoted_df, indicators, "unit_of_measure")
        .filter(is_inconsistent)
        .select("country_code", "indicator_code", "year", female, male, total, rule)
    )


def domain_unit_check(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the mean per country and domain, null unless all its indicators share one unit."""
    indicator_stats_df = (
        filter_finite_values(filter_observations(fact, sex=TOTAL))
        .groupBy("country_code", "indicator_code")
        .agg(F.sum("value").alias("value_sum"), count("*").alias("value_count"))
    )
    unit = nullif("unit_of_measure", lit(""))
    is_comparable = (col("unit_count") == 1) & (col("unitless_count") == 0)
    return (
        with_indicator(indicator_stats_df, indicators, "domain", "unit_of_measure")
        .groupBy("country_code", "domain")
        .agg(
            count("*").alias("indicator_count"),
            count_distinct(unit).alias("unit_count"),
            count_if(unit.isNull()).alias("unitless_count"),
            (F.sum("value_sum") / F.sum("value_count")).alias("mean"),
        )
        .withColumns(
            {
                "comparable": is_comparable,
                "average_value": when(is_comparable, col("mean")),
            }
        )
        .drop("mean")
    )
