"""Kruskal-Wallis rank tests for significant differences between income groups."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from indicator_mart.codes import UNKNOWN
from indicator_mart.operators.groups import with_mid_rank
from indicator_mart.operators.joins import lookup_join, with_country
from indicator_mart.operators.observations import get_current_totals
from indicator_mart.sources.scratch import materialize


def income_group_tests(
    fact: DataFrame, countries: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Test each indicator and year with at least two known groups of two or more countries.

    ``explained_share`` is the between-group share of the rank variance. Both it and
    ``significant`` are null if all values are equal.
    """
    test_keys = ["indicator_code", "year"]
    group_keys = ["indicator_code", "year", "income_group"]
    classified = countries.filter(col("income_group") != UNKNOWN)
    country_count, group_count = classified.agg(
        count("*"), count_distinct("income_group")
    ).first()
    totals = materialize(
        with_country(get_current_totals(fact), classified, "income_group"), "totals"
    )
    valid_groups = materialize(
        totals.groupBy(group_keys).count().filter("count > 1").select(group_keys),
        "groups",
    )
    ranked = with_mid_rank(
        lookup_join(totals, valid_groups, group_keys, "left_semi"),
        test_keys,
        country_count,
    )

    centred_rank = col("beaten") - (col("group_size") - 1) / 2
    statistic = col("explained_share") * (col("country_count") - 1)
    critical_values = lit(
        [chi_square_critical_value(dof, alpha) for dof in range(1, group_count + 2)]
    )
    return (
        ranked.groupBy(group_keys)
        .agg(
            count("*").alias("size"),
            F.sum(centred_rank).alias("sum"),
            F.sum(centred_rank * centred_rank).alias("squares"),
        )
        .groupBy(test_keys)
        .agg(
            count("*").alias("group_count"),
            F.sum("size").alias("country_count"),
            expr("try_divide(sum(sum * sum / size), sum(squares))").alias(
                "explained_share"
            ),
        )
        .filter("group_count > 1")
        .withColumn("h_statistic", statistic)
        .withColumn(
            "significant",
            statistic > critical_values[col("group_count").cast("int") - 2],
        )
    )


def chi_square_critical_value(dof: int, alpha: float) -> float:
    """Find the chi-square value with upper-tail probability ``alpha``, using bisection."""

    def survival_function(value: float) -> float:
        half = value / 2
        powers = (dof % 2 / 2 + i for i in range(dof // 2))
        terms = (
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )
        return dof % 2 * math.erfc(math.sqrt(half)) + sum(terms)

    low, high = 0.0, 1.0
    while survival_function(high) > alpha:
        high *= 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if survival_function(middle) > alpha else (low, middle)
        )
    return high
