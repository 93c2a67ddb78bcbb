"""Data volume, coverage and completeness reports for the warehouse.

Reports group by country *name*: codes that share a name form one group, as do all codes
missing from the dimension. The fact table is pre-aggregated by country code, so the
dimension is joined to a few rows per country and a dominant country causes no skew.
``records_per_country`` and ``country_domain_totals`` also accept the output of
``aggregate_fact_stats`` in place of the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    get,
    inline,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from indicator_mart.codes import TOTAL, VACCINE_COVERAGE
from indicator_mart.functions.measures import years_between
from indicator_mart.operators.joins import with_indicator
from indicator_mart.operators.observations import (
    filter_finite_values,
    filter_observations,
    aggregate_fact_stats,
)
from indicator_mart.schemas import SERIES_KEY

SPARSE_THRESHOLD = 10


def records_per_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Count rows per country, in ascending order, to show whether the volume is balanced."""
    return (
        aggregate_fact_stats(fact, "country_code")
        .join(countries, "country_code", "left")
        .groupBy("country_name")
        .agg(F.sum("row_count").alias("record_count"))
        .orderBy("record_count", "country_name")
    )


def records_per_domain(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count rows per domain, in descending order, excluding indicators without a domain."""
    return (
        with_indicator(fact, indicators, "domain")
        .groupBy("domain")
        .agg(count("*").alias("cnt"))
        .orderBy(desc("cnt"), "domain")
    )


def country_domain_totals(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute ``record_count`` and ``average_value`` per country name and domain.

    Only rows with a domain are counted, so unknown indicators form a group with a count of 0.
    """
    joined_df = with_indicator(fact, indicators, "domain", how="left")
    stats_df = aggregate_fact_stats(joined_df, "country_code", "domain")
    return (
        stats_df.join(countries, "country_code", "left")
        .groupBy("country_name", "domain")
        .agg(
            F.sum(nvl2("domain", "row_count", lit(0))).alias("record_count"),
            try_divide(F.sum("value_sum"), F.sum("value_count")).alias("average_value"),
        )
    )


def records_per_country_domain(totals: DataFrame) -> DataFrame:
    """Return the record counts from ``country_domain_totals`` in ascending order."""
    counts_df = totals.select("country_name", "domain", "record_count")
    return counts_df.orderBy("record_count", "country_name", "domain")


def sparse_groups(totals: DataFrame, threshold: int = SPARSE_THRESHOLD) -> DataFrame:
    """Return the groups from ``country_domain_totals`` with fewer than ``threshold`` records."""
    return records_per_country_domain(totals.filter(col("record_count") < threshold))


def domain_average(totals: DataFrame) -> DataFrame:
    """Return the averages from ``country_domain_totals`` in descending order.

    These deliberately mix units to illustrate the problem; see
    ``consistency.domain_unit_check`` for unit-aware averages.
    """
    averages_df = totals.select("country_name", "domain", "average_value")
    return averages_df.orderBy(desc("average_value"), "country_name", "domain")


def country_domain_completeness(
    fact: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    threshold: int = SPARSE_THRESHOLD,
) -> DataFrame:
    """Classify every known country and domain pair as missing (no rows), sparse or ok."""
    reported_df = (
        fact.groupBy("country_code", "indicator_code")
        .agg(count("*").alias("records"), count("value").alias("values"))
        .transform(with_indicator, indicators, "domain")
        .groupBy("country_code", "domain")
        .agg(
            F.sum("records").alias("record_count"),
            count_if(col("values") > 0).alias("indicators_reported"),
        )
    )
    # Safe to collect: the domains are a short configured list that does not grow with the data.
    domains_df = indicators.groupBy("domain").agg(count("*").alias("indicators_total"))
    all_domains = domains_df.agg(
        collect_list(struct("domain", "indicators_total"))
    ).scalar()
    record_count = col("record_count")
    status = (
        when(record_count == 0, "missing")
        .when(record_count < threshold, "sparse")
        .otherwise("ok")
    )
    return (
        countries.withColumn("domains", all_domains)
        .select("country_code", inline("domains"))
        .join(reported_df, ["country_code", "domain"], "left")
        .fillna(0, ["record_count", "indicators_reported"])
        .select(*reported_df.columns, "indicators_total", status.alias("status"))
    )


def indicator_coverage(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = VACCINE_COVERAGE,
    sex: str = TOTAL,
) -> DataFrame:
    """Return an indicator's year range per country, to check before comparing countries."""
    return (
        filter_observations(fact, indicator, sex)
        .groupBy("country_code")
        .agg(
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            count("*").alias("rows"),
        )
        .join(countries, "country_code", "left")
        .groupBy("country_name")
        .agg(
            F.min("first").alias("earliest_year"),
            F.max("last").alias("latest_year"),
            F.sum("rows").alias("record_count"),
        )
        .orderBy("country_name")
    )


def series_coverage(fact: DataFrame) -> DataFrame:
    """Return the year range of each series and statistics on the gaps within it."""
    # The array size is bounded by the number of distinct years, regardless of row count.
    years = sort_array(collect_set("year"))
    gap_lengths = transform(
        "years", lambda year, index: years_between(year, get("years", index + 1)) - 1
    )
    longest_gap = col("longest_gap")
    year_before_longest_gap = element_at(
        "years", array_position("gaps", longest_gap).cast("int")
    )
    return (
        filter_finite_values(fact)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
            count("*").alias("record_count"),
            years.alias("years"),
        )
        .withColumn("gaps", gap_lengths)
        .withColumns(
            {
                "years_present": size("years").cast("bigint"),
                "gap_count": size(F.filter("gaps", lambda gap: gap > 0)).cast("bigint"),
                "longest_gap": zeroifnull(array_max("gaps")),
            }
        )
        .withColumn(
            "longest_gap_start", when(longest_gap > 0, year_before_longest_gap + 1)
        )
        .drop("years", "gaps")
    )
