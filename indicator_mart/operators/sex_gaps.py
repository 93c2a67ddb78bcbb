"""Differences between male and female values. A gap is always male minus female."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from indicator_mart.codes import FEMALE, MALE, MORTALITY, SNAPSHOT_YEAR, TOTAL
from indicator_mart.functions.measures import round_half_up
from indicator_mart.operators.joins import lookup_join, with_country
from indicator_mart.operators.observations import (
    TOTAL_KEY,
    max_if,
    filter_observations,
    pivot_by_sex,
)
from indicator_mart.operators.ordering import sort_slice
from indicator_mart.session import get_shuffle_partitions
from indicator_mart.sources.scratch import materialize


def breakdown_by_sex(
    fact: DataFrame,
    countries: DataFrame,
    sexes: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
    measure: str = "deaths_per_1000_live_births",
) -> DataFrame:
    """Return one year's values by country and known sex, excluding totals."""
    by_sex = filter_observations(fact, indicator, year=year).filter(
        col("sex_code") != TOTAL
    )
    enriched = with_country(
        lookup_join(by_sex, sexes, "sex_code"), countries, "country_name"
    )
    return sort_slice(enriched, "country_name", "sex_name").select(
        "country_name", "sex_name", round_half_up("value").alias(f"{measure}_{year}")
    )


def gap_per_country(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compute one gap per country name from each sex's maximum value; null if a sex is missing."""
    sex = col("sex_code")
    return _format_gap_report(
        filter_observations(fact, indicator, (FEMALE, MALE), year)
        .transform(with_country, countries, "country_name")
        .groupBy("country_name")
        .agg(
            max_if("value", sex == FEMALE).alias("female"),
            max_if("value", sex == MALE).alias("male"),
        )
    )


def gap_row_pairs(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
    rows_per_stripe: int = 1000,
) -> DataFrame:
    """Compute the gap for every pair of male and female rows within a country.

    Unlike ``gap_per_country``, this exposes the fan-out from duplicates: m male and f
    female rows produce m * f results. The join is salted to distribute that work: each sex's
    rows are hashed into buckets (stripes), and each male stripe is joined to each female
    stripe. A country with few rows has one stripe per sex, so its rows are not replicated.
    """
    rows = filter_observations(fact, indicator, (FEMALE, MALE), year)
    rows = materialize(
        rows.select("id", "country_code", "sex_code", "value"), "sex-slice"
    )
    sex_filters = {"female": col("sex_code") == FEMALE, "male": col("sex_code") == MALE}
    stripe_counts = rows.groupBy("country_code").agg(
        *(
            ceil(count_if(condition) / rows_per_stripe).alias(f"{sex}_stripes")
            for sex, condition in sex_filters.items()
        )
    )
    country_stripes = stripe_counts.filter(
        "female_stripes > 0 AND male_stripes > 0"
    ).join(countries.select("country_code", "country_name"), "country_code")
    enriched = lookup_join(
        rows, materialize(country_stripes, "stripes"), "country_code"
    )
    join_keys = ["country_code", "country_name", "female_stripe", "male_stripe"]

    def salt_rows(sex: str, other_sex: str) -> DataFrame:
        other_stripe_ids = sequence(lit(0), col(f"{other_sex}_stripes") - 1)
        salted = enriched.filter(sex_filters[sex]).select(
            "country_code",
            "country_name",
            pmod(xxhash64("id"), f"{sex}_stripes").alias(f"{sex}_stripe"),
            explode(other_stripe_ids).alias(f"{other_sex}_stripe"),
            col("id").alias(f"{sex}_id"),
            col("value").alias(sex),
        )
        # An explicit partition count stops AQE from coalescing partitions that have small
        # input but large join output.
        return salted.repartition(get_shuffle_partitions(fact.sparkSession), *join_keys)

    pairs = salt_rows("male", "female").join(
        salt_rows("female", "male").hint("merge"), join_keys
    )
    return _format_gap_report(pairs, "male_id", "female_id")


def compute_all_gaps(fact: DataFrame) -> DataFrame:
    """Compute the gap per country, indicator and year, and flag non-overlapping ranges."""
    female = col("female_value")
    male = col("male_value")
    female_lower, female_upper = _get_bound_columns("female")
    male_lower, male_upper = _get_bound_columns("male")
    ranges_disjoint = when(
        (female_lower <= female_upper) & (male_lower <= male_upper),
        (female_lower > male_upper) | (male_lower > female_upper),
    )
    return pivot_by_sex(fact, {"female": FEMALE, "male": MALE}).select(
        *TOTAL_KEY,
        female,
        male,
        (male - female).alias("gap"),
        try_divide(male, female).alias("ratio"),
        ranges_disjoint.alias("ranges_apart"),
    )


def compute_gap_consistency(fact: DataFrame) -> DataFrame:
    """Report the widest gap per indicator and year, and whether all gaps have the same sign."""
    gap = col("gap")
    widest = F.min(struct((-F.abs(gap)).alias("narrowness"), "country_code", gap))
    return (
        compute_all_gaps(fact)
        .groupBy("indicator_code", "year")
        .agg(
            count_if(gap > 0).alias("male_higher"),
            count_if(gap < 0).alias("female_higher"),
            count_if(gap == 0).alias("equal_count"),
            ((F.min(gap) > 0) | (F.max(gap) < 0)).alias("consistent"),
            widest["country_code"].alias("widest_country"),
            widest["gap"].alias("widest_gap"),
        )
    )


def _get_bound_columns(prefix: str) -> tuple[Column, Column]:
    return col(f"{prefix}_lower_bound"), col(f"{prefix}_upper_bound")


def _format_gap_report(pairs: DataFrame, *tie_breakers: str) -> DataFrame:
    """Round rates and gaps, and sort by gap in descending order."""
    return (
        pairs.withColumn("gender_gap", round_half_up(col("male") - col("female")))
        .orderBy(desc("gender_gap"), "country_name", *tie_breakers)
        .select(
            "country_name",
            round_half_up("female").alias("female_rate"),
            round_half_up("male").alias("male_rate"),
            "gender_gap",
        )
    )
