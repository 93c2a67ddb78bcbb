"""Cross-country analyses: time series, trends, sex gaps and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.codes import (
    BIRTHS,
    MORTALITY,
    SNAPSHOT_YEAR,
    STEP_YEARS,
    VACCINE_COVERAGE,
)
from indicator_mart.operators import benchmarks, comparisons, integrity, sex_gaps
from indicator_mart.plans import marts, reports
from indicator_mart.queries import audits
from indicator_mart.queries import sql_parts as sql
from indicator_mart.queries.outputs import resolve_target
from indicator_mart.sources.tables import DataFolder

_RATES = sql.mortality_2024()
_KNOWN_RATES = f"{_RATES} JOIN stored_country USING (country_code)"
_GAP_COLUMNS = f"""
    country_name, {sql.rounded("female")} AS female_rate, {sql.rounded("male")} AS male_rate,
    {sql.rounded("male - female")} AS gender_gap
"""


def indicator_series(
    spark: SparkSession, data_dir: str, indicator: str = VACCINE_COVERAGE
) -> DataFrame:
    """Return each country's vaccine coverage for all years."""
    data = DataFolder(spark, data_dir)
    return comparisons.indicator_series(data.fact, data.countries, indicator)


INDICATOR_SERIES_SQL = """
    SELECT country_name, year, value AS percent_of_value
    FROM stored_fact JOIN stored_country USING (country_code)
    WHERE (indicator_code, sex_code) = ('IM_DTP3', '_T')
"""


def indicator_snapshot(
    spark: SparkSession,
    data_dir: str,
    indicator: str = VACCINE_COVERAGE,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """List countries by their 2024 vaccine coverage."""
    data = DataFolder(spark, data_dir)
    return comparisons.indicator_snapshot(data.fact, data.countries, indicator, year)


INDICATOR_SNAPSHOT_SQL = f"{INDICATOR_SERIES_SQL} AND year = 2024"


def indicator_at_years(
    spark: SparkSession, data_dir: str, indicator: str = VACCINE_COVERAGE
) -> DataFrame:
    """Return each country's vaccine coverage at ten-year intervals."""
    data = DataFolder(spark, data_dir)
    return comparisons.indicator_series(
        data.fact, data.countries, indicator, years=STEP_YEARS
    )


INDICATOR_AT_YEARS_SQL = f"{INDICATOR_SERIES_SQL} AND year IN {sql.STEP_YEARS}"


def period_change(
    spark: SparkSession, data_dir: str, indicator: str = MORTALITY
) -> DataFrame:
    """Under-five mortality at ten-year steps, with the previous rate and the change."""
    data = DataFolder(spark, data_dir)
    period_rates = comparisons.period_steps(data.fact, data.countries, indicator)
    return comparisons.period_change(period_rates)


PERIOD_CHANGE_SQL = sql.trend_report("stored_fact", "stored_country")


def breakdown_by_sex(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Under-five mortality in 2024 for each country and sex."""
    data = DataFolder(spark, data_dir)
    return sex_gaps.breakdown_by_sex(
        data.fact, data.countries, data.sexes, indicator, year
    )


BREAKDOWN_BY_SEX_SQL = f"""
    SELECT country_name, sex_name, {sql.rounded("value")} AS deaths_per_1000_live_births_2024
    FROM stored_fact JOIN stored_country USING (country_code) JOIN sex_codes USING (sex_code)
    WHERE (indicator_code, year) = ('CME_MRY0T4', 2024) AND sex_code <> '_T'
"""


def gap_row_pairs(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compute the 2024 mortality gap for each pair of male and female rows within a country."""
    data = DataFolder(spark, data_dir)
    return sex_gaps.gap_row_pairs(data.fact, data.countries, indicator, year)


GAP_ROW_PAIRS_SQL = f"""
    SELECT {_GAP_COLUMNS}
    FROM stored_country
    NATURAL JOIN (SELECT country_code, value AS female FROM {sql.mortality_2024(sex="F")})
    NATURAL JOIN (SELECT country_code, value AS male FROM {sql.mortality_2024(sex="M")})
"""


def gap_per_country(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compute one 2024 mortality gap per country, keeping countries with data for only one sex."""
    data = DataFolder(spark, data_dir)
    return sex_gaps.gap_per_country(data.fact, data.countries, indicator, year)


GAP_PER_COUNTRY_SQL = f"""
    SELECT {_GAP_COLUMNS}
    FROM (
        SELECT country_name, max(value) FILTER (sex_code = 'F') AS female,
               max(value) FILTER (sex_code = 'M') AS male
        FROM ({sql.mortality_2024(sex="F")} UNION ALL {sql.mortality_2024(sex="M")})
        JOIN stored_country USING (country_code) GROUP BY ALL
    )
"""


def sex_gap_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sex gap per country, indicator and year, flagging disjoint uncertainty ranges."""
    return sex_gaps.compute_all_gaps(DataFolder(spark, data_dir).fact)


SEX_GAP_ALL_SERIES_SQL = f"""
    SELECT country_code, indicator_code, year, f.value AS female_value, m.value AS male_value,
           m.value - f.value AS gap, m.value / nullif(f.value, 0) AS ratio,
           if(f.lower_bound <= f.upper_bound AND m.lower_bound <= m.upper_bound,
              greatest(f.lower_bound, m.lower_bound) > least(f.upper_bound, m.upper_bound),
              NULL) AS ranges_apart
    FROM {sql.current_values_for_sex("F")} f
    JOIN {sql.current_values_for_sex("M")} m USING (country_code, indicator_code, year)
"""


def sex_gap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per indicator and year whether all gaps have the same sign, and find the widest."""
    return sex_gaps.compute_gap_consistency(DataFolder(spark, data_dir).fact)


SEX_GAP_CONSISTENCY_SQL = f"""
    SELECT indicator_code, year, count(*) FILTER (gap > 0) AS male_higher,
           count(*) FILTER (gap < 0) AS female_higher, count(*) FILTER (gap = 0) AS equal_count,
           bool_and(gap > 0) OR bool_and(gap < 0) AS consistent,
           first(country_code ORDER BY abs(gap) DESC, country_code) AS widest_country,
           first(gap ORDER BY abs(gap) DESC, country_code) AS widest_gap
    FROM ({SEX_GAP_ALL_SERIES_SQL}) GROUP BY ALL
"""


def group_average(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """The mean under-five mortality of each income group in 2024."""
    data = DataFolder(spark, data_dir)
    return benchmarks.group_average(data.fact, data.countries, indicator, year)


GROUP_AVERAGE_SQL = f"""
    SELECT income_group, {sql.rounded("avg(value)")} AS avg_mortality_rate,
           count(*) AS country_count
    FROM {_KNOWN_RATES} GROUP BY ALL
"""


def birth_weighted_group_average(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    weight_indicator: str = BIRTHS,
) -> DataFrame:
    """Compute birth-weighted and unweighted mean mortality per income group and year."""
    data = DataFolder(spark, data_dir)
    return benchmarks.weighted_group_average(
        data.fact, data.countries, indicator, weight_indicator
    )


BIRTH_WEIGHTED_GROUP_AVERAGE_SQL = f"""
    WITH births AS (
        SELECT country_code, year, value AS weight FROM {sql.CURRENT_TOTALS}
        WHERE indicator_code = 'POP_BIRTHS' AND value > 0
    )
    SELECT income_group, year, count(*) AS country_count, avg(value) AS plain_mean,
           count(*) = 1 AS too_small, count(weight) AS weighted_count,
           sum(value * weight) / sum(weight) AS weighted_mean
    FROM {sql.CURRENT_TOTALS} JOIN stored_country USING (country_code)
    LEFT JOIN births USING (country_code, year)
    WHERE indicator_code = 'CME_MRY0T4' GROUP BY ALL
"""


def benchmark_all_rows(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compare each country's 2024 mortality with the mean of all stored rows, including orphans."""
    data = DataFolder(spark, data_dir)
    return benchmarks.against_all_rows(data.fact, data.countries, indicator, year)


BENCHMARK_ALL_ROWS_SQL = sql.benchmark(
    _RATES, "stored_country", f"SELECT avg(value) FROM {_RATES}"
)


def benchmark_known_countries(
    spark: SparkSession,
    data_dir: str,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Compare each country's 2024 mortality with the mean of the countries in the dimension."""
    data = DataFolder(spark, data_dir)
    return benchmarks.against_known_countries(
        data.fact, data.countries, indicator, year
    )


BENCHMARK_KNOWN_COUNTRIES_SQL = sql.benchmark(
    _RATES, "stored_country", f"SELECT avg(value) FROM {_KNOWN_RATES}"
)


def benchmark_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the benchmark against the rounded mean as a view, and read it back."""
    return marts.publish_benchmark(DataFolder(spark, data_dir))


BENCHMARK_VIEW_SQL = sql.benchmark_view("stored_fact", "stored_country")


def region_benchmark_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country with its regional mean for every indicator and year."""
    data = DataFolder(spark, data_dir)
    return benchmarks.compare_to_region_mean(data.fact, data.countries)


REGION_BENCHMARK_ALL_INDICATORS_SQL = f"""
    SELECT country_code, indicator_code, year, region, value,
           count(*) OVER peers AS peer_count, avg(value) OVER peers AS regional_avg,
           if(value - regional_avg > abs(regional_avg) / 1e9, 'Above Average', 'Below Average')
               AS status
    FROM {sql.CURRENT_TOTALS} JOIN stored_country USING (country_code)
    WINDOW peers AS (PARTITION BY region, indicator_code, year)
"""


def indicator_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five countries per indicator and year."""
    data = DataFolder(spark, data_dir)
    return benchmarks.top_countries(data.fact, data.countries)


INDICATOR_TOP_COUNTRIES_SQL = " UNION ALL ".join(f"""
    SELECT indicator_code, year, '{side}' AS side,
           row_number() OVER (
               PARTITION BY indicator_code, year ORDER BY value {direction}, country_code
           )::INTEGER AS place,
           country_code, country_name, value
    FROM {sql.CURRENT_TOTALS} JOIN stored_country USING (country_code) QUALIFY place <= 5
    """ for side, direction in (("highest", "DESC"), ("lowest", "ASC")))


def domain_percentile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean percentile per domain and year, which avoids mixing units."""
    data = DataFolder(spark, data_dir)
    return benchmarks.domain_percentile_score(data.fact, data.indicators)


DOMAIN_PERCENTILE_SCORE_SQL = f"""
    SELECT country_code, domain, year, count(*) AS indicator_count,
           avg(100 * (smaller + equal / 2) / rivals) AS mean_percentile
    FROM (
        SELECT *, rank() OVER (PARTITION BY indicator_code, year ORDER BY value) - 1 AS smaller,
               count(*) OVER (PARTITION BY indicator_code, year, value) - 1 AS equal,
               count(*) OVER (PARTITION BY indicator_code, year) - 1 AS rivals
        FROM {sql.CURRENT_TOTALS} JOIN stored_indicator USING (indicator_code)
    )
    WHERE rivals > 0 GROUP BY ALL
"""


def run_analysis_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the eighteen standard audits and analyses, and return their row counts."""
    published = reports.run_suite(
        DataFolder(spark, data_dir), resolve_target(spark, target)
    )
    return integrity.row_counts(published, "report_name")


RUN_ANALYSIS_SUITE_SQL = sql.row_counts(
    "report_name",
    records_per_country=f"({audits.RECORDS_PER_COUNTRY_SQL})",
    records_per_country_domain=f"({audits.RECORDS_PER_COUNTRY_DOMAIN_SQL})",
    sparse_groups=f"({audits.SPARSE_GROUPS_SQL})",
    indicator_coverage=f"({audits.INDICATOR_COVERAGE_SQL})",
    null_profile=f"({audits.NULL_PROFILE_SQL})",
    orphan_audit=f"({audits.ORPHAN_AUDIT_SQL})",
    domain_average=f"({audits.DOMAIN_AVERAGE_SQL})",
    indicator_series=f"({INDICATOR_SERIES_SQL})",
    indicator_snapshot=f"({INDICATOR_SNAPSHOT_SQL})",
    indicator_at_years=f"({INDICATOR_AT_YEARS_SQL})",
    period_change=f"({PERIOD_CHANGE_SQL})",
    breakdown_by_sex=f"({BREAKDOWN_BY_SEX_SQL})",
    gap_row_pairs=f"({GAP_ROW_PAIRS_SQL})",
    gap_per_country=f"({GAP_PER_COUNTRY_SQL})",
    group_average=f"({GROUP_AVERAGE_SQL})",
    benchmark_all_rows=f"({BENCHMARK_ALL_ROWS_SQL})",
    benchmark_view=f"({BENCHMARK_VIEW_SQL})",
    benchmark_known_countries=f"({BENCHMARK_KNOWN_COUNTRIES_SQL})",
)
