"""Data quality audits of the stored warehouse: volume, coverage, integrity and consistency."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.operators import comparisons, consistency, coverage, integrity
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources.tables import DataFolder

_WITH_NAME_AND_DOMAIN = """
    stored_fact LEFT JOIN stored_country USING (country_code)
                LEFT JOIN stored_indicator USING (indicator_code)
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five stored tables."""
    return integrity.row_counts(DataFolder(spark, data_dir).tables())


TABLE_ROW_COUNTS_SQL = sql.row_counts(
    "table_name",
    fact_observation="stored_fact",
    dim_country="stored_country",
    dim_indicator="stored_indicator",
    dim_sex="sex_codes",
    dim_domain="programme_map",
)


def load_check_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under-five mortality per country in 2024, as a smoke check of a load."""
    data = DataFolder(spark, data_dir)
    return comparisons.load_check(data.fact, data.countries)


LOAD_CHECK_SNAPSHOT_SQL = f"""
    SELECT country_name, {sql.rounded("value", 1)} AS mortality_rate
    FROM {sql.mortality_2024()} JOIN stored_country USING (country_code)
"""


def loaded_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored fact rows per domain."""
    data = DataFolder(spark, data_dir)
    return coverage.records_per_domain(data.fact, data.indicators)


LOADED_DOMAIN_COUNTS_SQL = """
    SELECT domain, count(*) AS cnt
    FROM stored_fact JOIN stored_indicator USING (indicator_code) GROUP BY ALL
"""


def records_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per country to check for skew in data volume."""
    data = DataFolder(spark, data_dir)
    return coverage.records_per_country(data.fact, data.countries)


RECORDS_PER_COUNTRY_SQL = f"""
    SELECT country_name, count(*) AS record_count FROM {_WITH_NAME_AND_DOMAIN} GROUP BY ALL
"""


def records_per_country_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per country and domain."""
    return coverage.records_per_country_domain(
        _compute_country_domain_totals(spark, data_dir)
    )


RECORDS_PER_COUNTRY_DOMAIN_SQL = f"""
    SELECT country_name, domain, count(domain) AS record_count
    FROM {_WITH_NAME_AND_DOMAIN} GROUP BY ALL
"""


def sparse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and domain pairs with fewer than ten fact rows."""
    return coverage.sparse_groups(_compute_country_domain_totals(spark, data_dir))


SPARSE_GROUPS_SQL = (
    f"SELECT * FROM ({RECORDS_PER_COUNTRY_DOMAIN_SQL}) WHERE record_count < 10"
)


def domain_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all values per country and domain, deliberately mixing units to show the pitfall."""
    return coverage.domain_average(_compute_country_domain_totals(spark, data_dir))


DOMAIN_AVERAGE_SQL = f"""
    SELECT country_name, domain, avg(value) AS average_value
    FROM {_WITH_NAME_AND_DOMAIN} GROUP BY ALL
"""


def domain_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per country and domain only where all indicators share the same unit."""
    data = DataFolder(spark, data_dir)
    return consistency.domain_unit_check(data.fact, data.indicators)


DOMAIN_UNIT_CHECK_SQL = """
    SELECT country_code, domain, count(DISTINCT indicator_code) AS indicator_count,
           count(DISTINCT unit) AS unit_count,
           count(DISTINCT indicator_code) FILTER (unit IS NULL) AS unitless_count,
           unit_count = 1 AND unitless_count = 0 AS comparable,
           if(comparable, avg(value), NULL) AS average_value
    FROM stored_fact
    JOIN (SELECT *, nullif(unit_of_measure, '') AS unit FROM stored_indicator)
        USING (indicator_code)
    WHERE sex_code = '_T' AND isfinite(value)
    GROUP BY country_code, domain
"""


def country_domain_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness for every country and domain pair, including pairs with no facts."""
    data = DataFolder(spark, data_dir)
    return coverage.country_domain_completeness(
        data.fact, data.countries, data.indicators
    )


COUNTRY_DOMAIN_COMPLETENESS_SQL = """
    WITH expected AS (
        SELECT country_code,
               unnest((SELECT list(indicator_code) FROM stored_indicator)) AS indicator_code
        FROM stored_country
    )
    SELECT country_code, domain, count(id) AS record_count,
           count(DISTINCT indicator_code) FILTER (value IS NOT NULL) AS indicators_reported,
           count(DISTINCT indicator_code) AS indicators_total,
           CASE WHEN record_count = 0 THEN 'missing' WHEN record_count < 10 THEN 'sparse'
                ELSE 'ok' END AS status
    FROM expected JOIN stored_indicator USING (indicator_code)
    LEFT JOIN stored_fact USING (country_code, indicator_code)
    GROUP BY country_code, domain
"""


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range of vaccine coverage data for each country."""
    data = DataFolder(spark, data_dir)
    return coverage.indicator_coverage(data.fact, data.countries)


INDICATOR_COVERAGE_SQL = f"""
    SELECT country_name, min(year) AS earliest_year, max(year) AS latest_year,
           count(*) AS record_count
    FROM {_WITH_NAME_AND_DOMAIN} WHERE (indicator_code, sex_code) = ('IM_DTP3', '_T') GROUP BY ALL
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range and gaps of each time series."""
    return coverage.series_coverage(DataFolder(spark, data_dir).fact)


SERIES_COVERAGE_SQL = f"""
    SELECT {sql.SERIES_KEY}, min(year) AS earliest_year, max(year) AS latest_year,
           count(*) AS record_count, count(DISTINCT year) AS years_present,
           count(*) FILTER (gap > 0) AS gap_count, greatest(max(gap), 0) AS longest_gap,
           first(year ORDER BY gap DESC, year) FILTER (gap > 0) + 1 AS longest_gap_start
    FROM (
        SELECT *,
               lead(year::BIGINT) OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY year) - year - 1 AS gap
        FROM stored_fact WHERE isfinite(value)
    )
    GROUP BY {sql.SERIES_KEY}
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the fact columns that analyses depend on."""
    return integrity.null_profile(DataFolder(spark, data_dir).fact)


NULL_PROFILE_SQL = """
    SELECT count(*) AS total_rows,
           nullif(total_rows, 0) - count(value) AS null_value,
           nullif(total_rows, 0) - count(country_code) AS null_country,
           nullif(total_rows, 0) - count(indicator_code) AS null_indicator,
           nullif(total_rows, 0) - count(year) AS null_year,
           nullif(total_rows, 0) - count(sex_code) AS null_sex
    FROM stored_fact
"""


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose country, indicator or sex code has no match in its dimension."""
    data = DataFolder(spark, data_dir)
    return integrity.orphan_audit(
        data.fact, data.countries, data.indicators, data.sexes
    )


ORPHAN_AUDIT_SQL = f"""
    SELECT check_type, count(id) AS orphan_count
    FROM (SELECT unnest(['country', 'indicator', 'sex']) AS check_type)
    LEFT JOIN {sql.ORPHANS} USING (check_type) GROUP BY ALL
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched foreign keys of orphan facts so that the dimensions can be repaired."""
    data = DataFolder(spark, data_dir)
    return integrity.orphan_keys(data.fact, data.countries, data.indicators, data.sexes)


ORPHAN_KEYS_SQL = f"""
    SELECT check_type, code, count(*) AS orphan_count, min(id) AS first_id
    FROM {sql.ORPHANS} GROUP BY ALL
"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys and report whether their values conflict."""
    return integrity.duplicate_keys(DataFolder(spark, data_dir).fact)


DUPLICATE_KEY_AUDIT_SQL = f"""
    SELECT {sql.KEY}, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
           min(value) AS min_value, max(value) AS max_value, min(id) AS first_id, max(id) AS last_id
    FROM stored_fact GROUP BY ALL HAVING row_count > 1
"""


def bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with reversed bounds, out-of-bounds values or percentages outside 0-100."""
    data = DataFolder(spark, data_dir)
    return consistency.bounds_audit(data.fact, data.indicators)


BOUNDS_AUDIT_SQL = """
    SELECT id, country_code, indicator_code, value, lower_bound, upper_bound,
           CASE WHEN lower_bound > upper_bound THEN 'bounds_reversed'
                WHEN value < lower_bound THEN 'below_lower'
                WHEN value > upper_bound THEN 'above_upper'
                WHEN unit_of_measure = '%' AND (value < 0 OR value > 100) THEN 'percent_range'
           END AS problem
    FROM stored_fact LEFT JOIN stored_indicator USING (indicator_code)
    WHERE problem IS NOT NULL
"""


def total_vs_sexes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported totals that are inconsistent with their female and male values."""
    data = DataFolder(spark, data_dir)
    return consistency.audit_sex_totals(data.fact, data.indicators)


TOTAL_VS_SEXES_AUDIT_SQL = f"""
    SELECT country_code, indicator_code, year,
           f.value AS female_value, m.value AS male_value, t.value AS total_value,
           if(unit_of_measure = 'Persons', 'sum', 'between') AS rule
    FROM {sql.current_values_for_sex("F")} f
    JOIN {sql.current_values_for_sex("M")} m USING (country_code, indicator_code, year)
    JOIN {sql.CURRENT_TOTALS} t USING (country_code, indicator_code, year)
    JOIN stored_indicator USING (indicator_code)
    WHERE if(rule = 'sum', abs(t.value - (f.value + m.value)) > 1,
             t.value < least(f.value, m.value) OR t.value > greatest(f.value, m.value))
"""


def _compute_country_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return coverage.country_domain_totals(data.fact, data.countries, data.indicators)
