"""Intermediate load steps and row-level audit details, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.functions import cells
from indicator_mart.operators import feed_audits, integrity, staging
from indicator_mart.operators.feed_audits import profile_cell_parsing
from indicator_mart.operators.ordering import with_row_number
from indicator_mart.queries import sql_parts as sql
from indicator_mart.schemas import OPTIONAL_HEADERS, REQUIRED_HEADERS
from indicator_mart.sources.default_lookups import CATALOG, build_default_lookups
from indicator_mart.sources.tables import DataFolder


def _build_parsed_values_sql(column: str, select_exprs: str) -> str:
    return f"""
        SELECT cell, {select_exprs}, count(*) AS row_count
        FROM (SELECT coalesce({column}, '') AS cell FROM raw_feed) GROUP BY cell
    """


def sex_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw sex value with its parsed code."""
    return profile_cell_parsing(
        DataFolder(spark, data_dir).feed, "sex", sex_code=cells.code
    )


SEX_READINGS_SQL = _build_parsed_values_sql(
    "sex", f"{sql.parse_code('cell')} AS sex_code"
)


def country_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct ref_area into a code and name. Null names are rejected on load."""
    feed_df = DataFolder(spark, data_dir).feed
    return profile_cell_parsing(
        feed_df, "ref_area", country_code=cells.code, country_name=cells.label
    )


COUNTRY_READINGS_SQL = _build_parsed_values_sql(
    "ref_area",
    f"{sql.parse_code('cell')} AS country_code, {sql.parse_label('cell')} AS country_name",
)


def unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw unit_measure with its parsed unit."""
    feed_df = DataFolder(spark, data_dir).feed
    return profile_cell_parsing(
        feed_df, "unit_measure", unit_of_measure=cells.unit_label
    )


UNIT_READINGS_SQL = _build_parsed_values_sql(
    "unit_measure", f"{sql.parse_unit('cell')} AS unit_of_measure"
)


def status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw obs_status with its parsed status."""
    feed_df = DataFolder(spark, data_dir).feed
    return profile_cell_parsing(feed_df, "obs_status", obs_status=cells.status_label)


STATUS_READINGS_SQL = _build_parsed_values_sql(
    "obs_status", f"{sql.status('cell')} AS obs_status"
)


def year_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time_period with its parsed year. Null years are rejected on load."""
    return profile_cell_parsing(
        DataFolder(spark, data_dir).feed, "time_period", year=cells.year
    )


YEAR_READINGS_SQL = _build_parsed_values_sql(
    "time_period", f"{sql.year('cell')} AS year"
)


def value_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw obs_value with its parsed number, or null if unparseable."""
    return profile_cell_parsing(
        DataFolder(spark, data_dir).feed, "obs_value", value=cells.number
    )


VALUE_READINGS_SQL = _build_parsed_values_sql(
    "obs_value", f"{sql.number('cell')} AS value"
)


def optional_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit, source and status of every feed row, defaulting to empty strings."""
    feed_df = staging.with_optional_columns(DataFolder(spark, data_dir).feed)
    return feed_df.select("seq", *OPTIONAL_HEADERS)


OPTIONAL_CELLS_SQL = """
    SELECT seq, coalesce(unit_measure, '') AS unit_measure,
           coalesce(data_source, '') AS data_source, coalesce(obs_status, '') AS obs_status
    FROM raw_feed
"""


def kept_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed feed rows that match the indicator allowlist."""
    data = DataFolder(spark, data_dir)
    return staging.filter_catalogued_rows(data.feed, data.catalog).select(
        "seq", *REQUIRED_HEADERS
    )


KEPT_FEED_ROWS_SQL = (
    f"SELECT seq, {', '.join(REQUIRED_HEADERS)} FROM {sql.CATALOGUED_ROWS}"
)


def feed_indicator_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per indicator code, including the domain for catalogued codes."""
    data = DataFolder(spark, data_dir)
    return feed_audits.indicator_row_counts(data.feed, data.catalog)


FEED_INDICATOR_DOMAINS_SQL = f"""
    SELECT {sql.parse_code("indicator")} AS indicator_code, count(*) AS row_count, domain
    FROM raw_feed LEFT JOIN indicator_catalog c ON {sql.parse_code("indicator")} = c.indicator_code
    GROUP BY ALL
"""


def builtin_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows per domain that match the built-in catalog."""
    feed_df = DataFolder(spark, data_dir).feed
    counts_df = feed_audits.indicator_row_counts(
        feed_df, build_default_lookups(spark).catalog
    )
    return feed_audits.staged_domain_counts(counts_df)


_BUILTIN_CATALOG = ", ".join(f"('{code}', '{domain}')" for code, domain in CATALOG)
BUILTIN_CATALOG_COUNTS_SQL = f"""
    SELECT domain, count(*) AS row_count
    FROM raw_feed JOIN (VALUES {_BUILTIN_CATALOG}) c(code, domain) ON {sql.parse_code("indicator")} = code
    GROUP BY ALL
"""


def last_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name loaded for each country, taken from its last occurrence in the feed."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    return staging.get_country_names(
        staging.aggregate_label_variants(loadable_df, staging.COUNTRY_COLUMNS)
    )


LAST_COUNTRY_NAMES_SQL = f"SELECT * FROM {sql.FEED_COUNTRIES}"


def first_indicator_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and unit loaded for each indicator, from its first occurrence in the feed."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    return staging.get_indicator_labels(
        staging.aggregate_label_variants(loadable_df, staging.INDICATOR_COLUMNS)
    )


FIRST_INDICATOR_LABELS_SQL = f"SELECT * EXCLUDE (domain) FROM {sql.FEED_INDICATORS}"


def reclassified_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored countries with region and income group from the current metadata."""
    data = DataFolder(spark, data_dir)
    names_df = data.countries.select("country_code", "country_name")
    return staging.with_country_meta(names_df, data.country_meta)


RECLASSIFIED_COUNTRIES_SQL = sql.with_country_meta("stored_country")


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loadable feed row to its fact id, to trace facts back to the source export."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    return with_row_number(loadable_df.select("seq"), "seq", "id")


FACT_LINEAGE_SQL = (
    f"SELECT seq, row_number() OVER (ORDER BY seq) AS id FROM {sql.LOADABLE_ROWS}"
)


def stored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fact table with its declared schema."""
    return DataFolder(spark, data_dir).fact


STORED_OBSERVATIONS_SQL = "SELECT * FROM stored_fact"


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a null value, as counted by the null profile."""
    return DataFolder(spark, data_dir).fact.filter("value IS NULL")


MISSING_VALUE_ROWS_SQL = "SELECT * FROM stored_fact WHERE value IS NULL"


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows counted by the orphan audit, once per failed foreign key check."""
    data = DataFolder(spark, data_dir)
    return integrity.orphan_rows(data.fact, data.countries, data.indicators, data.sexes)


ORPHAN_ROWS_SQL = f"SELECT check_type, id, {sql.KEY}, value FROM {sql.ORPHANS}"
