"""Data quality audits to run on a feed before loading it."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.operators import feed_audits, staging
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources import csv_files
from indicator_mart.sources.tables import DataFolder


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows read, kept by the indicator allowlist and filtered out."""
    data = DataFolder(spark, data_dir)
    return feed_audits.extract_funnel(
        feed_audits.indicator_row_counts(data.feed, data.catalog)
    )


EXTRACT_FUNNEL_SQL = f"""
    SELECT *, rows_total - rows_kept AS rows_filtered
    FROM (SELECT (SELECT count(*) FROM raw_feed) AS rows_total,
                 (SELECT count(*) FROM {sql.CATALOGUED_ROWS}) AS rows_kept)
"""


def discovered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries in the loadable rows, with distinct country and indicator counts."""
    data = DataFolder(spark, data_dir)
    return feed_audits.discovered_members(
        staging.filter_loadable_rows(data.feed, data.catalog)
    )


DISCOVERED_MEMBERS_SQL = f"""
    SELECT *, count(*) OVER () AS n_countries,
           (SELECT count(DISTINCT indicator_code) FROM {sql.LOADABLE_ROWS}) AS n_indicators
    FROM {sql.FEED_COUNTRIES}
"""


def staged_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogued feed rows per domain."""
    data = DataFolder(spark, data_dir)
    counts_df = feed_audits.indicator_row_counts(data.feed, data.catalog)
    return feed_audits.staged_domain_counts(counts_df)


STAGED_DOMAIN_COUNTS_SQL = (
    f"SELECT domain, count(*) AS row_count FROM {sql.CATALOGUED_ROWS} GROUP BY ALL"
)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and records with the wrong field count for each downloaded file."""
    files = DataFolder(spark, data_dir).feed_files
    return csv_files.audit_headers(csv_files.extract_records(files))


def unparsed_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values and bounds silently coerced to null on load, with the reason."""
    data = DataFolder(spark, data_dir)
    return feed_audits.unparsed_numbers(
        staging.filter_catalogued_rows(data.feed, data.catalog)
    )


UNPARSED_NUMBER_REPORT_SQL = f"""
    WITH cells AS (
        SELECT indicator_code, unnest(['obs_value', 'lower_bound', 'upper_bound']) AS column_name,
               unnest([obs_value, lower_bound, upper_bound]) AS cell
        FROM {sql.CATALOGUED_ROWS}
    )
    SELECT indicator_code, column_name,
           CASE WHEN text = '' THEN 'blank' WHEN text[1] IN ('<', '>') THEN 'censored'
                ELSE 'other' END AS kind,
           count(*) AS cell_count, min(text) AS example
    FROM (SELECT *, {sql.trimmed("cell")} AS text FROM cells WHERE {sql.number("cell")} IS NULL)
    GROUP BY ALL
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting names or units in the feed, flagging the one chosen on load."""
    data = DataFolder(spark, data_dir)
    return feed_audits.label_conflicts(
        staging.filter_loadable_rows(data.feed, data.catalog)
    )


LABEL_CONFLICTS_SQL = f"""
    WITH loadable AS {sql.LOADABLE_ROWS},
    entries(field, code, label, seq) AS (
        SELECT 'country', {sql.parse_code("ref_area")}, {sql.parse_label("ref_area")}, seq FROM loadable
        UNION ALL SELECT 'indicator', indicator_code, {sql.parse_label("indicator")}, seq FROM loadable
        UNION ALL SELECT 'unit', indicator_code, {sql.parse_unit("unit_measure")}, seq FROM loadable
    )
    SELECT *, if(field = 'country', last_seq = max(last_seq) OVER same_code,
                 first_seq = min(first_seq) OVER same_code) AS chosen
    FROM (SELECT field, code, label, count(*) AS row_count,
                 min(seq) AS first_seq, max(seq) AS last_seq
          FROM entries GROUP BY ALL)
    WINDOW same_code AS (PARTITION BY field, code)
    QUALIFY count(*) OVER same_code > 1
"""


def catalog_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's indicator codes with the allowlist and flag likely misspellings."""
    data = DataFolder(spark, data_dir)
    return feed_audits.catalog_gaps(data.feed, data.catalog)


CATALOG_GAP_REPORT_SQL = f"""
    WITH seen AS (
        SELECT {sql.parse_code("indicator")} AS indicator_code, count(*) AS n,
               count(DISTINCT nullif({sql.parse_code("ref_area")}, '')) AS countries
        FROM raw_feed GROUP BY 1
    )
    SELECT indicator_code,
           CASE WHEN domain IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_data'
                ELSE 'kept' END AS status,
           domain, coalesce(n, 0) AS row_count, coalesce(countries, 0) AS country_count,
           domain IS NULL AND translate(trim(indicator_code, ' '),
               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ) IN (SELECT indicator_code FROM indicator_catalog) AS near_miss
    FROM seen FULL JOIN indicator_catalog USING (indicator_code)
"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that a full refresh would add, remove or revise."""
    data = DataFolder(spark, data_dir)
    return feed_audits.release_diff(
        staging.filter_loadable_rows(data.feed, data.catalog), data.fact
    )


RELEASE_DIFF_SQL = f"""
    WITH stored AS (
        SELECT {sql.KEY}, last(value ORDER BY id) AS old_value, count(*) AS n_old
        FROM stored_fact GROUP BY ALL
    ),
    incoming AS (
        SELECT {sql.KEY}, last(value ORDER BY seq) AS new_value, count(*) AS n_new
        FROM {sql.TYPED_FEED} GROUP BY ALL
    )
    SELECT {sql.KEY},
           CASE WHEN n_old IS NULL THEN 'added' WHEN n_new IS NULL THEN 'removed'
                ELSE 'revised' END AS change,
           old_value, new_value, coalesce(n_old, 0) AS old_rows, coalesce(n_new, 0) AS new_rows
    FROM stored FULL JOIN incoming USING ({sql.KEY})
    WHERE n_old IS NULL OR n_new IS NULL OR old_value IS DISTINCT FROM new_value
"""
