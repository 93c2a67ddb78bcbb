"""Streaming jobs that process all available input and return their output table.

Rerunning a job with the same ``target`` processes only files that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.queries import sql_parts as sql
from indicator_mart.queries.outputs import resolve_target
from indicator_mart.schemas import RAW_FEED, REVISIONS
from indicator_mart.sources.tables import DataFolder
from indicator_mart.streaming import feed, revisions
from indicator_mart.streaming.runner import await_queries


def stream_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load feed records into a fact table with exactly-once semantics."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    await_queries(*feed.start_feed_load(data.stream(RAW_FEED), data.catalog, target))
    return feed.read_facts(spark, target)


STREAM_FEED_LOAD_SQL = f"SELECT * FROM {sql.TYPED_FEED}"


def stream_latest_revision(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest published state of each revised observation."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    await_queries(revisions.start_latest_revisions(data.stream(REVISIONS), target))
    return revisions.read_latest_revisions(spark, target)


STREAM_LATEST_REVISION_SQL = f"""
    SELECT {sql.KEY}, revision_id, issued_at, withdrawn, value, revision_count FROM {sql.LATEST_REVISIONS}
"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain counts of late, incomplete and orphaned revisions by issue date."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    dimensions = (data.countries, data.indicators, data.sexes)
    await_queries(
        revisions.start_quality_monitor(data.stream(REVISIONS), *dimensions, target)
    )
    return revisions.read_daily_quality(spark, target)


STREAM_QUALITY_MONITOR_SQL = """
    SELECT issued_at::DATE AS issue_day, count(*) AS revision_count,
           count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_count,
           count(*) - count(country_code || indicator_code || sex_code || year) AS null_key_count,
           count(*) FILTER (NOT withdrawn AND value IS NULL) AS null_value_count,
           count(*) FILTER (is_orphan) AS orphan_count
    FROM (
        SELECT DISTINCT r.*,
               r.country_code IS DISTINCT FROM c.country_code
               OR r.indicator_code IS DISTINCT FROM i.indicator_code
               OR r.sex_code IS DISTINCT FROM s.sex_code AS is_orphan
        FROM obs_revisions r
        LEFT JOIN stored_country c ON r.country_code = c.country_code
        LEFT JOIN stored_indicator i ON r.indicator_code = i.indicator_code
        LEFT JOIN sex_codes s ON r.sex_code = s.sex_code
    )
    GROUP BY 1
"""


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert when a revision changes a stored value by more than 25%."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    await_queries(revisions.start_alerts(data.stream(REVISIONS), data.fact, target))
    return revisions.read_alerts(spark, target)


STREAM_REVISION_ALERTS_SQL = f"""
    SELECT revision_id, {sql.KEY}, s.value AS stored_value, r.value,
           {sql.percent_change("r.value", "s.value")} AS pct_change
    FROM {sql.KEYED_REVISIONS} r JOIN {sql.CURRENT_VALUES} s USING ({sql.KEY})
    WHERE NOT withdrawn AND isfinite(r.value) AND abs(r.value - s.value) > abs(s.value) / 4
"""


def stream_sex_gap(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join male and female revisions issued within an hour of each other and compute the gap."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    await_queries(revisions.start_sex_gaps(data.stream(REVISIONS), target))
    return revisions.read_sex_gaps(spark, target)


STREAM_SEX_GAP_SQL = f"""
    WITH published AS (SELECT * FROM {sql.KEYED_REVISIONS} WHERE NOT withdrawn)
    SELECT m.revision_id AS male_revision_id, f.revision_id AS female_revision_id,
           country_code, indicator_code, year,
           m.value AS male_value, f.value AS female_value, m.value - f.value AS gap
    FROM published m JOIN published f USING (country_code, indicator_code, year)
    WHERE m.sex_code = 'M' AND f.sex_code = 'F'
      AND f.issued_at BETWEEN m.issued_at - INTERVAL 1 HOUR AND m.issued_at + INTERVAL 1 HOUR
"""


def stream_group_average(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the average mortality rate per income group and year as revisions arrive."""
    data = DataFolder(spark, data_dir)
    target = resolve_target(spark, target)
    revision_stream = data.stream(REVISIONS)
    await_queries(
        revisions.start_group_averages(
            revision_stream, data.fact, data.countries, target
        )
    )
    return revisions.read_group_averages(spark, target)


STREAM_GROUP_AVERAGE_SQL = f"""
    SELECT income_group, year, avg(value) AS avg_mortality_rate, count(*) AS country_count
    FROM (
        SELECT {sql.KEY}, value FROM stored_fact ANTI JOIN obs_revisions USING ({sql.KEY})
        UNION ALL
        SELECT {sql.KEY}, value FROM {sql.LATEST_REVISIONS} WHERE NOT withdrawn
    )
    JOIN stored_country USING (country_code)
    WHERE (indicator_code, sex_code) = ('CME_MRY0T4', '_T') GROUP BY ALL
"""
