"""Maintenance jobs for the stored tables between full refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.operators import integrity, revisions, staging
from indicator_mart.operators.joins import with_country, with_indicator
from indicator_mart.plans import maintenance
from indicator_mart.queries import audits
from indicator_mart.queries import sql_parts as sql
from indicator_mart.queries.outputs import publish, resolve_target
from indicator_mart.schemas import DIM_COUNTRY, FACT, NATURAL_KEY, REVISIONS
from indicator_mart.sources.tables import DataFolder

_OBSERVATION = f"{sql.KEY}, value, lower_bound, upper_bound, data_source, obs_status"


def adopt_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a validated copy of the five stored tables and return the row counts."""
    data = DataFolder(spark, data_dir)
    warehouse = maintenance.adopt_warehouse(data, resolve_target(spark, target))
    return integrity.row_counts(warehouse.tables())


ADOPT_WAREHOUSE_SQL = audits.TABLE_ROW_COUNTS_SQL


def enforce_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the revisions as a fact table only if they pass uniqueness and not-null checks."""
    candidate_df = DataFolder(spark, data_dir).revisions
    target_dir = resolve_target(spark, target)
    return maintenance.publish_if_valid(
        candidate_df, target_dir, FACT.name, REVISIONS.key, NATURAL_KEY
    )


ENFORCE_CONSTRAINTS_SQL = """
    WITH counts AS (
        SELECT count(*) - count(DISTINCT revision_id) AS unique_id,
               count(*) - count(country_code) AS country_code_required,
               count(*) - count(indicator_code) AS indicator_code_required,
               count(*) - count(sex_code) AS sex_code_required,
               count(*) - count(year) AS year_required
        FROM obs_revisions
    )
    SELECT rule, violations, max(violations) OVER () = 0 AS accepted
    FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""


def deduplicate_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a fact table with one row per natural key."""
    return publish(
        FACT.name, integrity.deduplicate(DataFolder(spark, data_dir).fact), target
    )


DEDUPLICATE_FACT_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY {sql.KEY}) - 1 AS rows_dropped
    FROM stored_fact
    QUALIFY row_number() OVER (
        PARTITION BY {sql.KEY} ORDER BY isfinite(value) IS TRUE DESC, id DESC
    ) = 1
"""


def merge_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table with corrections and withdrawals merged, tagged by change type."""
    data = DataFolder(spark, data_dir)
    target_dir = resolve_target(spark, target)
    return maintenance.publish_merged_fact(data.fact, data.revisions, target_dir)


MERGE_REVISIONS_SQL = f"""
    SELECT 'kept' AS change, id AS source_id, {_OBSERVATION}
    FROM stored_fact ANTI JOIN {sql.LATEST_REVISIONS} USING ({sql.KEY})
    UNION ALL
    SELECT if(was_stored, 'updated', 'inserted'), revision_id, {_OBSERVATION}
    FROM {sql.LATEST_REVISIONS}
    LEFT JOIN (SELECT DISTINCT {sql.KEY}, true AS was_stored FROM stored_fact) USING ({sql.KEY})
    WHERE NOT withdrawn
"""


def revise_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the full warehouse with the revisions applied and return its fact table."""
    data = DataFolder(spark, data_dir)
    return maintenance.revise_warehouse(
        data, data.revisions, resolve_target(spark, target)
    ).fact


REVISE_WAREHOUSE_SQL = f"""
    SELECT if(change = 'kept', source_id,
              (SELECT coalesce(max(id), 0) FROM stored_fact)
              + row_number() OVER (PARTITION BY change = 'kept' ORDER BY source_id)) AS id,
           {_OBSERVATION}
    FROM ({MERGE_REVISIONS_SQL})
"""


def merge_dim_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the country dimension with the feed's countries upserted, tagged by change type."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    label_variants_df = staging.aggregate_label_variants(
        loadable_df, staging.COUNTRY_COLUMNS
    )
    incoming_df = staging.build_country_dimension(label_variants_df, data.country_meta)
    return publish(
        DIM_COUNTRY.name, revisions.merge_countries(data.countries, incoming_df), target
    )


MERGE_DIM_COUNTRY_SQL = f"""
    WITH incoming AS ({sql.with_country_meta(sql.FEED_COUNTRIES)})
    SELECT *, 'retained' AS change FROM stored_country ANTI JOIN incoming USING (country_code)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored_country)
    UNION ALL
    SELECT *, if(country_code IN (SELECT country_code FROM stored_country), 'updated', 'inserted')
    FROM (FROM incoming EXCEPT FROM stored_country)
"""


def revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every version of each revised observation with its validity period (SCD Type 2)."""
    history_df = revisions.revision_history(DataFolder(spark, data_dir).revisions)
    return publish("revision_history", history_df, target)


REVISION_HISTORY_SQL = f"""
    SELECT revision_id, {sql.KEY}, value, issued_at AS valid_from,
           lead(issued_at) OVER (PARTITION BY {sql.KEY} ORDER BY issued_at) AS valid_to,
           valid_to IS NULL AS is_current
    FROM (
        SELECT * FROM {sql.KEYED_REVISIONS}
        QUALIFY revision_id = max(revision_id) OVER (PARTITION BY {sql.KEY}, issued_at)
    )
    QUALIFY NOT withdrawn
"""


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 4, 1, 9)
) -> DataFrame:
    """Return a point-in-time snapshot of the fact table, for reproducing historical reports."""
    data = DataFolder(spark, data_dir)
    return revisions.observations_as_of(data.fact, data.revisions, moment)


OBSERVATIONS_AS_OF_SQL = f"""
    WITH winners AS (
        SELECT * FROM {sql.KEYED_REVISIONS} WHERE issued_at <= '2025-04-01 09:00:00'
        QUALIFY row_number() OVER (
            PARTITION BY {sql.KEY} ORDER BY issued_at DESC, revision_id DESC
        ) = 1
    )
    SELECT 'stored' AS origin, id AS source_id, {_OBSERVATION}, NULL::TIMESTAMP AS valid_from
    FROM stored_fact ANTI JOIN winners USING ({sql.KEY})
    UNION ALL
    SELECT 'revision', revision_id, {_OBSERVATION}, issued_at FROM winners WHERE NOT withdrawn
"""


def publish_clean_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a cleaned warehouse for analysis and return the outcome for each stored fact row."""
    data = DataFolder(spark, data_dir)
    warehouse = maintenance.clean_warehouse(data, resolve_target(spark, target))
    return (
        warehouse.fact.selectExpr("*", "'published' AS outcome")
        .unionByName(
            warehouse.release.read(maintenance.QUARANTINE), allowMissingColumns=True
        )
        .select("id", *NATURAL_KEY, "value", "outcome", "kept_id")
    )


PUBLISH_CLEAN_WAREHOUSE_SQL = f"""
    SELECT id, {sql.KEY}, value,
           coalesce(fault, if(id = last_id, 'published', 'duplicate')) AS outcome,
           if(outcome = 'duplicate', last_id, NULL) AS kept_id
    FROM (
        SELECT *, CASE
            WHEN country_code NOT IN (SELECT country_code FROM stored_country) THEN 'orphan_country'
            WHEN indicator_code NOT IN (SELECT indicator_code FROM stored_indicator)
                THEN 'orphan_indicator'
            WHEN sex_code NOT IN (SELECT sex_code FROM sex_codes) THEN 'orphan_sex'
            WHEN value IS NULL THEN 'null_value' END AS fault,
            max(id) OVER (PARTITION BY {sql.KEY}, value IS NULL) AS last_id
        FROM stored_fact
    )
"""


def apply_catalog_change(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the warehouse with the current allowlist and return its facts, flagging backfills."""
    data = DataFolder(spark, data_dir)
    target_dir = resolve_target(spark, target)
    warehouse = maintenance.apply_catalog(data, data.feed, data.lookups, target_dir)
    enriched_df = with_country(
        warehouse.fact, warehouse.countries, "country_name", how="left"
    )
    enriched_df = with_indicator(
        enriched_df, warehouse.indicators, "indicator_name", "domain", how="left"
    )
    is_backfilled = (enriched_df.id > revisions.get_max_id(data.fact)).alias(
        "backfilled"
    )
    return enriched_df.select(
        *FACT.columns, is_backfilled, "country_name", "indicator_name", "domain"
    )


APPLY_CATALOG_CHANGE_SQL = f"""
    WITH backfill AS (
        SELECT (SELECT coalesce(max(id), 0) FROM stored_fact) + row_number() OVER (ORDER BY seq),
               * EXCLUDE (seq), true AS backfilled
        FROM {sql.TYPED_FEED} ANTI JOIN stored_fact USING (indicator_code)
    )
    SELECT id, {_OBSERVATION}, backfilled,
           coalesce(c.country_name, new_c.country_name) AS country_name,
           coalesce(i.indicator_name, new_i.indicator_name) AS indicator_name,
           if(i.domain IS NULL, new_i.domain, indicator_catalog.domain) AS domain
    FROM (SELECT *, false AS backfilled FROM stored_fact UNION ALL FROM backfill)
    JOIN indicator_catalog USING (indicator_code)
    LEFT JOIN stored_country c USING (country_code)
    LEFT JOIN stored_indicator i USING (indicator_code)
    LEFT JOIN (FROM {sql.FEED_COUNTRIES} SEMI JOIN backfill USING (country_code)) new_c
        USING (country_code)
    LEFT JOIN (FROM {sql.FEED_INDICATORS} SEMI JOIN backfill USING (indicator_code)) new_i
        USING (indicator_code)
"""
