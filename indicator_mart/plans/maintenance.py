"""Table maintenance between full refreshes. Inputs are never modified in place."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indicator_mart import schemas
from indicator_mart.errors import ConstraintViolationError
from indicator_mart.operators import integrity, staging
from indicator_mart.operators import revisions as revising
from indicator_mart.operators.constraints import constraint_report
from indicator_mart.operators.joins import with_indicator
from indicator_mart.plans import marts
from indicator_mart.plans.load import REJECTED_ROWS, store
from indicator_mart.session import run_concurrently
from indicator_mart.sources.releases import Release, Target
from indicator_mart.sources.scratch import materialize, scratch_scope
from indicator_mart.sources.tables import Lookups, Warehouse, create_inline_table
from indicator_mart.sources.views import ViewRegistry

MERGED_FACT = "merged_fact"
INCOMPLETE_REVISIONS = "incomplete_revisions"
QUARANTINE = "quarantined_facts"


def publish_if_valid(
    candidate: DataFrame,
    target: str,
    name: str,
    key: str,
    required_columns: Sequence[str],
) -> DataFrame:
    """Publish a candidate table only if all constraints pass, and return the constraint report."""
    spark = candidate.sparkSession
    report = constraint_report(candidate, key, required_columns)
    checks = report.collect()
    if all(check.accepted for check in checks):
        Target(spark, target).publish(name, candidate)
    return create_inline_table(spark, checks, report.schema)


def publish_merged_fact(
    fact: DataFrame, revisions: DataFrame, target: str
) -> DataFrame:
    """Upsert revisions into a copy of the fact table, then publish and return it.

    Each row is marked as kept, updated or inserted. Revisions with an incomplete key are
    written to a separate table in the same release.
    """
    spark = fact.sparkSession
    with scratch_scope(spark), Target(spark, target).new_release() as release:
        merged = revising.merge_revisions(fact, revisions)
        run_concurrently(
            spark,
            partial(release.write, MERGED_FACT, merged),
            partial(
                release.write_sparse,
                INCOMPLETE_REVISIONS,
                _filter_incomplete_revisions(revisions),
            ),
        )
    return release.read(MERGED_FACT, merged.schema)


def adopt_warehouse(source: Warehouse, target: str) -> Warehouse:
    """Publish a validated copy of an externally stored warehouse."""
    with Target(source.spark, target).new_release() as release:
        return _write_updated_warehouse(release, source, {})


def revise_warehouse(
    source: Warehouse, revisions: DataFrame, target: str, database: str | None = None
) -> Warehouse:
    """Publish a warehouse with the revisions upserted, and re-register its tables.

    ``target`` may be the directory that ``source`` was published to. Any stored view is preserved.
    """
    fact = source.fact
    with scratch_scope(source.spark), Target(
        source.spark, target
    ).new_release() as release:
        merged = revising.to_fact_table(revising.merge_revisions(fact, revisions), fact)
        release.write_sparse(
            INCOMPLETE_REVISIONS, _filter_incomplete_revisions(revisions)
        )
        revised = _write_updated_warehouse(release, source, {schemas.FACT.name: merged})
    ViewRegistry(source.spark, database).expose(revised)
    return revised


def clean_warehouse(source: Warehouse, target: str) -> Warehouse:
    """Publish a cleaned warehouse, quarantining orphan facts, null values and duplicate keys.

    The written facts are audited again, and nothing is published if any violations remain.
    """

    def classify_facts(warehouse: Warehouse) -> DataFrame:
        dimensions = warehouse.countries, warehouse.indicators, warehouse.sexes
        return integrity.with_outcome(warehouse.fact, *dimensions)

    is_clean = col("outcome") == "published"
    with scratch_scope(source.spark), Target(
        source.spark, target
    ).new_release() as release:
        classified = materialize(
            classify_facts(source), "judged-facts", partition_by="outcome"
        )
        release.write(QUARANTINE, classified.filter(~is_clean))
        cleaned = _write_updated_warehouse(
            release, source, {schemas.FACT.name: classified.filter(is_clean)}
        )
        if (
            violations := classify_facts(cleaned)
            .filter(~is_clean)
            .groupBy("outcome")
            .count()
            .collect()
        ):
            raise ConstraintViolationError(schemas.FACT.name, dict(violations))
    return cleaned


def apply_catalog(
    source: Warehouse, feed: DataFrame, lookups: Lookups, target: str
) -> Warehouse:
    """Publish a warehouse that reflects an updated indicator allowlist, without a full reload.

    Delisted indicators are dropped. Listed indicators with no facts are backfilled from the feed,
    with ids above the previous maximum, and their invalid rows are quarantined.
    """
    fact, catalog = source.fact, lookups.catalog
    with scratch_scope(source.spark), Target(
        source.spark, target
    ).new_release() as release:
        new_indicators = catalog.join(
            fact.select("indicator_code").distinct(), "indicator_code", "left_anti"
        )
        backfill, rejected = staging.stage(
            feed, materialize(new_indicators, "new-indicators")
        )
        release.write_sparse(REJECTED_ROWS, rejected)
        new_facts = staging.assign_fact_ids(backfill)
        new_facts = new_facts.withColumn("id", col("id") + revising.get_max_id(fact))

        # Use each country's latest name across the whole feed, not just the backfilled indicators.
        country_labels = staging.aggregate_label_variants(
            staging.filter_loadable_rows(feed, catalog), staging.COUNTRY_COLUMNS
        )
        countries = staging.build_country_dimension(
            country_labels, lookups.country_meta
        )
        countries = countries.join(
            backfill.select("country_code").distinct(), "country_code"
        )
        indicator_labels = staging.aggregate_label_variants(
            backfill, staging.INDICATOR_COLUMNS
        )
        indicators = staging.build_indicator_dimension(indicator_labels, catalog)
        retained_indicators = with_indicator(
            source.indicators.drop("domain"), catalog, "domain"
        )
        updated_tables = {
            schemas.FACT.name: with_indicator(
                fact, catalog, how="left_semi"
            ).unionByName(new_facts),
            schemas.DIM_COUNTRY.name: _insert_missing_keys(
                source.countries, countries, "country_code"
            ),
            schemas.DIM_INDICATOR.name: _insert_missing_keys(
                retained_indicators, indicators, "indicator_code"
            ),
        }
        return _write_updated_warehouse(release, source, updated_tables)


def _insert_missing_keys(
    dimension: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    return dimension.unionByName(incoming.join(dimension, key, "left_anti"))


def _write_updated_warehouse(
    release: Release, source: Warehouse, updated_tables: Mapping[str, DataFrame]
) -> Warehouse:
    if definition := marts.stored_definition(source):
        marts.store_definition(release, *definition)
    tables = source.tables() | updated_tables
    jobs = (
        partial(store, release, table, tables[table.name])
        for table in schemas.STAR_TABLES
    )
    run_concurrently(release.spark, *jobs)
    return Warehouse.of_release(release)


def _filter_incomplete_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.filter(~revising.has_complete_key())
