"""Publish the standard audit and analysis reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from indicator_mart import codes
from indicator_mart.functions import cells
from indicator_mart.operators import (
    benchmarks,
    comparisons,
    coverage,
    integrity,
    sex_gaps,
    staging,
)
from indicator_mart.operators.observations import (
    filter_observations,
    aggregate_fact_stats,
)
from indicator_mart.plans import marts
from indicator_mart.plans.load import REJECTED_ROWS
from indicator_mart.schemas import NATURAL_KEY, SERIES_KEY
from indicator_mart.session import run_concurrently
from indicator_mart.sources.releases import Target
from indicator_mart.sources.scratch import (
    materialize,
    materialize_job_result,
    scratch_scope,
)
from indicator_mart.sources.tables import Warehouse

TREND_REPORT = "period_change"


@dataclass(frozen=True)
class SuiteSettings:
    """Indicators, years and sparsity threshold used by the report suite."""

    coverage_indicator: str = codes.VACCINE_COVERAGE
    mortality_indicator: str = codes.MORTALITY
    snapshot_year: int = codes.SNAPSHOT_YEAR
    step_years: Sequence[int] = codes.STEP_YEARS
    sparse_below: int = coverage.SPARSE_THRESHOLD


def run_suite(
    warehouse: Warehouse,
    output_dir: str,
    settings: SuiteSettings = SuiteSettings(),
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Publish all eighteen reports as one release, and return them read back from storage.

    The benchmark view is created if it does not exist. An existing view keeps its indicator and
    year, while the report of the same name uses ``settings`` like all the others.
    """
    spark = warehouse.spark
    benchmark_args = settings.mortality_indicator, settings.snapshot_year
    with scratch_scope(spark), Target(spark, output_dir).new_release() as release:
        builders, _ = run_concurrently(
            spark,
            partial(_get_report_builders, warehouse, settings),
            partial(marts.define_benchmark, warehouse, database, *benchmark_args),
        )

        def publish_report(name: str) -> DataFrame:
            report = builders[name]()
            release.write(name, report)
            return release.read(name, report.schema)

        published = run_concurrently(
            spark, *(partial(publish_report, name) for name in builders)
        )
    return dict(zip(builders, published, strict=True))


def publish_trend_report_from_feed(
    feed: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    indicator: str = codes.MORTALITY,
    years: Sequence[int] = codes.STEP_YEARS,
) -> DataFrame:
    """Publish the trend report and rejected rows without writing a warehouse first."""
    spark = feed.sparkSession
    conformed_feed = staging.with_optional_columns(feed)
    country_labels = staging.aggregate_label_variants(
        staging.filter_loadable_rows(conformed_feed, catalog), staging.COUNTRY_COLUMNS
    )
    rows_to_stage = feed.filter(
        (cells.code("indicator") == indicator) | staging.rejection_reason().isNotNull()
    )
    with Target(spark, output_dir).new_release() as release:

        def build_period_steps() -> DataFrame:
            (loadable, rejected), countries = run_concurrently(
                spark,
                partial(staging.stage, rows_to_stage, catalog),
                partial(
                    materialize,
                    staging.get_country_names(country_labels),
                    "country-names",
                ),
            )
            release.write_sparse(REJECTED_ROWS, rejected)
            # Ids are only used for ordering here, so reuse seq to avoid the cost of assigning them.
            fact = loadable.withColumnRenamed("seq", "id")
            return comparisons.period_steps(fact, countries, indicator, years)

        report = comparisons.period_change(
            materialize_job_result(spark, build_period_steps, "period-steps")
        )
        release.write(TREND_REPORT, report)
    return report


def _get_report_builders(
    warehouse: Warehouse, settings: SuiteSettings
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report, keyed by report name.

    All but one report read from two shared, materialized extracts to avoid a full fact table scan.
    """
    fact = warehouse.fact
    countries = warehouse.countries
    indicators = warehouse.indicators
    sexes = warehouse.sexes
    vaccine = settings.coverage_indicator
    mortality = settings.mortality_indicator
    year = settings.snapshot_year
    step_years = settings.step_years
    filtered_facts = filter_observations(fact, (vaccine, mortality)).select(
        "id", *NATURAL_KEY, "value"
    )
    indicator_facts, series_stats = run_concurrently(
        warehouse.spark,
        partial(materialize, filtered_facts, "headline-facts"),
        partial(materialize, aggregate_fact_stats(fact, *SERIES_KEY), "series-tally"),
    )
    totals = coverage.country_domain_totals(series_stats, countries, indicators)
    vaccine_args = (indicator_facts, countries, vaccine)
    mortality_args = (indicator_facts, countries, mortality)
    return {
        "records_per_country": lambda: coverage.records_per_country(
            series_stats, countries
        ),
        "records_per_country_domain": lambda: coverage.records_per_country_domain(
            totals
        ),
        "sparse_groups": lambda: coverage.sparse_groups(totals, settings.sparse_below),
        "indicator_coverage": lambda: coverage.indicator_coverage(*vaccine_args),
        "null_profile": lambda: integrity.null_profile(fact),
        "orphan_audit": lambda: integrity.orphan_audit(
            series_stats, countries, indicators, sexes
        ),
        "domain_average": lambda: coverage.domain_average(totals),
        "indicator_series": lambda: comparisons.indicator_series(*vaccine_args),
        "indicator_snapshot": lambda: comparisons.indicator_snapshot(
            *vaccine_args, year
        ),
        "indicator_at_years": lambda: comparisons.indicator_series(
            *vaccine_args, step_years
        ),
        TREND_REPORT: lambda: comparisons.period_change(
            comparisons.period_steps(*mortality_args, step_years)
        ),
        "breakdown_by_sex": lambda: sex_gaps.breakdown_by_sex(
            indicator_facts, countries, sexes, mortality, year
        ),
        "gap_row_pairs": lambda: sex_gaps.gap_row_pairs(*mortality_args, year),
        "gap_per_country": lambda: sex_gaps.gap_per_country(*mortality_args, year),
        "group_average": lambda: benchmarks.group_average(*mortality_args, year),
        "benchmark_all_rows": lambda: benchmarks.against_all_rows(
            *mortality_args, year
        ),
        "benchmark_view": lambda: marts.benchmark(*mortality_args, year),
        "benchmark_known_countries": lambda: benchmarks.against_known_countries(
            *mortality_args, year
        ),
    }
