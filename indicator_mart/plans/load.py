"""Full refresh: load a feed or CSV export and publish it as a star schema."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from indicator_mart import schemas
from indicator_mart.errors import InvalidRowsError
from indicator_mart.operators import comparisons, feed_audits, integrity, staging
from indicator_mart.operators.constraints import require_constraints
from indicator_mart.plans import marts
from indicator_mart.schemas import Table
from indicator_mart.session import one_file_per_task, run_concurrently
from indicator_mart.sources import csv_files
from indicator_mart.sources.releases import Release, Target
from indicator_mart.sources.scratch import materialize, scratch_scope
from indicator_mart.sources.tables import Lookups, Warehouse

REJECTED_ROWS = "rejected_rows"
FUNNEL = "extract_funnel"
DOMAIN_COUNTS = "domain_counts"
MORTALITY_CHECK = "mortality_check"
MEMBERS = "members"
RECONCILIATION = "reconciliation"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a full refresh.

    strict: fail the load if any in-scope row is invalid, instead of quarantining that row.
    database: database to register the tables in; if None, they are session-scoped.
    partition_by_indicator: partition the fact table by indicator. Otherwise each file is
        sorted by indicator so that readers can skip data using Parquet statistics.
    """

    strict: bool = False
    database: str | None = None
    partition_by_indicator: bool = False


@dataclass(frozen=True)
class LoadResult:
    """The release and rejected rows written by a completed load."""

    release: Release
    rejected_rows: DataFrame

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.of_release(self.release)

    def row_counts(self) -> DataFrame:
        """Return the row count of each written table, read back from storage."""
        return integrity.row_counts(
            self.warehouse.tables() | {REJECTED_ROWS: self.rejected_rows}
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the feed audits and post-load checks. Unreconciled domains sort first."""
        read = self.release.read
        warehouse = self.warehouse
        n_indicators = (
            warehouse.indicators.agg(count("*")).scalar().alias("n_indicators")
        )
        members = warehouse.countries.select(
            "country_code", "country_name", n_indicators
        )
        return {
            FUNNEL: read(FUNNEL),
            MEMBERS: members.orderBy("country_code"),
            DOMAIN_COUNTS: read(DOMAIN_COUNTS).orderBy("domain"),
            RECONCILIATION: read(RECONCILIATION).orderBy("balanced", "domain"),
            MORTALITY_CHECK: read(MORTALITY_CHECK).orderBy(
                "mortality_rate", ascending=False
            ),
        }


def load_export(
    spark: SparkSession,
    csv_path: str,
    lookups: Lookups,
    target: str,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Replace the warehouse in ``target`` with the contents of a CSV export."""
    with scratch_scope(spark):
        return load_feed(
            csv_files.read_export(spark, csv_path), lookups, target, options
        )


def load_feed(
    feed: DataFrame, lookups: Lookups, target: str, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Replace the warehouse in ``target``, and its views, with the contents of a feed.

    All tables are written and validated as one release. If the load fails or is interrupted,
    readers still see the previous warehouse, and a rerun starts from the beginning.
    """
    spark = feed.sparkSession
    with scratch_scope(spark):
        (loadable, rejected), feed_counts, *_ = run_concurrently(
            spark,
            partial(staging.stage, feed, lookups.catalog),
            lambda: materialize(
                feed_audits.indicator_row_counts(feed, lookups.catalog), "counts"
            ),
            partial(require_constraints, lookups.catalog, schemas.INDICATOR_CATALOG),
            partial(require_constraints, lookups.country_meta, schemas.COUNTRY_META),
        )
        if options.strict:
            _fail_on_bad_rows(rejected)

        with Target(spark, target).new_release() as release:
            run_concurrently(
                spark,
                partial(_write_fact, release, loadable, options),
                partial(_write_feed_dimensions, release, loadable, lookups),
                partial(store, release, schemas.DIM_SEX, lookups.sex_codes),
                partial(store, release, schemas.DIM_DOMAIN, lookups.programme_map),
                partial(release.write_sparse, REJECTED_ROWS, rejected),
                partial(release.write, FUNNEL, feed_audits.extract_funnel(feed_counts)),
                partial(
                    release.write,
                    DOMAIN_COUNTS,
                    feed_audits.staged_domain_counts(feed_counts),
                ),
            )
            result = LoadResult(release, release.read(REJECTED_ROWS, rejected.schema))
            _validate_load(result, feed_counts, lookups.catalog)

    marts.open_warehouse(result.warehouse, options.database)
    return result


def refresh_benchmark_mart(
    feed: DataFrame, lookups: Lookups, target: str, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Load the feed, recreate the benchmark view over the result, and return the view."""
    warehouse = load_feed(feed, lookups, target, options).warehouse
    return marts.publish_benchmark(warehouse, options.database)


def store(release: Release, table: Table, rows: DataFrame) -> None:
    """Write a table with its declared schema, then validate constraints on the written data."""
    release.write(table.name, table.conform(rows))
    require_constraints(release.read(table.name, table.schema), table)


def _write_fact(release: Release, loadable: DataFrame, options: LoadOptions) -> None:
    fact = schemas.FACT.conform(staging.assign_fact_ids(loadable))
    if options.partition_by_indicator:
        release.write(schemas.FACT.name, marts.by_indicator(fact), ["indicator_code"])
    else:
        # Each task sorts its entire input, so limit it to one staged file, which is bounded in size.
        with one_file_per_task(release.spark):
            release.write(
                schemas.FACT.name, fact.sortWithinPartitions("indicator_code")
            )


def _write_feed_dimensions(
    release: Release, loadable: DataFrame, lookups: Lookups
) -> None:
    labels = staging.aggregate_label_variants(
        loadable, staging.COUNTRY_COLUMNS, staging.INDICATOR_COLUMNS
    )
    labels = materialize(labels, "spellings")
    store(
        release,
        schemas.DIM_COUNTRY,
        staging.build_country_dimension(labels, lookups.country_meta),
    )
    store(
        release,
        schemas.DIM_INDICATOR,
        staging.build_indicator_dimension(labels, lookups.catalog),
    )


def _validate_load(
    result: LoadResult, feed_counts: DataFrame, catalog: DataFrame
) -> None:
    """Validate the written fact table's constraints and reconcile it against the feed."""
    release = result.release
    warehouse = result.warehouse
    fact = warehouse.fact

    def write_reconciliation() -> None:
        stored_tables = fact, warehouse.indicators
        report = feed_audits.reconciliation(
            feed_counts, result.rejected_rows, catalog, *stored_tables
        )
        release.write(RECONCILIATION, report)

    run_concurrently(
        release.spark,
        write_reconciliation,
        partial(require_constraints, fact, schemas.FACT),
        lambda: release.write(
            MORTALITY_CHECK, comparisons.load_check(fact, warehouse.countries)
        ),
    )


def _fail_on_bad_rows(rejected: DataFrame) -> None:
    counts_by_reason = dict(rejected.groupBy("reason").count().collect())
    if counts_by_reason:
        raise InvalidRowsError(counts_by_reason)
