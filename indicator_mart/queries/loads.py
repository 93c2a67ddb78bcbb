"""Feed load jobs for the full warehouse, individual tables and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.operators import staging
from indicator_mart.plans import downloads, load, reports
from indicator_mart.queries import sql_parts as sql
from indicator_mart.queries.outputs import publish, resolve_target
from indicator_mart.schemas import DIM_COUNTRY, DIM_INDICATOR, FACT
from indicator_mart.sources import csv_files
from indicator_mart.sources.tables import DataFolder


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed into the five star schema tables and return the row counts."""
    data = DataFolder(spark, data_dir)
    return load.load_feed(
        data.feed, data.lookups, resolve_target(spark, target)
    ).row_counts()


BUILD_WAREHOUSE_SQL = sql.row_counts(
    "table_name",
    fact_observation=sql.LOADABLE_ROWS,
    dim_country=sql.FEED_COUNTRIES,
    dim_indicator=sql.FEED_INDICATORS,
    dim_sex="sex_codes",
    dim_domain="programme_map",
    rejected_rows=f"{sql.CATALOGUED_ROWS} WHERE reason IS NOT NULL",
)


def build_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the typed fact table, with ids assigned in feed order."""
    data = DataFolder(spark, data_dir)
    fact_df = staging.build_fact_table(
        staging.filter_loadable_rows(data.feed, data.catalog)
    )
    return publish(FACT.name, FACT.conform(fact_df), target)


BUILD_FACT_SQL = f"SELECT * FROM {sql.FEED_FACT}"


def build_dim_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the feed's countries with their last-seen name, region and income group."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    label_variants_df = staging.aggregate_label_variants(
        loadable_df, staging.COUNTRY_COLUMNS
    )
    countries_df = staging.build_country_dimension(label_variants_df, data.country_meta)
    return publish(DIM_COUNTRY.name, DIM_COUNTRY.conform(countries_df), target)


BUILD_DIM_COUNTRY_SQL = sql.with_country_meta(sql.FEED_COUNTRIES)


def build_dim_indicator(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the feed's indicators with their domain and first-seen name and unit."""
    data = DataFolder(spark, data_dir)
    loadable_df = staging.filter_loadable_rows(data.feed, data.catalog)
    label_variants_df = staging.aggregate_label_variants(
        loadable_df, staging.INDICATOR_COLUMNS
    )
    indicators_df = staging.build_indicator_dimension(label_variants_df, data.catalog)
    return publish(DIM_INDICATOR.name, DIM_INDICATOR.conform(indicators_df), target)


BUILD_DIM_INDICATOR_SQL = f"SELECT * FROM {sql.FEED_INDICATORS}"


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine catalogued feed rows that fail validation and return them with the reason."""
    data = DataFolder(spark, data_dir)
    rejected_df = staging.rejected_rows(data.feed, data.catalog).hint("rebalance")
    quarantine_df = publish(load.REJECTED_ROWS, rejected_df, target)
    return quarantine_df.select("seq", "reason", "ref_area", "indicator", "time_period")


QUARANTINE_BAD_ROWS_SQL = f"""
    SELECT seq, reason, ref_area, indicator, time_period FROM {sql.CATALOGUED_ROWS} WHERE reason IS NOT NULL
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded CSV files into one DataFrame of raw strings, using per-file headers."""
    return csv_files.parse_records(
        csv_files.extract_records(DataFolder(spark, data_dir).feed_files)
    )


def load_feed_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the valid downloaded files to a fact table and return each file's load status."""
    data = DataFolder(spark, data_dir)
    records = csv_files.extract_records(data.feed_files)
    load_log_df = downloads.load_downloads(
        records, data.catalog, resolve_target(spark, target)
    )
    return load_log_df.drop("file_name", "reason")


def feed_to_trend_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and publish the ten-year mortality trend report from the feed in one run."""
    data = DataFolder(spark, data_dir)
    return reports.publish_trend_report_from_feed(
        data.feed, data.catalog, resolve_target(spark, target)
    )


FEED_TO_TREND_REPORT_SQL = sql.trend_report(sql.FEED_FACT, sql.FEED_COUNTRIES)


def feed_to_benchmark_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed, recreate the benchmark view over the new warehouse, and read the view."""
    data = DataFolder(spark, data_dir)
    return load.refresh_benchmark_mart(
        data.feed, data.lookups, resolve_target(spark, target)
    )


FEED_TO_BENCHMARK_MART_SQL = sql.benchmark_view(sql.TYPED_FEED, sql.FEED_COUNTRIES)
