"""Incrementally load downloaded CSV files, accepting or rejecting each file as a whole.

A run publishes its new facts and validation results in one release. This keeps the file ledger
consistent with the fact table, so a rerun or restart skips exactly the files already loaded.
Rejected files are retried, since the files or the catalog may have been fixed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_if,
    format_string,
    isnotnull,
    lit,
    when,
)

from indicator_mart.errors import MalformedQuoteError
from indicator_mart.functions import cells
from indicator_mart.operators import staging
from indicator_mart.operators.joins import lookup_join, with_indicator
from indicator_mart.operators.revisions import get_latest_versions
from indicator_mart.schemas import FACT
from indicator_mart.sources import csv_files
from indicator_mart.sources.releases import Target
from indicator_mart.sources.scratch import materialize, scratch_scope

_LEDGER = "file_ledger"


def validate_files(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each file's validation status and row counts.

    The status is 'loaded', or one of 'bad_quote', 'missing_header' or 'bad_row' with a ``reason``.
    """
    is_data_row = csv_files.has_required_headers() & (col("record_no") > 0)
    is_catalogued = is_data_row & isnotnull("domain")
    file_stats = (
        with_indicator(
            staging.with_indicator_code(parsed), catalog, "domain", how="left"
        )
        .groupBy(
            "file_id",
            "file_name",
            array_join("missing_required", ", ").alias("missing"),
        )
        .agg(
            bool_or("bad_quote").alias("bad_quote"),
            count_if(is_data_row).alias("rows_total"),
            count_if(is_catalogued).alias("rows_kept"),
            count_if(is_catalogued & ~cells.is_number("obs_value")).alias("unparsed"),
            F.min(
                when(
                    is_catalogued & staging.rejection_reason().isNotNull(),
                    col("record_no"),
                )
            ).alias("bad"),
        )
    )
    has_missing_header = col("missing") != ""
    has_bad_row = isnotnull("bad")
    is_rejected = has_missing_header | has_bad_row
    status = (
        when(col("bad_quote"), "bad_quote")
        .when(has_missing_header, "missing_header")
        .when(has_bad_row, "bad_row")
        .otherwise("loaded")
    )
    reason = (
        when(col("bad_quote"), MalformedQuoteError.PROBLEM)
        .when(has_missing_header, format_string("no column %s", "missing"))
        .when(
            has_bad_row,
            format_string("record %s lacks a label or a readable year", "bad"),
        )
    )
    return file_stats.select(
        "file_id",
        "file_name",
        status.alias("status"),
        reason.alias("reason"),
        "rows_total",
        "rows_kept",
        when(is_rejected, 0).otherwise(col("rows_kept")).alias("rows_loaded"),
        when(is_rejected, 0).otherwise(col("unparsed")).alias("null_values"),
    )


def load_downloads(
    records: DataFrame, catalog: DataFrame, target_path: str
) -> DataFrame:
    """Append facts from valid files that have not been loaded yet, and return the ledger."""
    spark = records.sparkSession
    target = Target(spark, target_path)
    if target.releases():
        records = records.join(
            _get_loaded_file_ids(target.read_appended(_LEDGER)), "file_id", "left_anti"
        )
    with scratch_scope(spark), target.new_release(appends=True) as release:
        # Parse once so that validation and loading see the same data even if a file changes.
        parsed = materialize(csv_files.with_feed_columns(records), "downloads")
        file_statuses = validate_files(parsed, catalog).withColumn(
            "run", lit(release.number)
        )
        release.write(_LEDGER, file_statuses)
        accepted_ids = _get_loaded_file_ids(release.read(_LEDGER, file_statuses.schema))
        rows = lookup_join(
            parsed.filter("record_no > 0"), accepted_ids, "file_id", "left_semi"
        )
        catalogued = staging.filter_catalogued_rows(rows, catalog)
        release.write(
            FACT.name, staging.parse_observations(catalogued, "file_id", "record_no")
        )
    return read_ledger(spark, target_path)


def read_ledger(spark: SparkSession, target_path: str) -> DataFrame:
    """Return the latest validation result for each file across all runs."""
    file_statuses = Target(spark, target_path).read_appended(_LEDGER)
    return get_latest_versions(file_statuses, ["file_id"], "run").drop("run")


def read_rejected_files(spark: SparkSession, target_path: str) -> DataFrame:
    rejected = read_ledger(spark, target_path).filter("status <> 'loaded'")
    return rejected.select("file_id", "file_name", "status", "reason")


def read_facts(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the facts from all accepted files, including ``file_id`` and ``record_no``."""
    return Target(spark, target_path).read_appended(FACT.name)


def _get_loaded_file_ids(ledger: DataFrame) -> DataFrame:
    return ledger.filter("status = 'loaded'").select("file_id")
