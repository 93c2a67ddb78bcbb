"""Integrity checks for nulls, orphaned foreign keys and duplicate keys in the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from indicator_mart.functions.measures import is_finite
from indicator_mart.operators.joins import lookup_join, null_aware_anti_join
from indicator_mart.operators.observations import aggregate_fact_stats
from indicator_mart.schemas import FACT, MEASURE_COLUMNS, NATURAL_KEY
from indicator_mart.sources.scratch import materialize

# Columns that analyses depend on, mapped to their output names in the null profile.
PROFILED_COLUMNS = {
    "value": "null_value",
    "country_code": "null_country",
    "indicator_code": "null_indicator",
    "year": "null_year",
    "sex_code": "null_sex",
}

_FOREIGN_KEYS = ("country", "indicator", "sex")


def row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return the row count of each named table."""
    count_dfs = [
        df.agg(lit(name).alias(label_column), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def null_profile(
    fact: DataFrame, columns: Mapping[str, str] = PROFILED_COLUMNS
) -> DataFrame:
    """Count total rows and nulls per column. The null counts are null for an empty table."""
    null_counts = [
        F.sum(isnull(column).cast("int")).alias(name)
        for column, name in columns.items()
    ]
    return fact.agg(count("*").alias("total_rows"), *null_counts)


def orphan_keys(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame, sexes: DataFrame
) -> DataFrame:
    """Return foreign key values missing from their dimension, with row count and first id.

    All three checks share one scan of the fact table, or of its ``aggregate_fact_stats`` by
    series. Only distinct codes are joined to the dimensions.
    """

    def build_key_struct(check: str) -> Column:
        return struct(
            lit(check).alias("check_type"), col(f"{check}_code").alias("code")
        )

    dimensions = zip(_FOREIGN_KEYS, (countries, indicators, sexes))
    dimension_key_dfs = [
        dimension.select(inline(array(build_key_struct(check))))
        for check, dimension in dimensions
    ]
    fact_keys_df = fact.select(
        "*", inline(array(*map(build_key_struct, _FOREIGN_KEYS)))
    )
    return (
        aggregate_fact_stats(fact_keys_df, "check_type", "code")
        .join(
            reduce(DataFrame.union, dimension_key_dfs),
            ["check_type", "code"],
            "left_anti",
        )
        .select(
            "check_type", "code", col("row_count").alias("orphan_count"), "first_id"
        )
    )


def orphan_audit(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame, sexes: DataFrame
) -> DataFrame:
    """Count the rows that an inner join would silently drop, per foreign key."""
    orphans_df = orphan_keys(fact, countries, indicators, sexes).select(
        "check_type", "orphan_count"
    )
    totals_df = orphans_df.agg(
        *(
            F.sum(when(col("check_type") == check, col("orphan_count"))).alias(check)
            for check in _FOREIGN_KEYS
        )
    )
    return totals_df.fillna(0).unpivot([], list(_FOREIGN_KEYS), *orphans_df.columns)


def orphan_rows(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame, sexes: DataFrame
) -> DataFrame:
    """Return orphaned fact rows, once per failed foreign key check."""

    def find_orphans(check: str, dimension: DataFrame) -> DataFrame:
        orphans_df = null_aware_anti_join(fact, dimension, f"{check}_code")
        return orphans_df.select(
            lit(check).alias("check_type"), "id", *NATURAL_KEY, "value"
        )

    return reduce(
        DataFrame.union,
        map(find_orphans, _FOREIGN_KEYS, (countries, indicators, sexes)),
    )


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """Return duplicate natural keys with statistics that show whether their values conflict.

    Most keys are unique. Counting key hashes first excludes them from the two shuffles that
    a distinct count requires. The final filter removes false positives from hash collisions.
    """
    hashed_df = fact.withColumn("key_hash", xxhash64(*NATURAL_KEY))
    duplicate_hashes_df = (
        hashed_df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    return (
        lookup_join(
            hashed_df,
            materialize(duplicate_hashes_df, "repeated-keys"),
            "key_hash",
            "left_semi",
        )
        .groupBy(*NATURAL_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("row_count > 1")
    )


def deduplicate(fact: DataFrame) -> DataFrame:
    """Return the last loaded row per natural key, preferring rows with a finite value."""
    has_finite_value = coalesce(is_finite("value"), lit(False)).alias("usable")
    return (
        fact.groupBy(*NATURAL_KEY)
        .agg(
            F.max(struct(has_finite_value, "id", *MEASURE_COLUMNS)).alias("survivor"),
            (count("*") - 1).alias("rows_dropped"),
        )
        .select("*", "survivor.*")
        .select(*FACT.columns, "rows_dropped")
    )


def with_outcome(
    fact: DataFrame, countries: DataFrame, indicators: DataFrame, sexes: DataFrame
) -> DataFrame:
    """Add each row's cleaning ``outcome``: its first failed check, or 'published' if all pass.

    The last loaded valid row per key is published. The key's other valid rows are marked as
    duplicates, with ``kept_id`` referencing the published row.
    """
    rejection_reasons, flagged_df = [], fact
    for check, dimension in zip(_FOREIGN_KEYS, (countries, indicators, sexes)):
        dimension_keys_df = dimension.select(f"{check}_code", lit(True).alias(check))
        flagged_df = lookup_join(flagged_df, dimension_keys_df, f"{check}_code", "left")
        rejection_reasons.append(when(isnull(check), f"orphan_{check}"))
    rejection_reason = coalesce(*rejection_reasons, when(isnull("value"), "null_value"))
    # Rows that share a key are either all orphans or none, so deduplication needs no dimension.
    latest_ids_df = fact.filter("value IS NOT NULL").groupBy(*NATURAL_KEY)
    latest_ids_df = latest_ids_df.agg(
        F.max("id").alias("last_id"), count("*").alias("rows")
    ).filter("rows > 1")
    kept_id = when(
        rejection_reason.isNull() & (col("id") < col("last_id")), col("last_id")
    )
    outcome = coalesce(
        rejection_reason, when(kept_id.isNull(), "published").otherwise("duplicate")
    )
    flagged_df = lookup_join(
        flagged_df, materialize(latest_ids_df, "repeated-keys"), NATURAL_KEY, "left"
    )
    return flagged_df.select(
        *fact.columns, outcome.alias("outcome"), kept_id.alias("kept_id")
    )
