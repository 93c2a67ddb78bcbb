"""Merge the publisher's revisions and a new feed's countries into stored tables.

The *winning* revision for a natural key is the latest issued, with ties broken by highest id.
Arrival order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    isnull,
    lit,
    max_by,
    minute,
    second,
    struct,
    to_date,
    when,
    zeroifnull,
)

from indicator_mart.operators.joins import (
    can_broadcast,
    lookup_join,
    with_bloom_filter_flag,
)
from indicator_mart.operators.ordering import with_adjacent_value, with_row_number
from indicator_mart.schemas import FACT, MEASURE_COLUMNS, NATURAL_KEY
from indicator_mart.session import unsorted_partitioned_writes
from indicator_mart.sources.scratch import materialize

_COUNTRY_ATTRIBUTES = ("country_name", "region", "income_group")


def has_complete_key() -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in NATURAL_KEY))


def winning_revisions(
    revisions: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, *extra_aggs: Column
) -> DataFrame:
    """Return the winning revision per complete key, with the given columns and extra aggregates.

    Supports both batch and streaming DataFrames.
    """
    winner = F.max(struct("issued_at", "revision_id", "withdrawn", *columns)).alias(
        "winner"
    )
    by_key = (
        revisions.filter(has_complete_key())
        .groupBy(*NATURAL_KEY)
        .agg(winner, *extra_aggs)
    )
    return by_key.select("*", "winner.*").drop("winner")


def merge_revisions(fact: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions to the fact table, adding ``change`` and ``source_id`` to each row.

    A winning revision replaces all stored rows for its key, or deletes them if it is a
    withdrawal. The fact table is not shuffled if the revised keys can be broadcast. Otherwise
    only rows that may match are shuffled, once. Distinguishing updates from inserts requires a
    scan of the stored keys, which is skipped if the caller only checks whether a row was kept.
    """
    winners = materialize(winning_revisions(revisions), "winning-revisions")
    revised_keys = winners.select(*NATURAL_KEY, lit("updated").alias("change"))
    marked = _mark_revised_facts(fact, revised_keys)
    unchanged = marked.filter("change IS NULL").withColumns(
        {"change": lit("kept"), "source_id": col("id")}
    )
    replaced_keys = marked.filter("change IS NOT NULL").select(*NATURAL_KEY).distinct()
    upserts = (
        winners.filter("NOT withdrawn")
        .join(
            replaced_keys.withColumn("was_stored", lit(True)), list(NATURAL_KEY), "left"
        )
        .withColumn("change", when(col("was_stored"), "updated").otherwise("inserted"))
        .withColumnRenamed("revision_id", "source_id")
    )
    columns = ["change", "source_id", *NATURAL_KEY, *MEASURE_COLUMNS]
    return unchanged.select(*columns).union(upserts.select(*columns))


def _mark_revised_facts(fact: DataFrame, revised_keys: DataFrame) -> DataFrame:
    """Add ``change`` to each fact row, null for unrevised keys. The result is cheap to reread."""
    if can_broadcast(revised_keys):
        return lookup_join(fact, revised_keys, NATURAL_KEY, "left")
    flagged = with_bloom_filter_flag(fact, revised_keys, NATURAL_KEY, "_may_change")
    with unsorted_partitioned_writes(fact.sparkSession, folders=2):
        flagged = materialize(
            flagged, "flagged-facts", "_may_change", compression="zstd"
        )
    joined = lookup_join(
        flagged.filter("_may_change"), revised_keys, NATURAL_KEY, "left"
    )
    unchanged = flagged.filter("NOT _may_change")
    marked = materialize(joined, "marked-facts").unionByName(
        unchanged, allowMissingColumns=True
    )
    return marked.drop("_may_change")


def observations_as_of(
    fact: DataFrame, revisions: DataFrame, moment: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the fact table with ``origin`` and ``valid_from``."""
    is_issued = col("issued_at") <= lit(moment.isoformat()).cast("timestamp_ntz")
    winners = materialize(
        winning_revisions(revisions.filter(is_issued)), "winning-revisions"
    )
    unrevised = lookup_join(
        fact, winners.select(*NATURAL_KEY), NATURAL_KEY, "left_anti"
    )
    observation_cols = [*NATURAL_KEY, *MEASURE_COLUMNS]
    stored = unrevised.select(lit("stored"), "id", *observation_cols, lit(None))
    active = winners.filter("NOT withdrawn")
    revised = active.select(
        lit("revision"), "revision_id", *observation_cols, "issued_at"
    )
    return stored.union(revised).toDF(
        "origin", "source_id", *observation_cols, "valid_from"
    )


def get_max_id(fact: DataFrame) -> Column:
    return fact.agg(zeroifnull(F.max("id"))).scalar()


def to_fact_table(merged: DataFrame, before: DataFrame) -> DataFrame:
    """Convert merged rows to the fact schema. Revised rows get ids above those in ``before``."""
    max_id = get_max_id(before)
    unchanged = merged.filter("change = 'kept'").withColumn("id", col("source_id"))
    upserts = with_row_number(merged.filter("change <> 'kept'"), "source_id", "id")
    return unchanged.unionByName(upserts.withColumn("id", col("id") + max_id)).select(
        *FACT.columns
    )


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return every published version of each observation with its validity period."""
    version = F.max(struct("revision_id", "withdrawn", "value")).alias("version")
    versions = (
        revisions.filter(has_complete_key())
        .groupBy(*NATURAL_KEY, "issued_at")
        .agg(version)
    )
    hour_block = (to_date("issued_at"), hour("issued_at"))
    second_block = (*hour_block, minute("issued_at"), second("issued_at"))
    periods = with_adjacent_value(
        versions,
        "issued_at",
        "valid_to",
        group=NATURAL_KEY,
        order=["issued_at"],
        blocks=[second_block, hour_block],
        following=True,
    )
    return periods.filter("NOT version.withdrawn").select(
        "version.revision_id",
        *NATURAL_KEY,
        "version.value",
        col("issued_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def get_latest_versions(
    changes: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate a full-row change log, keeping the highest version for each key."""
    non_key_cols = [column for column in changes.columns if column not in key]
    return changes.groupBy(*key).agg(
        *(max_by(name, version_col).alias(name) for name in non_key_cols)
    )


def merge_countries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the country dimension, retaining stored countries missing from ``incoming``."""

    def pack_attributes(countries: DataFrame, alias: str) -> DataFrame:
        return countries.select(
            "country_code", struct(*_COUNTRY_ATTRIBUTES).alias(alias)
        )

    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_attributes(stored, "old")
        .join(pack_attributes(incoming, "new"), "country_code", "full")
        .select(
            "country_code", coalesce(new, old).alias("merged"), change.alias("change")
        )
        .select("country_code", "merged.*", "change")
    )
