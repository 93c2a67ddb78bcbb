"""Audits that profile a feed and show how a load would process it."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from indicator_mart.functions import cells
from indicator_mart.operators import staging
from indicator_mart.operators.joins import lookup_join, with_indicator
from indicator_mart.operators.observations import aggregate_fact_stats
from indicator_mart.operators.staging import COUNTRY_COLUMNS, INDICATOR_COLUMNS
from indicator_mart.schemas import NATURAL_KEY
from indicator_mart.sources.scratch import materialize

_NUMBER_COLUMNS = ("obs_value", "lower_bound", "upper_bound")


def indicator_row_counts(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count feed rows per indicator code. ``domain`` is null for codes not in the catalog."""
    counts_df = feed.groupBy(cells.code("indicator").alias("indicator_code")).agg(
        count("*").alias("row_count")
    )
    return with_indicator(counts_df, catalog, "domain", how="left")


def extract_funnel(counts: DataFrame) -> DataFrame:
    """Summarize ``indicator_row_counts`` as total, allowlisted and filtered-out row counts."""
    total_count = zeroifnull(F.sum("row_count"))
    allowlisted_count = zeroifnull(F.sum(when(isnotnull("domain"), col("row_count"))))
    return counts.agg(
        total_count.alias("rows_total"),
        allowlisted_count.alias("rows_kept"),
        (total_count - allowlisted_count).alias("rows_filtered"),
    )


def staged_domain_counts(counts: DataFrame) -> DataFrame:
    """Sum the allowlisted ``indicator_row_counts`` per domain, before validation."""
    allowlisted_df = counts.filter("domain IS NOT NULL")
    return (
        allowlisted_df.groupBy("domain")
        .agg(F.sum("row_count").alias("row_count"))
        .orderBy("domain")
    )


def reconciliation(
    counts: DataFrame,
    rejected_df: DataFrame,
    catalog: DataFrame,
    fact: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Reconcile staged against rejected plus stored rows, per domain and overall (null domain).

    ``counts`` is the feed's ``indicator_row_counts``. Facts take their domain from the stored
    indicator dimension.
    """
    fact_stats_df = aggregate_fact_stats(fact, "indicator_code", "country_code")
    counts_by_stage = {
        "staged_rows": counts.filter("domain IS NOT NULL"),
        "rejected_rows": indicator_row_counts(rejected_df, catalog),
        "stored_rows": with_indicator(fact_stats_df, indicators, "domain", how="left"),
    }
    total_row_df = fact.sparkSession.range(1).select(lit(None))
    combined_df = (
        catalog.select("domain").union(indicators.select("domain")).union(total_row_df)
    )
    for name, stage_df in counts_by_stage.items():
        stage_df = stage_df.withColumnRenamed("row_count", name)
        combined_df = combined_df.unionByName(stage_df, allowMissingColumns=True)
    rollup_domains = explode(array_distinct(array("domain", lit(None))))
    return (
        combined_df.withColumn("domain", rollup_domains)
        .groupBy("domain")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts_by_stage),
            count_distinct("country_code").alias("n_countries"),
            count_distinct(nvl2("stored_rows", "indicator_code", lit(None))).alias(
                "n_indicators"
            ),
        )
        .withColumn("balanced", expr("staged_rows = rejected_rows + stored_rows"))
    )


def discovered_members(valid_df: DataFrame) -> DataFrame:
    """Return the feed's countries, each with exact feed-wide country and indicator counts."""
    variants_df = materialize(
        staging.aggregate_label_variants(valid_df, COUNTRY_COLUMNS, ["indicator"]),
        "spellings",
    )

    def count_distinct_codes(column: str) -> Column:
        return (
            variants_df.filter(isnotnull(column))
            .agg(count_distinct(cells.code(column)))
            .scalar()
        )

    countries = staging.get_country_names(variants_df).orderBy("country_code")
    return countries.withColumns(
        {
            "n_countries": count_distinct_codes("ref_area"),
            "n_indicators": count_distinct_codes("indicator"),
        }
    )


def profile_cell_parsing(
    feed: DataFrame, column: str, **parsers: Callable[[str], Column]
) -> DataFrame:
    """Return each distinct string in a feed column with its parser outputs and row count."""
    value_counts_df = feed.groupBy(cells.text(column).alias("cell")).agg(
        count("*").alias("row_count")
    )
    parsed_columns = (parser("cell").alias(name) for name, parser in parsers.items())
    return value_counts_df.select("cell", *parsed_columns, "row_count")


def unparsed_numbers(allowlisted_df: DataFrame) -> DataFrame:
    """Count the values and bounds that a load parses as null, by indicator, column and kind."""
    cell = col("cell")
    kind = when(cell == "", "blank").when(cell.substr(1, 1).isin("<", ">"), "censored")
    value_counts_df = (
        allowlisted_df.unpivot(
            "indicator_code", list(_NUMBER_COLUMNS), "column_name", "cell"
        )
        .filter(~cells.is_number(cell))
        .groupBy("indicator_code", "column_name", "cell")
        .count()
        .withColumn("cell", cells.trim_whitespace(cell))
    )
    return value_counts_df.groupBy(
        "indicator_code", "column_name", kind.otherwise("other").alias("kind")
    ).agg(F.sum("count").alias("cell_count"), F.min("cell").alias("example"))


def label_conflicts(valid_df: DataFrame) -> DataFrame:
    """Return all labels for codes with more than one, flagging the label a load selects."""

    def build_label_struct(field: str, code: Column, label: Column) -> Column:
        return struct(
            lit(field).alias("field"), code.alias("code"), label.alias("label")
        )

    label_structs = when(
        isnotnull("ref_area"),
        array(
            build_label_struct(
                "country", cells.code("ref_area"), cells.label("ref_area")
            )
        ),
    ).otherwise(
        array(
            build_label_struct(
                "indicator", cells.code("indicator"), cells.label("indicator")
            ),
            build_label_struct(
                "unit", cells.code("indicator"), cells.unit_label("unit_measure")
            ),
        )
    )
    labels_df = (
        staging.aggregate_label_variants(valid_df, COUNTRY_COLUMNS, INDICATOR_COLUMNS)
        .select("*", inline(label_structs))
        .groupBy("field", "code", "label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )
    labels_df = materialize(labels_df, "labels")
    selected_label = when(
        col("field") == "country", max_by("label", "last_seq")
    ).otherwise(min_by("label", "first_seq"))
    conflicts_df = (
        labels_df.groupBy("field", "code")
        .agg(selected_label.alias("used"), count("*").alias("labels"))
        .filter("labels > 1")
    )
    return lookup_join(labels_df, conflicts_df, ["field", "code"]).select(
        *labels_df.columns, (col("label") == col("used")).alias("chosen")
    )


def catalog_gaps(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each indicator code in the feed or catalog as kept, unlisted or no_data.

    ``near_miss`` flags unlisted codes that match the catalog after trimming and uppercasing.
    """
    feed_counts_df = (
        feed.groupBy(
            cells.code("indicator").alias("indicator_code"),
            cells.code("ref_area").alias("country"),
        )
        .count()
        .groupBy("indicator_code")
        .agg(
            F.sum("count").alias("rows"),
            count_if(col("country") != "").alias("countries"),
        )
    )
    normalized_code = translate(
        trim("indicator_code"), string.ascii_lowercase, string.ascii_uppercase
    )
    status = when(isnull("domain"), "unlisted").when(isnull("rows"), "no_data")
    return (
        feed_counts_df.join(catalog, "indicator_code", "full")
        .withColumn("tidied", normalized_code)
        .join(
            catalog.selectExpr("indicator_code AS tidied", "true AS listed"),
            "tidied",
            "left",
        )
        .select(
            "indicator_code",
            status.otherwise("kept").alias("status"),
            "domain",
            coalesce("rows", lit(0)).alias("row_count"),
            coalesce("countries", lit(0)).alias("country_count"),
            (isnull("domain") & isnotnull("listed")).alias("near_miss"),
        )
    )


def release_diff(valid_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the natural keys that loading the feed would add, remove or revise.

    Compares the latest row per key on each side. Both sides go through one aggregation,
    which avoids a join and combines duplicates before the shuffle.
    """
    incoming_df = staging.parse_observations(valid_df, col("seq").alias("new_id"))
    combined_df = incoming_df.unionByName(
        fact.withColumnRenamed("id", "old_id"), allowMissingColumns=True
    )
    comparison_df = combined_df.groupBy(*NATURAL_KEY).agg(
        max_by("value", "old_id").alias("old_value"),
        max_by("value", "new_id").alias("new_value"),
        count("old_id").alias("old_rows"),
        count("new_id").alias("new_rows"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(~equal_null("old_value", "new_value"), "revised")
    )
    return comparison_df.select(
        *NATURAL_KEY,
        change_type.alias("change"),
        "old_value",
        "new_value",
        "old_rows",
        "new_rows",
    ).filter("change IS NOT NULL")
