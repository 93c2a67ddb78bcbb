"""Transform the coded text feed into star schema tables.

A feed row is *catalogued* if the catalog lists its indicator. A catalogued row is *loadable* if
its country and indicator have labels and its year can be parsed; otherwise it is *rejected*.
Duplicates, unknown sexes and unparseable numbers do not cause rejection. ``seq`` holds the
export order, which determines ids and which label is used when a code has several.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from indicator_mart import schemas
from indicator_mart.codes import UNKNOWN
from indicator_mart.errors import MissingColumnsError
from indicator_mart.functions import cells
from indicator_mart.operators.joins import with_indicator
from indicator_mart.operators.ordering import with_row_number
from indicator_mart.session import get_sort_limit
from indicator_mart.sources.scratch import materialize

# Source columns in the feed for each dimension.
COUNTRY_COLUMNS = ("ref_area",)
INDICATOR_COLUMNS = ("indicator", "unit_measure")


def with_optional_columns(feed: DataFrame) -> DataFrame:
    """Default missing or null optional columns to ''. Raise if a required column is missing."""
    missing = [
        name for name in ("seq", *schemas.REQUIRED_HEADERS) if name not in feed.columns
    ]
    if missing:
        raise MissingColumnsError("the feed", missing)
    return feed.withColumns(
        {
            name: cells.text(name) if name in feed.columns else lit("")
            for name in schemas.OPTIONAL_HEADERS
        }
    )


def with_indicator_code(feed: DataFrame) -> DataFrame:
    return feed.withColumn("indicator_code", cells.code("indicator"))


def filter_catalogued_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows whose indicator is in the catalog, adding ``indicator_code``."""
    return with_indicator(with_indicator_code(feed), catalog, how="left_semi")


def rejection_reason() -> Column:
    """Return the reason a catalogued row is rejected, or null if it is loadable."""
    return (
        when(~cells.has_label("ref_area"), "country_label")
        .when(~cells.has_label("indicator"), "indicator_label")
        .when(cells.year("time_period").isNull(), "year")
    )


def filter_loadable_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    return filter_catalogued_rows(feed, catalog).filter(rejection_reason().isNull())


def rejected_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return catalogued rows that fail validation, with all source columns and the ``reason``."""
    validated = filter_catalogued_rows(feed, catalog).select(
        *feed.columns, rejection_reason().alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def parse_observations(
    loadable: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Parse loadable rows into fact table columns, preceded by ``passthrough_cols``."""
    return loadable.select(
        *passthrough_cols,
        cells.code("ref_area").alias("country_code"),
        "indicator_code",
        cells.code("sex").alias("sex_code"),
        cells.year("time_period").alias("year"),
        cells.number("obs_value").alias("value"),
        cells.number("lower_bound").alias("lower_bound"),
        cells.number("upper_bound").alias("upper_bound"),
        cells.text("data_source").alias("data_source"),
        cells.status_label("obs_status").alias("obs_status"),
    )


def build_fact_table(loadable: DataFrame) -> DataFrame:
    """Build one typed fact row per loadable row, numbered 1..N in export order."""
    return assign_fact_ids(parse_observations(loadable, "seq"))


def assign_fact_ids(parsed: DataFrame) -> DataFrame:
    return with_row_number(parsed, "seq", "id").select(*schemas.FACT.columns)


def stage(feed: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the feed in a single scan and materialize it to scratch storage for reuse.

    Returns the parsed loadable rows, including ``seq`` and the dimension source columns, and
    the rejected rows in the format of ``rejected_rows``. Each scratch file is capped at the
    per-task sort limit.
    """
    normalized = with_optional_columns(feed.withColumn("_cells", struct(*feed.columns)))
    validated = filter_catalogued_rows(normalized, catalog).withColumn(
        "reason", rejection_reason()
    )
    rejected_cells = when(isnotnull("reason"), col("_cells")).alias("_cells")
    passthrough_cols = (
        "seq",
        *COUNTRY_COLUMNS,
        *INDICATOR_COLUMNS,
        "reason",
        rejected_cells,
    )
    parsed = parse_observations(validated, *passthrough_cols)
    staged = materialize(
        parsed, "staged-feed", maxRecordsPerFile=get_sort_limit(feed.sparkSession)
    )
    loadable = staged.filter("reason IS NULL").drop("reason", "_cells")
    return loadable, staged.filter("reason IS NOT NULL").select("_cells.*", "reason")


def aggregate_label_variants(
    loadable: DataFrame, *grouping_sets: Sequence[str]
) -> DataFrame:
    """Return the distinct values of each grouping set, with their row count and ``seq`` range.

    All sets are computed in one scan. Columns outside a row's grouping set are null.
    """
    return loadable.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def get_country_names(label_variants: DataFrame) -> DataFrame:
    """Return each country's last exported name from ``aggregate_label_variants`` output."""
    return (
        label_variants.filter("ref_area IS NOT NULL")
        .groupBy(cells.code("ref_area").alias("country_code"))
        .agg(max_by(cells.label("ref_area"), "last_seq").alias("country_name"))
    )


def get_indicator_labels(label_variants: DataFrame) -> DataFrame:
    """Return the name and unit from each indicator's first row in the export.

    Expects the output of ``aggregate_label_variants``.
    """
    return (
        label_variants.filter("indicator IS NOT NULL")
        .groupBy(cells.code("indicator").alias("indicator_code"))
        .agg(
            min_by(cells.label("indicator"), "first_seq").alias("indicator_name"),
            min_by(cells.unit_label("unit_measure"), "first_seq").alias(
                "unit_of_measure"
            ),
        )
    )


def with_country_meta(countries: DataFrame, country_meta: DataFrame) -> DataFrame:
    """Add region and income group to each country, defaulting to 'Unknown' for unlisted codes.

    Nulls in the metadata of a listed country are preserved.
    """
    joined = countries.join(
        country_meta.withColumn("listed", lit(True)), "country_code", "left"
    )
    attributes = [
        when(col("listed"), col(name)).otherwise(UNKNOWN).alias(name)
        for name in ("region", "income_group")
    ]
    return joined.select(*countries.columns, *attributes)


def build_country_dimension(
    label_variants: DataFrame, country_meta: DataFrame
) -> DataFrame:
    return with_country_meta(get_country_names(label_variants), country_meta)


def build_indicator_dimension(
    label_variants: DataFrame, catalog: DataFrame
) -> DataFrame:
    return with_indicator(get_indicator_labels(label_variants), catalog, "domain")
