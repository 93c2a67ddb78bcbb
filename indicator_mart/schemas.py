"""Schemas for the feed, lookup tables, star schema and revision log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("country_code", "indicator_code", "sex_code")
NATURAL_KEY = (*SERIES_KEY, "year")
MEASURE_COLUMNS = ("value", "lower_bound", "upper_bound", "data_source", "obs_status")

# Feed column names mapped to their CSV export headers.
REQUIRED_HEADERS = {
    "ref_area": "REF_AREA:Geographic area",
    "indicator": "INDICATOR:Indicator",
    "sex": "SEX:Sex",
    "time_period": "TIME_PERIOD:Time period",
    "obs_value": "OBS_VALUE:Observation Value",
    "lower_bound": "LOWER_BOUND:Lower Bound",
    "upper_bound": "UPPER_BOUND:Upper Bound",
}
OPTIONAL_HEADERS = {
    "unit_measure": "UNIT_MEASURE:Unit of measure",
    "data_source": "DATA_SOURCE:Data Source",
    "obs_status": "OBS_STATUS:Observation Status",
}
FEED_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key.

    Parquet does not enforce key or NOT NULL constraints, so loads validate both before publishing.
    """

    name: str
    schema: StructType
    key: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns and cast them to the schema's types."""
        return df.select(*self.columns).to(self.schema.toNullable())


def _define_table(name: str, *fields: StructField) -> Table:
    """Define a table with its first column as the primary key."""
    return Table(name, StructType(list(fields)), fields[0].name)


def _text(*names: str, nullable: bool = True) -> list[StructField]:
    return [StructField(name, StringType(), nullable) for name in names]


def _observation_fields(*, nullable_key: bool) -> list[StructField]:
    return [
        *_text(*SERIES_KEY, nullable=nullable_key),
        StructField("year", IntegerType(), nullable_key),
        StructField("value", DoubleType()),
        StructField("lower_bound", DoubleType()),
        StructField("upper_bound", DoubleType()),
        *_text("data_source", "obs_status"),
    ]


RAW_FEED = _define_table(
    "raw_feed",
    StructField("seq", LongType(), nullable=False),
    *_text(*FEED_HEADERS, "age_group", "footnote"),
)
FEED_FILES = _define_table(
    "feed_files",
    StructField("file_id", LongType(), nullable=False),
    StructField("file_name", StringType(), nullable=False),
    StructField("received_at", TimestampNTZType(), nullable=False),
    StructField("content", StringType()),
)
REVISIONS = _define_table(
    "obs_revisions",
    StructField("revision_id", LongType(), nullable=False),
    StructField("issued_at", TimestampNTZType(), nullable=False),
    StructField("received_at", TimestampNTZType(), nullable=False),
    StructField("withdrawn", BooleanType(), nullable=False),
    *_observation_fields(nullable_key=True),
)

INDICATOR_CATALOG = _define_table(
    "indicator_catalog", *_text("indicator_code", "domain", nullable=False)
)
COUNTRY_META = _define_table(
    "country_meta",
    *_text("country_code", nullable=False),
    *_text("region", "income_group"),
)
PROGRAMME_MAP = _define_table(
    "programme_map", *_text("domain_name", "program", nullable=False)
)
SEX_CODES = _define_table("sex_codes", *_text("sex_code", "sex_name", nullable=False))

FACT = _define_table(
    "fact_observation",
    StructField("id", LongType(), nullable=False),
    *_observation_fields(nullable_key=False),
)
DIM_COUNTRY = _define_table(
    "dim_country",
    *_text("country_code", "country_name", nullable=False),
    *_text("region", "income_group"),
)
DIM_INDICATOR = _define_table(
    "dim_indicator",
    *_text("indicator_code", "indicator_name", nullable=False),
    *_text("unit_of_measure"),
    *_text("domain", nullable=False),
)
DIM_SEX = _define_table("dim_sex", *SEX_CODES.schema)
DIM_DOMAIN = _define_table("dim_domain", *PROGRAMME_MAP.schema)

STAR_TABLES = (FACT, DIM_COUNTRY, DIM_INDICATOR, DIM_SEX, DIM_DOMAIN)

OBSERVATION_MART = _define_table(
    "observation_mart",
    *(FACT.schema[name] for name in ("id", *NATURAL_KEY, "value")),
    *_text("country_name", "region", "income_group"),
    *_text("indicator_name", "unit_of_measure", "domain", "sex_name", "program"),
)
