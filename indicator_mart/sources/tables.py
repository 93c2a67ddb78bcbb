"""Readers for stored inputs: lookup tables, a warehouse, and a data folder containing both."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indicator_mart import schemas
from indicator_mart.schemas import Table
from indicator_mart.sources import filesystem
from indicator_mart.sources.releases import Release, Target, read_parquet

# Approximate micro-batch size limit, so a failure while processing a backlog loses little work.
MAX_BATCH_BYTES = 32 * 1024**3

_LOOKUPS = (
    schemas.INDICATOR_CATALOG,
    schemas.COUNTRY_META,
    schemas.PROGRAMME_MAP,
    schemas.SEX_CODES,
)
_INPUTS = (schemas.RAW_FEED, schemas.FEED_FILES, schemas.REVISIONS, *_LOOKUPS)

# Maps each star schema table to its name in a data folder.
_STORED_NAMES = {
    schemas.FACT.name: "stored_fact",
    schemas.DIM_COUNTRY.name: "stored_country",
    schemas.DIM_INDICATOR.name: "stored_indicator",
    schemas.DIM_SEX.name: schemas.SEX_CODES.name,
    schemas.DIM_DOMAIN.name: schemas.PROGRAMME_MAP.name,
}


def create_inline_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, via Arrow so that joins get a size estimate."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Lookups:
    """Lookup tables that configure a load. The catalog is also the indicator allowlist."""

    catalog: DataFrame
    country_meta: DataFrame
    programme_map: DataFrame
    sex_codes: DataFrame


class Warehouse:
    """The five tables of a stored star schema, read on demand with their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        release: Release | None = None,
    ):
        self.spark = spark
        self.locations = locations
        self.release = release

    @staticmethod
    def of_release(release: Release) -> Warehouse:
        locations = {
            table.name: release.location(table.name) for table in schemas.STAR_TABLES
        }
        return Warehouse(release.spark, locations, release)

    @staticmethod
    def published(spark: SparkSession, target: str) -> Warehouse:
        """Return the warehouse published to a target folder by the latest successful job."""
        return Warehouse.of_release(Target(spark, target).current())

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.locations[table.name], table.schema)

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in schemas.STAR_TABLES}

    @property
    def fact(self) -> DataFrame:
        return self.read(schemas.FACT)

    @property
    def countries(self) -> DataFrame:
        return self.read(schemas.DIM_COUNTRY)

    @property
    def indicators(self) -> DataFrame:
        return self.read(schemas.DIM_INDICATOR)

    @property
    def sexes(self) -> DataFrame:
        return self.read(schemas.DIM_SEX)

    @property
    def domains(self) -> DataFrame:
        return self.read(schemas.DIM_DOMAIN)


class DataFolder(Warehouse):
    """A folder of ``<table>.parquet`` entries containing a stored warehouse and its load inputs.

    If a load has published to the folder, the warehouse is read from the current release.
    """

    def __init__(self, spark: SparkSession, folder: str):
        entries = _STORED_NAMES | {table.name: table.name for table in _INPUTS}
        locations = {
            name: f"{folder}/{entry}.parquet" for name, entry in entries.items()
        }
        if releases := Target(spark, folder).releases():
            locations.update(Warehouse.of_release(releases[-1]).locations)
        super().__init__(spark, locations, releases[-1] if releases else None)

    def stream(self, table: Table, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        location = self.locations[table.name]
        if filesystem.is_file(self.spark, location):
            # The file source requires a folder or a glob, so express a single file as a glob.
            folder, _, name = location.rpartition("/")
            location = f"{folder}/{{{name}}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.schema(table.schema).parquet(location)

    @property
    def feed(self) -> DataFrame:
        return self.read(schemas.RAW_FEED)

    @property
    def feed_files(self) -> DataFrame:
        return self.read(schemas.FEED_FILES)

    @property
    def revisions(self) -> DataFrame:
        return self.read(schemas.REVISIONS)

    @property
    def catalog(self) -> DataFrame:
        return self.read(schemas.INDICATOR_CATALOG)

    @property
    def country_meta(self) -> DataFrame:
        return self.read(schemas.COUNTRY_META)

    @property
    def lookups(self) -> Lookups:
        return Lookups(*map(self.read, _LOOKUPS))
