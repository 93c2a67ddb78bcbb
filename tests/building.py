"""Builders for small test tables, with defaults for columns that a test does not specify."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from indicator_mart import schemas
from indicator_mart.codes import MORTALITY, TOTAL
from indicator_mart.schemas import Table
from indicator_mart.sources.tables import create_inline_table


def make_table(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame. The key defaults to the 1-based row number, other columns to null."""
    keyed_rows = (
        {table.key: number, **row} for number, row in enumerate(rows, start=1)
    )
    records = [tuple(map(row.get, table.columns)) for row in keyed_rows]
    return create_inline_table(spark, records, table.schema)


def make_observation(
    country="A", value=1.0, year=2024, sex=TOTAL, indicator=MORTALITY, **overrides
) -> dict:
    keys = dict(
        country_code=country, indicator_code=indicator, sex_code=sex, year=int(year)
    )
    return {**keys, "value": None if value is None else float(value), **overrides}


def make_fact(spark: SparkSession, observations: Iterable[Mapping]) -> DataFrame:
    return make_table(spark, schemas.FACT, observations)


def make_countries(spark: SparkSession, *codes: str, **attributes: str) -> DataFrame:
    """Build a country dimension that uses each code as the country name."""
    rows = [dict(country_code=code, country_name=code, **attributes) for code in codes]
    return make_table(spark, schemas.DIM_COUNTRY, rows)


def make_feed_row(**overrides) -> dict:
    return {
        "ref_area": "THA: Thailand",
        "indicator": f"{MORTALITY}: Under-five mortality",
        "sex": "_T: Total",
        "time_period": "2024",
        "obs_value": "1.5",
        **overrides,
    }


def make_feed(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_table(spark, schemas.RAW_FEED, rows)


def make_csv_text(*rows: Mapping, columns: Iterable[str] = schemas.FEED_HEADERS) -> str:
    """Serialize feed rows as a CSV export."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(schemas.FEED_HEADERS[column] for column in columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def make_feed_files(
    spark: SparkSession, contents: Mapping[int, str | None]
) -> DataFrame:
    metadata = {"file_name": "download.csv", "received_at": datetime(2025, 1, 1)}
    rows = [
        {"file_id": key, "content": content, **metadata}
        for key, content in contents.items()
    ]
    return make_table(spark, schemas.FEED_FILES, rows)
