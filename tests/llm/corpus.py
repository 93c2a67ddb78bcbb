"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from indicator_mart.sources.tables import create_inline_table

# Names that operators use for their internal columns.
COLLIDING_COLUMN_NAMES = (
    "key row node count digest kept score secrets removed_lines item bin thread".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows, adding columns that collide with internal column names."""
    rows = create_inline_table(spark, rows, StructType.fromDDL(schema))
    return rows.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES if name not in rows.columns}
    )


def make_docs(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def nulls_last(number: int | None) -> tuple:
    return number is None, number


def find_connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of ``count`` nodes."""
    components = [{node} for node in range(count)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
