"""Streaming ingestion of feed records. The job is stateless and requires no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indicator_mart.operators import staging
from indicator_mart.plans.load import REJECTED_ROWS
from indicator_mart.schemas import FACT
from indicator_mart.streaming import runner


def start_feed_load(
    feed: DataFrame, catalog: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append loadable rows to a fact table, keyed by ``seq``, and quarantine rejected rows."""
    loadable = staging.filter_loadable_rows(
        staging.with_optional_columns(feed), catalog
    )
    tables = {
        FACT.name: staging.parse_observations(loadable, "seq"),
        REJECTED_ROWS: staging.rejected_rows(feed, catalog),
    }
    return [
        runner.append_to_table(df, target, name, every) for name, df in tables.items()
    ]


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{FACT.name}")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{REJECTED_ROWS}")
