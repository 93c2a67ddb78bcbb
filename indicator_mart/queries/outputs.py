"""Helpers for resolving output paths and publishing query results."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.sources.releases import Target
from indicator_mart.sources.scratch import create_scratch_folder


def resolve_target(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "output")


def publish(table_name: str, df: DataFrame, target: str | None) -> DataFrame:
    """Publish a table, replacing any previous version, and read it back."""
    spark = df.sparkSession
    return Target(spark, resolve_target(spark, target)).publish(table_name, df)
