"""Checks for primary key and NOT NULL constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
)
from pyspark.sql.types import IntegralType

from indicator_mart.errors import ConstraintViolationError
from indicator_mart.functions import bitsets
from indicator_mart.schemas import Table


def constraint_report(
    rows: DataFrame, key: str, required_columns: Sequence[str]
) -> DataFrame:
    """Return the violation count per rule, with ``accepted`` true only if all rules pass.

    ``unique_id`` counts duplicate rows beyond the first per key, and ``<column>_required``
    counts nulls in a column. Foreign keys are checked by the orphan audits.
    """
    null_counts = {
        f"{name}_required": count_if(isnull(name)) for name in required_columns
    }
    bucket, distinct_key_count = _key_buckets(rows, key)
    violation_counts = {"unique_id": F.count("*") - distinct_key_count} | null_counts
    totals_df = (
        rows.groupBy(bucket)
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .agg(*(coalesce(F.sum(rule), lit(0)).alias(rule) for rule in violation_counts))
        .withColumn("accepted", array_max(array(*violation_counts)) == 0)
    )
    report_df = totals_df.unpivot(
        "accepted", list(violation_counts), "rule", "violations"
    )
    return report_df.select("rule", "violations", "accepted")


def require_constraints(rows: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolationError`` on duplicate keys or nulls in required columns."""
    failed_rules = (
        constraint_report(rows, table.key, table.required)
        .filter("violations > 0")
        .collect()
    )
    if failed_rules:
        raise ConstraintViolationError(
            table.name, {row.rule: row.violations for row in failed_rules}
        )


def _key_buckets(rows: DataFrame, key: str) -> tuple[Column, Column]:
    """Return a key bucketing expression and an aggregate that counts distinct keys per bucket."""
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return col(key), lit(1)
    return bitsets.word_index(key), coalesce(bit_count(bitsets.bitset_agg(key)), lit(1))
