"""Named views that expose a warehouse to SQL users and dashboards."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.schemas import STAR_TABLES, Table
from indicator_mart.sources.tables import Warehouse


@dataclass(frozen=True)
class ViewRegistry:
    """Manages views in a catalog database, or temporary views if no database is given."""

    spark: SparkSession
    database: str | None = None

    def qualified(self, name: str) -> str:
        parts = (self.database, name) if self.database else (name,)
        return ".".join(map(_quote_identifier, parts))

    def expose(
        self, warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES
    ) -> None:
        """Create or replace a view per warehouse table. Dependent views pick up the change."""
        if self.database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
            )
        for table in tables:
            if self.database:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.qualified(table.name)} AS"
                    f" SELECT {', '.join(table.columns)}"
                    f" FROM parquet.{_quote_identifier(warehouse.locations[table.name])}"
                )
            else:
                warehouse.read(table).createOrReplaceTempView(table.name)

    def create_if_absent(self, name: str, query: str, **literals: str | int) -> None:
        """Create a view from a query unless it already exists. No rows are materialized.

        Each ``{placeholder}`` in the query is replaced with its properly quoted literal.
        """
        if not self.exists(name):
            view_clause = "VIEW IF NOT EXISTS" if self.database else "TEMPORARY VIEW"
            self.spark.sql(
                f"CREATE {view_clause} {self.qualified(name)} AS {query}", **literals
            )

    def exists(self, name: str) -> bool:
        catalog = self.spark.catalog
        view = self.qualified(name)
        if not catalog.tableExists(view):
            return False
        # An unqualified name can also match a persistent view in the current database.
        return bool(self.database) or catalog.getTable(view).isTemporary

    def drop(self, name: str) -> None:
        if self.database:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        else:
            self.spark.catalog.dropTempView(name)

    def read(self, name: str) -> DataFrame:
        """Refresh and read a view, so that it reflects the tables' current files."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
