"""Manage named Parquet tables in a Spark catalog database."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.sql import quote
from tablewright.operators.profiling import table_shape
from tablewright.operators.relational import union_all
from tablewright.sources import storage
from tablewright.sources.files import inline_table


class Warehouse:
    """A job's tables, stored at ``<location>/<table>`` and registered in ``database``.

    The tables are external, so a table missing from a session's catalog can be re-registered from
    its folder. Dropping a table soft-deletes the folder and leaves its files in place. The default
    database name is derived from the location, which isolates jobs with different locations.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its default warehouse directory.
        self.location = storage.qualify_uri(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.database = database or f"tablewright_{digest}"
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION :location"
        )
        spark.sql(create_sql, args={"location": self.location})

    def folder(self, table: str) -> str:
        """Return the table's storage location."""
        return f"{self.location}/{table}"

    def _name(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def attach(self, table: str) -> None:
        """Register a table that was fully written by an earlier session."""
        if storage.is_withdrawn(self.spark, self.folder(table)):
            raise LookupError(f"the table at {self.folder(table)} has been dropped")
        if self.spark.catalog.tableExists(self._name(table)):
            return
        if not storage.is_complete(self.spark, self.folder(table)):
            raise LookupError(f"no finished table at {self.folder(table)}")
        self.spark.catalog.createTable(self._name(table), self.folder(table), "parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table, registering it in the catalog if needed."""
        self.attach(table)
        return self.spark.table(self._name(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the table."""
        storage.require_replaceable(self.spark, self.folder(table))
        df.write.saveAsTable(
            self._name(table), "parquet", "overwrite", path=self.folder(table)
        )
        return self.spark.table(self._name(table))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows and return the table, creating it with the schema of ``df`` if needed."""
        name = self._name(table)
        folder = self.folder(table)
        if storage.is_withdrawn(self.spark, folder):
            return self.replace(table, df)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, folder, "parquet", df.schema)
        df.write.saveAsTable(name, "parquet", "append", path=folder)
        return self.spark.table(name)

    def drop(self, *tables: str) -> None:
        """Drop tables and soft-delete their folders so later sessions cannot re-register them."""
        for table in tables:
            storage.withdraw(self.spark, self.folder(table))
        for table in set(tables).intersection(self.tables()):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def tables(self) -> list[str]:
        """Return the sorted names of the registered tables."""
        rows = self.spark.sql(f"SHOW TABLES IN {quote(self.database)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def inventory(self) -> DataFrame:
        """Return ``table_name``, ``n_rows`` and ``n_columns`` for each registered table."""
        empty_df = inline_table(
            self.spark, [], "table_name STRING, n_rows BIGINT, n_columns INT"
        )
        shape_dfs = [
            table_shape(self.spark.table(self._name(table))).withColumn(
                "table_name", F.lit(table)
            )
            for table in self.tables()
        ]
        return union_all([empty_df, *shape_dfs])
