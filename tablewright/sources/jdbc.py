"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import integer_columns
from tablewright.operators.cleaning import null_non_finite

SETTINGS_PREFIX = "spark.tablewright.jdbc."
DEFAULT_CONNECTIONS = 8

_CUTS_PER_RANGE = 16
_TASK_ATTEMPT_COLUMNS = ("load_task", "load_attempt")
_MYSQL_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def _with_task_attempt(df: DataFrame) -> DataFrame:
    def get_attempt_ids(partition_ids):
        return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

    attempt_id_udf = F.arrow_udf(get_attempt_ids, "bigint").asNondeterministic()
    tagged_df = df.withColumn("load_task", F.spark_partition_id())
    return tagged_df.withColumn("load_attempt", attempt_id_udf("load_task"))


@dataclass(frozen=True)
class Database:
    """A database connection configured with ``url`` and any other Spark JDBC options.

    ``numPartitions`` limits the number of concurrent read or write connections.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a ``Database`` from the session's ``spark.tablewright.jdbc.*`` settings."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise LookupError(
                f"set {SETTINGS_PREFIX}url to the JDBC URL of the database"
            )
        return cls(spark, options)

    @property
    def connections(self) -> int:
        return int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace the table with the schema and rows of ``df``."""
        with self._landed(table, df) as staging_table:
            self._save(table, df.limit(0), "ignore")
            self._execute(
                f"DELETE FROM {staging_table} WHERE NOT ({self._first_attempts(staging_table)})",
                *[
                    f"ALTER TABLE {staging_table} DROP COLUMN {self._identifier(name)}"
                    for name in _TASK_ATTEMPT_COLUMNS
                ],
                self._renaming(table, f"{staging_table}_old"),
                self._renaming(staging_table, table),
                self._renaming(f"{staging_table}_old", staging_table),
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the table, creating it with the schema of ``df`` if it does not exist."""
        columns = ", ".join(map(self._identifier, df.columns))
        with self._landed(table, df) as staging_table:
            self._save(table, df.limit(0), "append")
            self._execute(
                f"""INSERT INTO {table} ({columns})
                SELECT {columns} FROM {staging_table} WHERE {self._first_attempts(staging_table)}"""
            )

    def drop(self, table: str) -> None:
        """Drop a table."""
        self._execute(f"DROP TABLE {table}")

    def tables(self) -> list[str]:
        """Return the sorted names of the database's tables."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(None, None, "%", None)
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.append(result_set.getString("TABLE_NAME"))
        return sorted(names)

    @contextmanager
    def _landed(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load a staging table, yield its name, and drop whichever table has that name on exit.

        Each task commits separately, so a task that fails just after committing writes duplicates
        when retried. Rows are tagged with their task attempt so that only one attempt per task
        reaches the target. The target is not modified until all tasks have finished.
        """
        # Most databases cannot store NaN or infinity.
        tagged_df = _with_task_attempt(
            null_non_finite(df).repartition(self.connections)
        )
        staging_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
        self._save(staging_table, tagged_df.limit(0), "errorifexists")
        try:
            self._save(staging_table, tagged_df, "append")
            yield staging_table
        finally:
            self.drop(staging_table)

    def _first_attempts(self, staging_table: str) -> str:
        task, attempt = map(self._identifier, _TASK_ATTEMPT_COLUMNS)
        return (
            f"{attempt} IN (SELECT MIN({attempt}) FROM {staging_table} GROUP BY {task})"
        )

    def _renaming(self, table: str, new_name: str) -> str:
        url = self.options["url"]
        unqualified_name = new_name.rpartition(".")[2]
        if url.startswith(_MYSQL_URL_PREFIXES):
            return f"RENAME TABLE {table} TO {new_name}"
        if url.startswith(("jdbc:derby", "jdbc:db2")):
            return f"RENAME TABLE {table} TO {unqualified_name}"
        if url.startswith("jdbc:sqlserver"):
            return f"EXEC sp_rename '{table}', '{unqualified_name}'"
        return f"ALTER TABLE {table} RENAME TO {unqualified_name}"

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(mode).save()

    def _execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def read(self, source: str, split_by: str | None = None) -> DataFrame:
        """Read a table, or a query that starts with SELECT or WITH.

        ``split_by`` is the integer column used to partition the read across connections; it
        defaults to the first integer column. Partition boundaries are based on row counts rather
        than equal-width key ranges, so partitions stay balanced when keys are skewed.
        """
        is_query = source.split()[0].upper() in ("SELECT", "WITH")
        relation = f"({source}) source_query" if is_query else source
        unpartitioned_df = self._scan(relation)
        if not (
            split_by := split_by or next(iter(integer_columns(unpartitioned_df)), None)
        ):
            return unpartitioned_df
        key = self._identifier(split_by)
        bounds = self._balanced_cuts(relation, key)
        if not bounds:
            return unpartitioned_df
        middle = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        first = f"{key} < {bounds[0]} OR {key} IS NULL"
        last = f"{key} >= {bounds[-1]}"
        return self._scan(relation, [first, *middle, last])

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {name: str(value) for name, value in self.options.items()}
        return self.spark.read.jdbc(
            properties.pop("url"),
            relation,
            predicates=predicates,
            properties=properties,
        )

    def _identifier(self, name: str) -> str:
        quote_char = "`" if self.options["url"].startswith(_MYSQL_URL_PREFIXES) else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def _balanced_cuts(self, relation: str, key: str) -> list[int]:
        """Compute boundaries for roughly equal partitions by counting rows in the database."""
        ranges = self._count_ranges(relation, key, [])
        target_rows = sum(key_range.rows for key_range in ranges) / self.connections
        while oversized_ranges := [
            r for r in ranges if r.rows > target_rows and r.low < r.high
        ]:
            splits = {
                key_range.low
                + (key_range.high - key_range.low) * step // _CUTS_PER_RANGE
                + 1
                for key_range in oversized_ranges
                for step in range(1, _CUTS_PER_RANGE)
            }
            ranges = self._count_ranges(
                relation, key, sorted(splits | {r.low for r in ranges})
            )
        bounds, rows_seen = [], 0
        for key_range in ranges:
            if rows_seen and rows_seen + key_range.rows / 2 >= target_rows * (
                len(bounds) + 1
            ):
                bounds.append(key_range.low)
            rows_seen += key_range.rows
        return bounds

    def _count_ranges(
        self, relation: str, key: str, bounds: list[int]
    ) -> list[_KeyRange]:
        cases = " ".join(
            f"WHEN {key} < {bound} THEN {index}" for index, bound in enumerate(bounds)
        )
        range_id_sql = f"CASE {cases} ELSE {len(bounds)} END" if bounds else "0"
        counts_df = self._scan(
            f"""(SELECT MIN(key_value) AS lowest, MAX(key_value) AS highest, COUNT(*) AS n
            FROM (SELECT {key} AS key_value, {range_id_sql} AS piece FROM {relation}) pieces
            WHERE key_value IS NOT NULL GROUP BY piece) counts"""
        )
        return sorted(_KeyRange(*map(int, row)) for row in counts_df.collect())
