"""JDBC storage of warehouse tables for dashboards and other SQL clients."""

import dataclasses
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession

from tillhouse.session import configure_session
from tillhouse.tables import Table

JDBC_BATCH_SIZE = 1000


class Database:
    """A JDBC database with the same `create`, `replace` and `read` interface as `Warehouse`.

    `options`, including credentials, are passed through to Spark's JDBC source. `connections`
    limits the number of tasks that access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = configure_session(spark)
        self._options = {
            "url": url,
            "numPartitions": str(connections),
            **(options or {}),
        }

    def create(self, *tables: Table) -> None:
        """Create each table with its declared schema if it does not exist."""
        for table in tables:
            self._writer(table, table.empty(self.spark)).mode("ignore").save()

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Atomically replace the table's rows, preserving its definition and grants.

        Rows are first written to a new staging table. A task that fails just after committing
        inserts duplicates on retry, so the row count is verified before a single transaction
        moves the rows into the target table.
        """
        self.create(table)
        staging_table = dataclasses.replace(table, name=f"staging_{uuid4().hex[:16]}")
        self.create(staging_table)
        try:
            writer = self._writer(staging_table, table.conform(rows)).option(
                "batchsize", JDBC_BATCH_SIZE
            )
            writer.mode("append").save()
            (staged_count,) = self._ask(
                f"SELECT COUNT(*) AS staged_rows FROM {staging_table.name}"
            )
            if staged_count != (expected_count := rows.count()):
                raise RuntimeError(
                    f"{table.name} is unchanged: {staged_count} of {expected_count} rows arrived"
                )
            self._transact(
                f"DELETE FROM {table.name}",
                f"INSERT INTO {table.name} SELECT * FROM {staging_table.name}",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read the table, using parallel range partitions if its first key column is an integer."""
        reader = self._reader().options(
            dbtable=table.name, fetchsize=str(JDBC_BATCH_SIZE)
        )
        return table.conform(reader.options(**self._key_range(table)).load())

    def _key_range(self, table: Table) -> dict[str, str]:
        key_col = table.key[0]
        if table.columns[key_col] not in ("int", "bigint"):
            return {}
        query = f'SELECT MIN("{key_col}") AS lowest, MAX("{key_col}") AS highest FROM {table.name}'
        lower_bound, upper_bound = self._ask(query)
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key_col,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name in self._options.keys() - {"url", "numPartitions"}:
            properties.setProperty(name, self._options[name])
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _ask(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("jdbc").options(dbtable=table.name, **self._options)
