"""Read and write serving tables in a SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import rtrim
from pyspark.sql.types import StructType

# numPartitions limits the number of concurrent connections.
_WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "4"}
_SQL_TYPES = {
    "string": "VARCHAR(32672)",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``; ``options`` are Spark's JDBC options, such as ``user``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is visible only to this JVM, so it requires a local session."""
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:gold_{uuid.uuid4().hex};create=true")

    def create(
        self, spark: SparkSession, table: str, schema_ddl: str, primary_key: str
    ) -> None:
        """Create an empty ``table`` from a Spark DDL schema if it does not already exist."""
        if self.layout(spark, table) is None:
            column_defs = (
                f'"{col.name}" {_SQL_TYPES[col.dataType.simpleString()]}'
                for col in StructType.fromDDL(schema_ddl)
            )
            self._transact(
                spark,
                [
                    f'CREATE TABLE {table} ({", ".join(column_defs)}, PRIMARY KEY ("{primary_key}"))'
                ],
            )

    def layout(
        self, spark: SparkSession, table: str
    ) -> tuple[list[str], list[str]] | None:
        """Return the columns and primary key columns of ``table`` from JDBC metadata, or None if it does not exist."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            columns = _column_names(metadata.getColumns(None, schema, name, None))
            return (
                (columns, _column_names(metadata.getPrimaryKeys(None, schema, name)))
                if columns
                else None
            )

    def replace(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite all ``tables``, creating any that are missing.

        Spark tasks commit independently, so they write to staging tables, and a single transaction then copies the
        rows to the target tables. The targets keep their keys and grants.
        """
        staging = {table: f"{table}_{uuid.uuid4().hex[:12]}" for table in tables}
        properties = {**_WRITE_DEFAULTS, **self.options}
        statements = []
        try:
            for table, df in tables.items():
                df.write.jdbc(self.url, staging[table], properties=properties)
                df.limit(0).write.jdbc(
                    self.url, table, mode="ignore", properties=properties
                )
                columns = ", ".join(f'"{name}"' for name in df.columns)
                if self._confuses_keys(spark, table, df):
                    statements.append(f"ALTER TABLE {table} DROP PRIMARY KEY")
                statements.append(f"DELETE FROM {table}")
                statements.append(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging[table]}"
                )
            self._transact(spark, statements)
        finally:
            self._transact(
                spark,
                [
                    f"DROP TABLE {name}"
                    for name in staging.values()
                    if self.layout(spark, name)
                ],
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def _confuses_keys(self, spark: SparkSession, table: str, df: DataFrame) -> bool:
        """Return whether primary key values in ``df`` would collide in Derby, which ignores trailing spaces.

        Storing both "Drama" and "Drama " requires dropping the primary key constraint.
        """
        if not (
            self.url.startswith("jdbc:derby:")
            and (key_columns := self.layout(spark, table)[1])
        ):
            return False
        trimmed_keys = (rtrim(F.col(name).cast("string")) for name in key_columns)
        return not df.groupBy(*trimmed_keys).count().filter("count > 1").isEmpty()

    def _transact(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection through Spark's JDBC connection factory, so that the same options and jars apply."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        jdbc_options = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_options)
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return closing(dialect.createConnectionFactory(jdbc_options).apply(-1))


def _column_names(result_set: JavaObject) -> list[str]:
    with closing(result_set):
        return [
            result_set.getString("COLUMN_NAME").lower()
            for _ in iter(result_set.next, False)
        ]
