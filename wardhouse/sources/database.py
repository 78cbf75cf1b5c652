"""JDBC access to the relational database that serves BI tools."""

import os
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import LoadError, MissingInputError
from wardhouse.schema import Table
from wardhouse.session import is_local

SETTING_PREFIX = "spark.wardhouse.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"
PASSWORD_ENV_VAR = "WARDHOUSE_JDBC_PASSWORD"

# `numPartitions` caps concurrent connections, so size it for the database rather than the cluster.
_WRITE_DEFAULTS = {"numPartitions": "8", "batchsize": "10000"}
# Suppress the log file in the working directory, and use table locks for faster bulk inserts.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}
_PASSWORD_IN_URL = re.compile(r"(?i)(?:password|pwd)=([^;&\s]+)|//[^/:@\s]+:([^@\s]+)@")
# java.sql.Types codes: numeric types (BIGINT, NUMERIC, DECIMAL, INTEGER, DOUBLE) and VARCHAR.
_NUMBER_TYPES, _VARCHAR = (-5, 2, 3, 4, 8), 12


class DatabaseColumn(NamedTuple):
    """Column metadata from the database catalog."""

    name: str
    is_number: bool
    is_primary_key: bool
    parent_table: str | None
    max_length: int | None


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC options, which are excluded from `repr`."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, fallback_name: str | None = None
    ) -> "Database":
        """Create a client from `spark.wardhouse.jdbc.<option>` and the optional password env var.

        If no URL is configured, fall back to the embedded database `fallback_name`, if given.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            if fallback_name:
                return cls.embedded(spark, fallback_name)
            raise MissingInputError(f"Set {URL_SETTING} to the database's JDBC URL")
        if password := os.environ.get(PASSWORD_ENV_VAR):
            options["password"] = password
        return cls(spark, options)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "wardhouse") -> "Database":
        """Return an in-memory Derby database for testing the load without a server.

        It is visible only to this process, so it requires local mode and is lost on exit.
        Derby ignores trailing spaces in keys and measures lengths in UTF-16 code units.
        """
        if not is_local(spark):
            raise MissingInputError(
                f"On a cluster, set {URL_SETTING} to a database's JDBC URL"
            )
        for setting in _DERBY_SETTINGS.items():
            getattr(spark._jvm, "java.lang.System").setProperty(*setting)
        return cls(spark, {"url": f"jdbc:derby:memory:{name};create=true"})

    @property
    def is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby")

    def quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def append(self, table_name: str, df: DataFrame) -> int:
        """Insert `df` into an empty table by column name and return the row count.

        The table is created if it does not exist. The row count is verified because a task lost
        just after committing is retried and writes duplicate rows.
        """
        writer = df.write.format("jdbc").options(**_WRITE_DEFAULTS | self.options)
        writer.mode("append").save(dbtable=table_name)
        expected_count = df.count()
        [actual_count] = self.aggregates(table_name, ["COUNT(*)"])
        if actual_count != expected_count:
            raise LoadError(
                f"{table_name} holds {actual_count} rows in place of {expected_count}"
            )
        return expected_count

    def emptying(self, table_names: list[str]) -> list[str]:
        """Build TRUNCATE or DELETE statements for tables that exist. Pass child tables first."""
        object_types = self.object_kinds()
        existing_tables = [
            name for name in dict.fromkeys(table_names) if name in object_types
        ]
        if not existing_tables:
            return []
        if self.options["url"].startswith("jdbc:postgresql"):
            return [f"TRUNCATE TABLE {', '.join(existing_tables)}"]
        # Other databases cannot truncate a table that is referenced by a foreign key.
        with self._connection() as connection:
            get_exported_keys = connection.getMetaData().getExportedKeys
            parent_tables = [
                t
                for t in existing_tables
                if _fetch_rows(
                    get_exported_keys(*_resolve_table_identifier(connection, t)),
                    "FK_NAME",
                )
            ]
        return [
            f"{'DELETE FROM' if t in parent_tables else 'TRUNCATE TABLE'} {t}"
            for t in existing_tables
        ]

    def object_kinds(self) -> dict[str, str]:
        """Map each lowercase object name in the current schema to its type (TABLE or VIEW)."""
        with self._connection() as connection:
            namespace = connection.getCatalog(), connection.getSchema()
            result_set = connection.getMetaData().getTables(*namespace, "%", None)
            return {
                name.lower(): object_type
                for name, object_type in _fetch_rows(
                    result_set, "TABLE_NAME", "TABLE_TYPE"
                )
            }

    def describe(self, table_name: str) -> list[DatabaseColumn]:
        """Return column metadata for a table or view, including key and length constraints."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = _resolve_table_identifier(connection, table_name)
            primary_keys = _fetch_rows(
                metadata.getPrimaryKeys(*identifier), "COLUMN_NAME"
            )
            foreign_keys = _fetch_rows(
                metadata.getImportedKeys(*identifier), "FKCOLUMN_NAME", "PKTABLE_NAME"
            )
            result_set = metadata.getColumns(*identifier, "%")
            columns = _fetch_rows(result_set, "COLUMN_NAME", "DATA_TYPE", "COLUMN_SIZE")
        parent_by_column = {column: parent.lower() for column, parent in foreign_keys}
        return [
            DatabaseColumn(
                name,
                is_number=jdbc_type in _NUMBER_TYPES,
                is_primary_key=(name,) in primary_keys,
                parent_table=parent_by_column.get(name),
                max_length=size if jdbc_type == _VARCHAR and size < 2**31 - 1 else None,
            )
            for name, jdbc_type, size in columns
        ]

    def control_totals(self, table: Table) -> tuple[int, int, int]:
        """Return a table's row count, distinct key count and total null count."""
        key, *non_key_columns = map(self.quoted, table.columns)
        null_count_exprs = (
            f"COUNT(CASE WHEN {column} IS NULL THEN 1 END)"
            for column in (key, *non_key_columns)
        )
        row_count, *null_counts = map(
            int, self.aggregates(table.name, ["COUNT(*)", *null_count_exprs])
        )
        if self.is_derby and table.fields[0].data_type == "string":
            # Derby stores Spark strings as non-comparable CLOBs, and ignores trailing spaces.
            key = f"CAST({key} || '.' AS VARCHAR(1024))"
        [distinct_key_count] = self.aggregates(table.name, [f"COUNT(DISTINCT {key})"])
        return row_count, int(distinct_key_count), sum(null_counts)

    def aggregates(self, table_name: str, expressions: list[str]) -> list:
        """Evaluate aggregate expressions over a table in the database and return their values."""
        select_list = ", ".join(f"{expr} AS n{i}" for i, expr in enumerate(expressions))
        return list(self.query(f"SELECT {select_list} FROM {table_name}").first())

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.spark.read.format("jdbc").options(**self.options).load(query=sql)

    def without_password(self, message: str) -> str:
        """Redact passwords from a message before logging. JDBC errors often include the URL."""
        url_passwords = [
            group
            for match in _PASSWORD_IN_URL.findall(self.options["url"])
            for group in match
        ]
        for password in filter(None, [self.options.get("password"), *url_passwords]):
            message = message.replace(password, "***")
        return message

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection using the same connection factory and options as Spark tasks."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self.options | {"dbtable": "unused"})
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.options["url"]
        )
        with closing(
            dialect.createConnectionFactory(options_class(scala_options)).apply(-1)
        ) as connection:
            yield connection


def _resolve_table_identifier(
    connection: JavaObject, table_name: str
) -> tuple[str, str, str]:
    """Return a table's catalog, schema and name, using the database's identifier case."""
    stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
    stored_name = table_name.upper() if stores_uppercase else table_name
    return connection.getCatalog(), connection.getSchema(), stored_name


def _fetch_rows(result_set: JavaObject, *columns: str) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, columns))
            for _ in iter(result_set.next, False)
        ]
