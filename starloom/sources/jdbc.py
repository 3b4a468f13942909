"""JDBC sources and sinks. Table data moves directly between the database and the executors."""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from numbers import Number
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from starloom.errors import CopyFailed

log = logging.getLogger(__name__)

CHUNK_ROWS = 50_000
PUBLISH_ATTEMPTS = 3

# SQLSTATE codes for an unknown table or schema in PostgreSQL, SQL Server, MySQL, Db2 and Derby.
UNKNOWN_TABLE_STATES = ("42P01", "3F000", "S0002", "42S02", "42704", "42X05", "42Y07")


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` is the number of parallel tasks per table, and ``chunk_rows`` is the fetch and batch size.
    Table names are interpolated into SQL without escaping, so they must come from trusted configuration.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    chunk_rows: int = CHUNK_ROWS

    def read_table(self, table: str, key_col: str | None = None) -> DataFrame:
        """Read a full table, range-partitioned by ``key_col`` if given. String keys are supported."""
        predicates = self.key_ranges(table, key_col) if key_col else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_options()
        )

    def read_query(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        """Push a query down to the database and read the result, one partition per predicate (see ``key_ranges``)."""
        return self.spark.read.jdbc(
            self.url,
            f"({query}) answer",
            predicates=predicates,
            properties=self._read_options(),
        )

    def key_ranges(self, table: str, key_col: str) -> list[str]:
        """Build predicates on ``key_col`` that give similarly sized partitions and match each row exactly once."""
        column = self._quoted(key_col)
        from_clause = f"FROM {table} WHERE {column} IS NOT NULL"
        row_count = int(
            self.read_query(f"SELECT COUNT(*) AS filled {from_clause}").first()[0]
        )
        stride = max(math.ceil(row_count / self.connections), 1)
        statement = partition_bounds_statement(self.url, column, from_clause, stride)
        boundary_rows = (
            self.read_query(statement).collect() if row_count > stride else []
        )
        bounds = [_sql_literal(value) for _, value in sorted(boundary_rows)]
        # Each predicate repeats all earlier bounds, so ranges cannot overlap even if the database parses a literal lossily.
        lower_bounds = list(
            accumulate(
                (f" AND {column} >= {bound}" for bound in bounds),
                initial=f"{column} IS NOT NULL",
            )
        )
        predicates = [
            f"{lower} AND {column} < {bound}"
            for lower, bound in zip(lower_bounds, bounds)
        ]
        return [*predicates, lower_bounds[-1], f"{column} IS NULL"]

    def publish(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Replace a table, including its schema, so that readers see either the old table or the complete new one.

        Rows are written to a staging table first. A task lost just after committing is retried and duplicates its
        rows, so the staging table is renamed to the target only if its row count matches, and is rewritten otherwise.
        """
        staging_table = f"{table}_draft_{uuid4().hex[:8]}"
        options = {**self.options, "batchsize": str(self.chunk_rows)}
        if column_types:
            options["createTableColumnTypes"] = column_types
        expected_count = df.count()
        repartitioned_df = df.repartition(self.connections, xxhash64(*df.columns))
        try:
            for _ in range(PUBLISH_ATTEMPTS):
                repartitioned_df.write.jdbc(
                    self.url, staging_table, "overwrite", options
                )
                written_count = int(
                    self.read_query(
                        f"SELECT COUNT(*) AS written FROM {staging_table}"
                    ).first()[0]
                )
                if written_count == expected_count:
                    drop_statements = (
                        [f"DROP TABLE {table}"] if self.has_table(table) else []
                    )
                    self.execute(
                        *drop_statements,
                        rename_statement(self.url, staging_table, table),
                    )
                    log.info("%s: %d rows published", table, written_count)
                    return
            raise CopyFailed(
                f"{table}: the database received {written_count} rows instead of {expected_count}"
            )
        finally:
            if self.has_table(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Other errors, such as missing permissions, are re-raised."""
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in UNKNOWN_TABLE_STATES:
                    return False
                raise
            return True

    def ensure_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        with self._connection() as connection:
            existing_schemas = connection.getMetaData().getSchemas()
            while existing_schemas.next():
                if existing_schemas.getString(1).lower() == schema.lower():
                    return
        self.execute(f"CREATE SCHEMA {schema}")

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def _read_options(self) -> dict[str, str]:
        return {
            "fetchsize": str(self.chunk_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def rename_statement(url: str, table: str, new_table: str) -> str:
    """Build the dialect-specific statement that renames a table within its schema."""
    new_name = new_table.rsplit(".", 1)[-1]
    if url.startswith("jdbc:sqlserver:"):
        return f"EXEC sp_rename '{table}', '{new_name}'"
    if url.startswith(("jdbc:derby:", "jdbc:db2:")):
        return f"RENAME TABLE {table} TO {new_name}"
    return f"ALTER TABLE {table} RENAME TO {new_name}"


def partition_bounds_statement(
    url: str, column: str, from_clause: str, stride: int
) -> str:
    """Build a query that sorts once and returns a partition boundary (position and value) every ``stride`` rows."""
    numbered_query = f"SELECT ROW_NUMBER() OVER (ORDER BY {column}) - 1 AS place, {column} {from_clause}"
    if url.startswith("jdbc:derby:"):
        sorted_query = f"SELECT {column} {from_clause} ORDER BY {column}"
        numbered_query = f"SELECT ROW_NUMBER() OVER () - 1 AS place, {column} FROM ({sorted_query}) in_order"
    remainder = (
        f"place % {stride}"
        if url.startswith("jdbc:sqlserver:")
        else f"MOD(place, {stride})"
    )
    return f"SELECT place, {column} FROM ({numbered_query}) numbered WHERE place > 0 AND {remainder} = 0"


def _sql_literal(value: object) -> str:
    return (
        str(value)
        if isinstance(value, Number)
        else "'" + str(value).replace("'", "''") + "'"
    )
