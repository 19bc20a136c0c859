"""JDBC sink with DDL generation and transactional table overwrites."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from daybook.operators.columns import TIMESTAMP_TYPES, nested_to_json
from daybook.sinks.tables import RowCountMismatch
from daybook.sources.jdbc import JdbcSource, sql_identifier

_DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"

DEFAULT_BATCH_ROWS = 5_000

# Maps Spark types to SQL column types. Unlisted types are stored as TEXT.
_SQL_TYPES = (
    (IntegralType, "BIGINT"),
    ((FloatType, DoubleType), "DOUBLE PRECISION"),
    (DecimalType, "NUMERIC"),
    (BooleanType, "BOOLEAN"),
    (DateType, "DATE"),
    (TIMESTAMP_TYPES, "TIMESTAMP"),
    (BinaryType, "BYTEA"),
)


def to_sql_type(data_type: DataType) -> str:
    """Return the SQL column type that stores a Spark type losslessly."""
    return next(
        (
            sql_type
            for spark_types, sql_type in _SQL_TYPES
            if isinstance(data_type, spark_types)
        ),
        "TEXT",
    )


def build_create_table_sql(quoted_table: str, schema: StructType) -> str:
    """Build a ``CREATE TABLE IF NOT EXISTS`` statement for the schema."""
    columns = [
        f"    {sql_identifier(field.name)} {to_sql_type(field.dataType)}"
        for field in schema
    ]
    return (
        f"CREATE TABLE IF NOT EXISTS {quoted_table} (\n" + ",\n".join(columns) + "\n)"
    )


class JdbcStore(JdbcSource):
    """A sink that copies tables to a PostgreSQL-compatible database."""

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self._execute(build_create_table_sql(self.database.qualified(name), schema))

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        batch_rows: int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite a table, matching columns by name.

        Executors write to a staging table, then a single transaction replaces the target's rows,
        so a failure leaves the target unchanged. The staged row count is validated first, because
        a task retried after committing would insert duplicates.
        """
        staging_name = f"staging_{uuid.uuid4().hex}"
        target = self.database.qualified(name)
        staging = self.database.qualified(staging_name)
        columns = ", ".join(map(sql_identifier, df.columns))
        expected_count = df.count() if expected_rows is None else expected_rows
        self._execute(build_create_table_sql(staging, df.schema))
        try:
            self._insert(staging, nested_to_json(df), batch_rows or DEFAULT_BATCH_ROWS)
            staged_count = self._load(
                query=f"SELECT COUNT(*) AS staged FROM {staging}"
            ).first()[0]
            if staged_count != expected_count:
                raise RowCountMismatch(
                    f"Expected {expected_count} rows but staged {staged_count}."
                )
            self._execute(
                build_create_table_sql(target, df.schema),
                f"TRUNCATE TABLE {target}",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}",
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _insert(self, quoted_table: str, df: DataFrame, batch_rows: int) -> None:
        options = {
            **self.database.connection_options(),
            "url": self.database.url,
            "dbtable": quoted_table,
            "batchsize": batch_rows,
            "numPartitions": self.database.connections,
        }
        df.write.format("jdbc").options(**options).mode("append").save()

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.connection_options().items():
            properties.setProperty(name, value)
        if driver := self.database.connection_options().get("driver"):
            # DriverManager cannot find a driver supplied via --jars until Spark registers it.
            getattr(self.spark._jvm, _DRIVER_REGISTRY).register(driver)
        return java.sql.DriverManager.getConnection(self.database.url, properties)
