"""Sinks for full-table copies, selected by configuration."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.sinks.relational import JdbcStore
from daybook.sinks.tables import Table
from daybook.sources.jdbc import Database


class Store(Protocol):
    """Interface for writing tables and reading them back."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        batch_rows: int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Atomically overwrite a table. A failure or row count mismatch leaves it unchanged."""


class FolderStore:
    """A store backed by a directory of Parquet tables. ``batch_rows`` limits the rows per file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._table(name).read()

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._table(name).create_if_missing(schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        batch_rows: int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Atomically overwrite a table."""
        self._table(name).replace(
            df, rows_per_file=batch_rows, expected_rows=expected_rows
        )

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._path}/{name}")


def open_store(
    spark: SparkSession, tables_dir: str, database: Database | None
) -> Store:
    """Return a ``JdbcStore`` if a database is configured, otherwise a ``FolderStore``."""
    return JdbcStore(spark, database) if database else FolderStore(spark, tables_dir)
