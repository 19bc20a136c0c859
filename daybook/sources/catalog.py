"""Sources of named tables, selected by configuration."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.time_range import drop_date_partition_columns
from daybook.sources.csv_feeds import EXPORT_HEADERS, LandedExports
from daybook.sources.jdbc import Database, JdbcSource
from daybook.sources.warehouse import Warehouse


class Source(Protocol):
    """Interface for reading source tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name, raising an error if it cannot be read."""


class FolderSource:
    """A source backed by a warehouse directory, including table exports in its landed files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._warehouse = Warehouse(spark, data_dir)

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table or CSV export by name."""
        if name in EXPORT_HEADERS:
            return LandedExports(self._warehouse.read("landed_files")).read(name)
        return self._warehouse.read(name)


def open_source(
    spark: SparkSession, data_dir: str, database: Database | None
) -> Source:
    """Return a ``JdbcSource`` if a database is configured, otherwise a ``FolderSource``."""
    return JdbcSource(spark, database) if database else FolderSource(spark, data_dir)


def read_full_table(source: Source, name: str) -> DataFrame:
    """Read a table for a full copy, dropping its derived date partition columns."""
    return drop_date_partition_columns(source.read(name))
