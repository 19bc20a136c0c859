"""JDBC source with parallel, partitioned reads."""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_identifier(name: str) -> str:
    """Quote a name as an ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """Connection settings for one database schema.

    ``options`` are Spark JDBC options. ``$NAME`` in a value is expanded from the environment,
    which keeps passwords out of configuration files. ``split_by`` maps each large table to an
    integer or date partition column whose range is split across the ``connections``.
    """

    url: str
    schema: str = "public"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def connection_options(self) -> dict[str, str]:
        """Return the JDBC options with environment variables expanded."""
        return {
            name: os.path.expandvars(str(value)) for name, value in self.options.items()
        }

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{sql_identifier(self.schema)}.{sql_identifier(table)}"


class JdbcSource:
    """Reads database tables over JDBC with predicate pushdown and column pruning."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.database = database

    def table_names(self) -> list[str]:
        """List the schema's tables from the database catalog."""
        catalog_df = self._load(dbtable="information_schema.tables")
        names_df = catalog_df.filter(
            F.col("table_schema") == self.database.schema
        ).select("table_name")
        return sorted(row[0] for row in names_df.collect())

    def read(self, name: str) -> DataFrame:
        """Read a table, using one partition per connection if it has a ``split_by`` column."""
        quoted_table = self.database.qualified(name)
        return self._load(
            dbtable=quoted_table, **self._split_options(name, quoted_table)
        )

    def _split_options(self, name: str, quoted_table: str) -> dict[str, object]:
        if name not in self.database.split_by:
            logging.getLogger("daybook").warning(
                "%s has no split_by, so one task reads it.", name
            )
            return {}
        column = sql_identifier(self.database.split_by[name])
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {quoted_table}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": self.database.connections,
        }

    def _load(self, **options: object) -> DataFrame:
        defaults = {
            "url": self.database.url,
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
        }
        read_options = {**defaults, **self.database.connection_options(), **options}
        return self.spark.read.format("jdbc").options(**read_options).load()
