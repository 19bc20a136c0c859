"""Tests for the JDBC source and sink, using mocks that record what is sent to the database."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from daybook.sinks.relational import JdbcStore, build_create_table_sql
from daybook.sinks.tables import RowCountMismatch
from daybook.sources.jdbc import Database, JdbcSource
from tests.support import create_dataframe

# Dummy JDBC URL and credentials for testing.
DATABASE = Database(
    "jdbc:postgresql://db.example/app",
    schema="crm",
    options={"user": "reader", "password": "$TEST_DB_PASSWORD"},
    split_by={"orders": "order_id"},
    connections=4,
)


def test_large_table_uses_partitioned_jdbc_read(monkeypatch):
    monkeypatch.setenv("TEST_DB_PASSWORD", "made-up")
    mock_spark = MagicMock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value.first.return_value = (1, 900)
    source = JdbcSource(mock_spark, DATABASE)

    source.read("orders")
    assert (
        mock_options.call_args.kwargs.items()
        >= {
            "dbtable": '"crm"."orders"',
            "password": "made-up",
            "partitionColumn": '"order_id"',
            "lowerBound": "1",
            "upperBound": "900",
            "numPartitions": 4,
        }.items()
    )

    source.read('odd"name')
    assert mock_options.call_args.kwargs["dbtable"] == '"crm"."odd""name"'
    assert "partitionColumn" not in mock_options.call_args.kwargs
    assert "password" not in repr(DATABASE)


def test_lists_only_tables_in_configured_schema(spark, monkeypatch):
    catalog_rows = [("crm", "b"), ("crm", "a"), ("other", "c")]
    source = JdbcSource(spark, DATABASE)
    catalog_df = create_dataframe(
        spark, catalog_rows, "table_schema string, table_name string"
    )
    monkeypatch.setattr(source, "_load", lambda **_: catalog_df)
    assert source.table_names() == ["a", "b"]


def test_create_table_maps_spark_types_to_sql_types(spark):
    schema = "a tinyint, b float, c decimal(9,2), d timestamp_ntz, e binary, `f g` array<int>"
    assert " ".join(
        build_create_table_sql('"t"', StructType.fromDDL(schema)).split()
    ) == (
        'CREATE TABLE IF NOT EXISTS "t" ( "a" BIGINT, "b" DOUBLE PRECISION, "c" NUMERIC, '
        '"d" TIMESTAMP, "e" BYTEA, "f g" TEXT )'
    )


class RecordingConnection:
    """Fake JDBC connection that records each statement's first keyword, commits and rollbacks."""

    def __init__(self, failing=None):
        self.log = []
        self.failing = failing
        self.java = MagicMock()
        self.java.createStatement.return_value.execute = self.execute
        self.java.commit = lambda: self.log.append("commit")
        self.java.rollback = lambda: self.log.append("rollback")

    def execute(self, statement):
        self.log.append(statement.split()[0])
        if self.log[-1] == self.failing:
            raise RuntimeError("refused")


@pytest.fixture
def replace_rows(spark, monkeypatch):
    def replace(connection, staged_count):
        store = JdbcStore(spark, DATABASE)
        monkeypatch.setattr(store, "_connect", lambda: connection.java)
        monkeypatch.setattr(
            store,
            "_load",
            lambda **_: create_dataframe(spark, [(staged_count,)], "n bigint"),
        )
        monkeypatch.setattr(
            DataFrameWriter, "save", lambda _: connection.log.append("(rows)")
        )
        store.replace("orders", spark.range(3))

    return replace


def test_staged_rows_replace_target_in_single_transaction(replace_rows):
    connection = RecordingConnection()
    replace_rows(connection, staged_count=3)
    expected = "CREATE commit (rows) CREATE TRUNCATE INSERT commit DROP commit"
    assert connection.log == expected.split()


def test_staged_row_count_mismatch_leaves_target_unchanged(replace_rows):
    connection = RecordingConnection()
    with pytest.raises(RowCountMismatch):
        replace_rows(connection, staged_count=4)
    assert connection.log == "CREATE commit (rows) DROP commit".split()


def test_failed_replace_is_rolled_back(replace_rows):
    connection = RecordingConnection(failing="INSERT")
    with pytest.raises(RuntimeError, match="refused"):
        replace_rows(connection, staged_count=3)
    assert connection.log[-5:] == "TRUNCATE INSERT rollback DROP commit".split()
