"""Helpers for building small warehouses and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.jobs import Job, equivalent_sql
from daybook.operators import joins
from daybook.operators.frames import literal_frame
from daybook.session import settings_of
from daybook.sinks.tables import Table
from daybook.sources.schemas import TABLE_SCHEMAS

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


class Tables:
    """A warehouse directory where every table starts empty and Parquet files can be appended."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        for table in TABLE_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: Mapping) -> None:
        """Append a file of rows. Omitted columns are null; dates and times may be ISO strings."""
        schema = arrow_schema(table)
        typed_rows = [
            {key: _coerce_value(row[key], schema.field(key).type) for key in row}
            for row in rows
        ]
        # Write and then rename atomically so a running stream never reads a partial file.
        temp_file = self.folder / "draft"
        pq.write_table(pa.Table.from_pylist(typed_rows, schema), temp_file)
        temp_file.rename(self.next_file(table))

    def next_file(self, table: str) -> Path:
        table_dir = self.folder / f"{table}.parquet"
        return table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    return value


def create_dataframe(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return literal_frame(spark, (dict(zip(columns, row)) for row in rows), schema)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def interrupt_at_write(write_number: int, action: Callable[[], object]) -> None:
    """Run the action and fail its n-th write after the files are written but before publishing."""
    original_publish = Table._publish
    write_counter = count(1)

    def publish_or_fail(*args: object) -> None:
        if next(write_counter) == write_number:
            raise Stopped("stopped on purpose")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        action()


@contextmanager
def planned_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and implicit cross joins, and treat any key with a few rows as hot."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.crossJoin.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings_of(spark, conf):
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "MIN_HOT_ROWS", 3)
        patch.setattr(joins, "MIN_ROWS_PER_LANE", 0)
        patch.setattr(joins, "PAIRS_PER_CELL", 8)
        yield


def query(data_dir: str | Path, statement: str) -> list[tuple]:
    """Run a statement in DuckDB, with the warehouse's tables as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.execute(statement).fetchall()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last and floats compared to 9 significant digits."""

    def sort_key(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_single_row(df: DataFrame) -> dict:
    [row] = df.collect()
    return row.asDict()


def assert_matches_sql(df: DataFrame, job: Job, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the job's equivalent SQL query."""
    statement = equivalent_sql(job)
    sql_schema = [row[:2] for row in query(data_dir, f"DESCRIBE {statement}")]
    assert [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == sql_schema

    actual = collect_sorted_rows(df)
    expected = sort_rows(query(data_dir, statement))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def journal(output_dir: str) -> list[dict]:
    files = Path(output_dir, "journal").glob("*.json")
    entries = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    return sorted(entries, key=lambda entry: entry["logged_at"])


def read_journal_entries(output_dir: str, event: str) -> list[dict]:
    """Return the `facts` payload of every journal entry for the event, oldest first."""
    return [entry["facts"] for entry in journal(output_dir) if entry["event"] == event]


def read_report_text(output_dir: str, job: Job, edition: object = "2024-12-16") -> str:
    return Path(output_dir, "reports", job.__name__, f"{edition}.txt").read_text()


def corrupt_parquet_files(folder: str | Path) -> set[Path]:
    """Corrupt every Parquet file under a test directory so reads fail, and return their paths."""
    files = set(Path(folder).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("not parquet")
    return files


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
