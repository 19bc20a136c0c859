"""Versioned Parquet tables with atomic commits, so interrupted jobs never expose partial writes.

Spark's ``overwrite`` deletes the old files before the new ones exist, and its ``append`` duplicates
rows when a job is retried. Here each write, called a *load*, goes to a new directory and is then
committed by a small numbered version file, a manifest of the table's data directories::

    <table>/data/<random name>/part-*.parquet
    <table>/versions/0000000007.json

Files are never deleted, so previously read DataFrames stay valid. Concurrent writers to a table
are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.files import Folder
from daybook.operators.frames import empty_frame


class RowCountMismatch(RuntimeError):
    """Raised when the row count of a copy differs from that of its source."""


@dataclass(frozen=True)
class Load:
    """A single write: its directory, relative to the table root, and writer-supplied metadata."""

    folder: str
    note: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class _TableVersion:
    number: int
    schema: StructType | None
    loads: Mapping[str, Load]


class Table:
    """A versioned Parquet table. Given a ``schema``, it reads as empty before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def loads(self) -> Mapping[str, Load]:
        """Return the current version's loads, keyed by name, oldest first."""
        return self._current().loads

    def read(self, load_names: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named loads."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(
                f"No table has been written at {self._folder.path}."
            )
        selected_names = version.loads if load_names is None else load_names
        paths = [
            self._folder.child(version.loads[name].folder) for name in selected_names
        ]
        if not paths:
            return empty_frame(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        version = self._current()
        if version.number == 0:
            self._publish(version, schema, {})

    def replace(
        self,
        rows: DataFrame,
        *,
        rows_per_file: int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table. If ``expected_rows`` is set, commit only if the count matches."""
        version = self._current()
        load_dir = self._write(rows, maxRecordsPerFile=rows_per_file)
        if expected_rows is not None:
            actual_rows = (
                self.spark.read.schema(rows.schema)
                .parquet(self._folder.child(load_dir))
                .count()
            )
            if actual_rows != expected_rows:
                raise RowCountMismatch(
                    f"Expected {expected_rows} rows but wrote {actual_rows}."
                )
        self._publish(version, rows.schema, {"all": Load(load_dir)})

    def append(self, rows: DataFrame, **metadata: Any) -> str:
        """Append rows as a new load and return the load's name."""
        name = f"load-{self._current().number + 1}"
        self.put(name, rows, **metadata)
        return name

    def put(self, name: str, rows: DataFrame, **metadata: Any) -> None:
        """Write a named load, replacing any load of the same name so that reruns are idempotent."""
        version = self._current()
        schema = self._extended_schema(version, rows)
        self._publish(
            version, schema, {**version.loads, name: Load(self._write(rows), metadata)}
        )

    def put_partitions(
        self, rows: DataFrame, partition_column: str, partitions: Iterable
    ) -> None:
        """Create or replace one load per partition value, such as a date, in a single write.

        ``partition_column`` itself is not stored. ``partitions`` lists the values being loaded;
        any that have no input rows are cleared.
        """
        version = self._current()
        schema = self._extended_schema(version, rows.drop(partition_column))
        load_dir = self._write(
            rows.filter(F.col(partition_column).isNotNull()), partition_column
        )
        replaced_names = set(map(str, partitions))
        loads = {
            name: load
            for name, load in version.loads.items()
            if name not in replaced_names
        }
        for entry in self._folder.names(load_dir):
            if entry.startswith(f"{partition_column}="):
                loads[entry.partition("=")[2]] = Load(f"{load_dir}/{entry}")
        self._publish(version, schema, loads)

    def unused_folders(self) -> list[str]:
        """List directories of replaced or uncommitted loads, for a retention policy to remove."""
        referenced_dirs = {load.folder.split("/")[1] for load in self.loads().values()}
        unreferenced_dirs = [
            name for name in self._folder.names("data") if name not in referenced_dirs
        ]
        return [self._folder.child(f"data/{name}") for name in unreferenced_dirs]

    def _write(self, rows: DataFrame, *partition_by: str, **options: int | None) -> str:
        load_dir = f"data/{uuid.uuid4().hex}"
        write_options = {
            name: value for name, value in options.items() if value is not None
        }
        rows.write.options(**write_options).partitionBy(*partition_by).parquet(
            self._folder.child(load_dir)
        )
        return load_dir

    def _extended_schema(self, version: _TableVersion, rows: DataFrame) -> StructType:
        """Merge schemas, rejecting type changes. New columns read as null in older loads."""
        if not version.loads:
            return rows.schema
        existing_types = {
            column.name: column.dataType.simpleString() for column in version.schema
        }
        mismatched_columns = [
            name
            for name, dtype in rows.dtypes
            if existing_types.get(name, dtype) != dtype
        ]
        if mismatched_columns:
            raise TypeError(
                f"Columns {mismatched_columns} have another type in {self._folder.path}."
            )
        new_columns = [
            column for column in rows.schema if column.name not in existing_types
        ]
        return StructType([*version.schema, *new_columns])

    def _last_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Versions are sequential from 1, so counting the files usually avoids a long listing.
        """
        count = self._folder.count("versions")
        exists = self._folder.exists
        if count == 0 or (
            exists(_version_file_path(count))
            and not exists(_version_file_path(count + 1))
        ):
            return count
        # Fall back to a listing when old versions have expired or unrelated files are present.
        stems = (name.removesuffix(".json") for name in self._folder.names("versions"))
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _current(self) -> _TableVersion:
        version_number = self._last_number()
        if version_number == 0:
            return _TableVersion(0, self._schema, {})
        manifest = json.loads(
            self._folder.read_text(_version_file_path(version_number))
        )
        loads = {name: Load(**load) for name, load in manifest["loads"].items()}
        return _TableVersion(
            version_number, StructType.fromJson(manifest["schema"]), loads
        )

    def _publish(
        self, previous: _TableVersion, schema: StructType, loads: Mapping[str, Load]
    ) -> None:
        serialized_loads = {name: asdict(load) for name, load in loads.items()}
        manifest_json = json.dumps(
            {"schema": schema.jsonValue(), "loads": serialized_loads}
        )
        self._folder.publish_text(
            _version_file_path(previous.number + 1), manifest_json
        )


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"
