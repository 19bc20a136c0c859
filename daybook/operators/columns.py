"""Rename, drop and convert columns when copying tables between data stores."""

import re
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NESTED_TYPES = (ArrayType, MapType, StructType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# Spark's text formats truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def without_separators(name: str) -> str:
    """Remove separators, e.g. ``Score: Completed-At`` becomes ``ScoreCompletedAt``."""
    return re.sub(r"[.\s/,:-]", "", name)


def with_underscores(name: str) -> str:
    """Replace spaces with underscores, e.g. ``Plan Name`` becomes ``Plan_Name``."""
    return name.replace(" ", "_")


def snake_case(name: str) -> str:
    """Convert to snake case, e.g. ``Views (video)`` becomes ``views_video``."""
    return with_underscores(re.sub(r"[()]", "", name)).lower()


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``, raising ValueError on case-insensitive duplicates."""
    names = [rename_fn(name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"Cleaning the column names makes these ambiguous: {duplicates}"
        )
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring case."""
    excluded = {name.lower() for name in names}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in excluded)
    )


def drop_nested(df: DataFrame) -> DataFrame:
    """Drop array, map and struct columns."""
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    return drop_columns(df, nested_cols)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is preserved."""
    return _convert_columns(df, StringType, lambda value, _: F.nullif(value, F.lit("")))


def stringify_columns(df: DataFrame) -> DataFrame:
    """Convert every column to a string, preserving nulls."""
    return _convert_columns(df, DataType, _stringify)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize arrays, maps and structs as JSON for data stores without nested types."""
    return _convert_columns(df, NESTED_TYPES, _stringify)


def stringify_binary_and_nested(df: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON and binary columns as hex for text formats."""
    return _convert_columns(df, (BinaryType, *NESTED_TYPES), _stringify)


def _convert_columns(
    df: DataFrame,
    data_types: type | tuple[type, ...],
    convert_fn: Callable[[Column, DataType], Column],
) -> DataFrame:
    fields = [field for field in df.schema if isinstance(field.dataType, data_types)]
    return df.withColumns(
        {
            field.name: convert_fn(F.col(quoted(field.name)), field.dataType)
            for field in fields
        }
    )


def _stringify(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value, MICROSECOND_FORMATS)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    text = value.cast("string")
    if isinstance(data_type, TIMESTAMP_TYPES):
        # date_format would apply the session time zone and its DST transitions to NTZ timestamps.
        seconds = F.substring(text, 1, 19)
        fraction = F.substring(text, 21, 6)
        return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
    return text
