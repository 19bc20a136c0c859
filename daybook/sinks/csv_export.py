"""CSV exports that include a header and round-trip losslessly."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from daybook.operators.columns import (
    MICROSECOND_FORMATS,
    NESTED_TYPES,
    stringify_binary_and_nested,
    quoted,
)
from daybook.sources.csv_feeds import DOUBLED_QUOTES

# Multiline CSV files are not splittable, so keep each file small enough for one task.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    **MICROSECOND_FORMATS,
    **DOUBLED_QUOTES,
    "header": True,
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """A completed CSV export. The null marker is random per export to avoid colliding with data."""

    path: str
    schema: StructType
    null_marker: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported rows with their original types, failing on any malformed record."""
        csv_fields = [
            StructField(field.name, _csv_column_type(field)) for field in self.schema
        ]
        reader = spark.read.schema(StructType(csv_fields)).options(**_CSV_OPTIONS)
        encoded_df = reader.csv(self.path, nullValue=self.null_marker, mode="FAILFAST")
        return encoded_df.select(
            *(_decode_column(field).alias(field.name) for field in self.schema)
        )


def export_csv(rows: DataFrame, path: str) -> CsvExport:
    """Write a DataFrame as CSV files in a new directory."""
    export = CsvExport(path, rows.schema, null_marker=f"NULL-{uuid.uuid4().hex[:12]}")
    writer = stringify_binary_and_nested(rows).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(
        path, nullValue=export.null_marker, emptyValue=""
    )
    return export


def _csv_column_type(field: StructField) -> DataType:
    is_encoded = isinstance(field.dataType, (BinaryType, *NESTED_TYPES))
    return StringType() if is_encoded else field.dataType


def _decode_column(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, NESTED_TYPES):
        return F.from_json(column, field.dataType, MICROSECOND_FORMATS)
    return F.unhex(column) if isinstance(field.dataType, BinaryType) else column
