"""Column profiling and field-level comparison of tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.columns import quoted


def column_profile(df: DataFrame, *, distinct_values: bool = False) -> DataFrame:
    """Return one row per column with its position, the table's row count and its non-null count.

    All columns are profiled in a single pass. An empty table still produces one row per column.
    """

    def build_profile(ordinal: int, name: str) -> Column:
        column = F.col(quoted(name))
        fields = [
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled"),
        ]
        if distinct_values:
            fields.append(F.count_distinct(column).alias("distinct_values"))
        return F.struct(*fields)

    profiles = [
        build_profile(ordinal, name) for ordinal, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return an array of the field names whose values differ between two structs (null-safe)."""
    mismatches = [
        F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names
    ]
    return F.array_compact(F.array(*mismatches))
