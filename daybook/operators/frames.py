"""Helpers for creating small DataFrames from job config and for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from a few config rows, each a mapping in schema order."""
    records = list(rows)
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def calendar(spark: SparkSession, start: date, end: date, column: str) -> DataFrame:
    """Create a date spine with one row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames column-wise without a join.

    Each input must have at most one row, or one row per ``by`` key.
    """
    unioned = union_by_name(dfs)
    agg_exprs = (F.max(name).alias(name) for name in unioned.columns if name not in by)
    return unioned.groupBy(*by).agg(*agg_exprs)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    right_keys = right.select(*(F.col(name).alias(f"_other_{name}") for name in keys))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys]
    return left.join(right_keys, join_condition, "left_anti")
