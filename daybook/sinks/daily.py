"""Append-only Parquet tables partitioned by day."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.files import Folder
from daybook.functions.periods import timestamp_literal
from daybook.operators.frames import empty_frame
from daybook.operators.time_range import PARTITION_SUFFIX

# The v2 committer moves files directly into the table on task commit. With v1, files left behind
# by a killed job would be committed by the next job.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class DataBounds(NamedTuple):
    """The sorted partition dates of a set of rows and the (min, max) range of one column."""

    days: list[date]
    span: tuple


class DailyTable:
    """A table partitioned by the date of a non-null timestamp column, as ``<column>__day=<date>``.

    Writes are not atomic, so an interrupted write may leave partial output. Writers therefore
    append only the rows missing from the affected partitions, which makes reruns idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, time_column: str
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._day = F.to_date(time_column)
        self._partition = time_column + PARTITION_SUFFIX

    def days_of(
        self,
        df: DataFrame,
        conditions: Sequence[Column],
        range_column: Column | str | None = None,
    ) -> list[DataBounds]:
        """Compute the bounds of the rows matching each condition in a single scan."""
        value = F.lit(None) if range_column is None else range_column
        groups = (
            df.groupBy(*conditions, self._day.alias("day"))
            .agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
            .collect()
        )
        return [
            _compute_bounds([group for group in groups if group[i]])
            for i in range(len(conditions))
        ]

    def existing(self, days: Iterable[date]) -> set[date]:
        """Return the subset of ``days`` that already have a partition."""
        names = set(self._folder.names())
        return {day for day in days if f"{self._partition}={day}" in names}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other partitions' files."""
        partition_names = (
            None if days is None else {f"{self._partition}={day}" for day in days}
        )
        paths = [
            self._folder.child(name)
            for name in self._folder.names()
            if name.startswith(f"{self._partition}=")
            and (partition_names is None or name in partition_names)
        ]
        if not paths:
            return empty_frame(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Append rows to their daily partitions."""
        dated_df = df.select(*self._schema.names, self._day.alias(self._partition))
        writer = dated_df.hint("rebalance", self._partition).write.options(
            **_COMMITTER_V2_OPTIONS
        )
        writer.parquet(self._folder.path, mode="append", partitionBy=self._partition)

    def add_distinct(
        self,
        df: DataFrame,
        arrival: str | None = None,
        extent: DataBounds | None = None,
    ) -> list[date]:
        """Append distinct rows not already in the table and return the dates of all input rows.

        ``arrival`` optionally names an arrival timestamp column. Duplicates share that timestamp,
        so only existing rows within the batch's arrival range are compared. Pass the dates and
        arrival range precomputed by ``days_of`` as ``extent`` to avoid an extra scan.
        """
        days, arrival_range = extent or self.days_of(df, [F.lit(True)], arrival)[0]
        if not days:
            return []
        existing_df = self.read(days)
        if arrival:
            existing_df = existing_df.filter(
                F.col(arrival).between(*map(timestamp_literal, arrival_range))
            )
        # A single aggregation deduplicates both within the batch and against existing rows.
        combined_df = df.withColumn("_new", F.lit(True)).unionByName(
            existing_df.withColumn("_new", F.lit(False))
        )
        self.append(
            combined_df.groupBy(*df.columns)
            .agg(F.bool_and("_new").alias("_new"))
            .filter("_new")
        )
        return days


def _compute_bounds(groups: list[Row]) -> DataBounds:
    bounds = [
        bound
        for group in groups
        for bound in (group.least, group.greatest)
        if bound is not None
    ]
    value_range = min(bounds, default=None), max(bounds, default=None)
    return DataBounds(sorted({group.day for group in groups}), value_range)
