"""Time-range filtering with partition pruning to avoid full scans of large tables."""

from datetime import timedelta

from pyspark.sql import DataFrame

from daybook.functions.periods import UTC_OFFSET, Period

PARTITION_SUFFIX = "__day"


def filter_by_period(
    df: DataFrame, time_column: str, period: Period, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Return the rows within the period, in the time zone ``utc_offset`` ahead of UTC.

    The predicate is pushed down to database sources, but Spark's Parquet reader does no data
    skipping on ``timestamp_ntz`` columns. If the table is partitioned by the column's UTC date
    (``<time column>__day``), that column is filtered too, to enable partition pruning. The
    partition column is dropped from the result.
    """
    df = df.filter(period.holds_time(time_column, utc_offset))
    partition_column = time_column + PARTITION_SUFFIX
    if partition_column not in df.columns:
        return df
    return df.filter(period.utc_days(utc_offset).holds_date(partition_column)).drop(
        partition_column
    )


def drop_date_partition_columns(df: DataFrame) -> DataFrame:
    """Drop derived date partition columns so a copy is independent of its source's partitioning."""
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    return df.drop(*(name + PARTITION_SUFFIX for name in timestamp_columns))
