"""As-of aggregation of events by key, without a range join between rows and events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name


def running_min_as_of(
    df: DataFrame, events: DataFrame, key: str, time_col: str, value: Column
) -> DataFrame:
    """Add ``least``: the key's minimum event ``value`` at or before the row's time, or null.

    One window covers a key's distinct timestamps within a day. A second, over one row per key and
    day, carries forward the minimum from earlier days. This partitions hot keys by day.
    """
    timeline = (
        union_by_name(
            [
                events.select(key, time_col, value.alias("least")),
                df.select(key, time_col),
            ]
        )
        .dropna(subset=key)
        .groupBy(key, time_col)
        .agg(F.min("least").alias("least"))
        .withColumn("day", F.to_date(time_col))
    )
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_min = F.min(F.min("least")).over(prior_days).alias("carried")
    intraday_min = F.min("least").over(Window.partitionBy(key, "day").orderBy(time_col))
    joined = timeline.join(timeline.groupBy(key, "day").agg(prior_min), [key, "day"])
    running_mins = joined.select(
        key, time_col, F.least(intraday_min, "carried").alias("least")
    )
    return df.join(running_mins, [key, time_col], "left")
