"""Incremental high-water-mark loading of overlapping batches in a single query plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_above_high_water_mark(
    incoming: DataFrame, existing: DataFrame, *, series: str, time: str, batch: str
) -> DataFrame:
    """Return the rows that loading the batches sequentially would append to ``existing``.

    Each batch appends its distinct rows that are newer than their series' current high-water mark.
    No loop is needed: a row is appended if and only if its batch is the first to contain its
    timestamp or a later one. The window that finds this batch processes one row per series and
    timestamp, regardless of how many batches repeat it.
    """
    high_water_marks = existing.groupBy(series).agg(F.max(time).alias("_mark"))
    at_or_after_window = Window.partitionBy(series).orderBy(F.desc(time))
    earliest_batches = (
        incoming.groupBy(series, time)
        .agg(F.min(batch).alias(batch))
        .join(high_water_marks, series, "left")
        .filter(F.col("_mark").isNull() | (F.col(time) > F.col("_mark")))
        .select(series, time, F.min(batch).over(at_or_after_window).alias(batch))
    )
    new_rows = incoming.join(earliest_batches, [series, time, batch], "left_semi")
    return new_rows.select(
        *(name for name in incoming.columns if name != batch)
    ).distinct()
