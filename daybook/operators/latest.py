"""Deduplication to the first or latest row per key.

These use aggregates rather than ranking windows: partial aggregation keeps one candidate per key
in each task before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the maximum ``order`` per key. Tied rows should be exact duplicates."""
    return _one_per_key(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the minimum ``order`` per key. Tied rows should be exact duplicates."""
    return _one_per_key(df, keys, order, F.min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[[Column, str | Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    sort_key = order[0] if len(order) == 1 else F.struct(*order)
    deduplicated = df.groupBy(*keys).agg(agg_func(values, sort_key).alias("_chosen"))
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
