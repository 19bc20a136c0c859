"""Compute multiple counts in a single pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.periods import ALL_TIME, Period
from daybook.functions.text import any_of
from daybook.operators.frames import union_by_name


def row_counts(
    df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that match each named condition."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy(*by).agg(*counts)


def distinct_counts(
    df: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    *,
    keep_empty_groups: bool = False,
) -> DataFrame:
    """Return the exact number of distinct non-null keys that match each named condition.

    Each key is first aggregated to one row of flags, which are then counted. All metrics share one
    shuffle, whereas multiple ``count_distinct`` calls would copy each row once per metric. Partial
    aggregation also reduces a hot key to one row per task before the shuffle.

    Rows that contribute to no metric are filtered at the scan, unless ``keep_empty_groups`` is set
    to retain their groups with zero counts.
    """
    has_key = F.col(key).isNotNull()
    if not keep_empty_groups:
        df = df.filter(has_key & any_of(conditions.values()))
    flags = [F.bool_or(condition).alias(name) for name, condition in conditions.items()]
    per_key = df.groupBy(*by, key).agg(*flags)
    return row_counts(per_key, {name: has_key & F.col(name) for name in conditions}, by)


def daily_row_counts(
    df: DataFrame, dates: Mapping[str, Column], period: Period = ALL_TIME
) -> DataFrame:
    """Count rows per ``report_date`` using each metric's date expression, skipping null dates."""
    return row_counts(
        _explode_metric_dates(df, dates, period),
        _metric_conditions(dates),
        ["report_date"],
    )


def daily_distinct_counts(
    df: DataFrame, key: str, dates: Mapping[str, Column], period: Period = ALL_TIME
) -> DataFrame:
    """Like ``daily_row_counts``, but count each non-null key once per day and metric."""
    exploded = _explode_metric_dates(df, dates, period, key)
    return distinct_counts(exploded, key, _metric_conditions(dates), ["report_date"])


def merge_aggregates(
    aggregates: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge aggregates on their keys, keeping every key and filling missing values with zero.

    Acts as a null-safe full outer join of any number of DataFrames in a single shuffle.
    """
    combined = union_by_name(aggregates)
    measures = [name for name in combined.columns if name not in by]
    return combined.groupBy(*by).agg(*(sum_or_zero(name) for name in measures))


def sum_or_zero(column: str) -> Column:
    """Sum a column, keeping its name and returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def _explode_metric_dates(
    df: DataFrame, dates: Mapping[str, Column], period: Period, *keep_cols: str
) -> DataFrame:
    metric_dates = F.posexplode(F.array(*dates.values())).alias("metric", "report_date")
    return df.select(*keep_cols, metric_dates).filter(period.holds_date("report_date"))


def _metric_conditions(dates: Mapping[str, Column]) -> dict[str, Column]:
    return {name: F.col("metric") == position for position, name in enumerate(dates)}
