"""Incremental replication of append-only tables, by calendar day or by high-water mark."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import (
    ONE_DAY,
    Period,
    before,
    timestamp_literal,
    yesterday,
)
from daybook.operators.counting import row_counts, merge_aggregates
from daybook.operators.frames import literal_frame
from daybook.operators.time_range import filter_by_period
from daybook.runs import job_run
from daybook.sinks.tables import Table
from daybook.sources.catalog import open_source
from daybook.sources.jdbc import Database

_HISTORY_LOAD = "history"


def uploads_daily_append(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "document_uploads",
    time_column: str = "created_at",
    run_dates: Sequence[date] = (RUN_DATE - ONE_DAY, RUN_DATE, RUN_DATE),
    source: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the previous day's rows to ``<table>_daily`` for each run date and return the table.

    Reruns are idempotent: a repeated date, as in the default ``run_dates``, adds no duplicates.
    """
    with job_run(spark, "uploads_daily_append", output_dir) as run:
        df = open_source(spark, data_dir, source).read(table)
        target = run.table(f"{table}_daily")
        for run_date in run_dates:
            appended_count = append_day(target, df, time_column, run_date)
            run.record(
                "appended",
                table=f"{table}_daily",
                run_date=run_date,
                rows=appended_count,
            )
        return target.read()


def events_high_water_append(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_starts: Sequence[date] = (
        RUN_DATE - 2 * ONE_DAY,
        RUN_DATE - ONE_DAY,
        RUN_DATE,
    ),
    received_since: date | None = None,
    source: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append events above the high-water mark to ``app_events_copy`` and log each batch.

    Events are batched by received date: one batch before the first of ``batch_starts`` and one
    starting at each. The log shows how many late-arriving rows were dropped.
    ``received_since`` lets a scheduled run skip reading days that were loaded long ago.
    """
    with job_run(spark, "events_high_water_append", output_dir) as run:
        all_events = open_source(spark, data_dir, source).read("app_events")
        events = filter_by_period(all_events, "received_at", Period(received_since))
        target = run.table("app_events_copy", events.schema)
        start_flags = [
            (F.to_date("received_at") >= day).cast("int") for day in batch_starts
        ]
        batch_number = sum(start_flags, F.lit(1))
        stats = append_incremental_batches(
            target, events, "event_time", batch_number, len(start_flags) + 1
        )
        log = run.table("app_events_append_log")
        return log.read([log.append(stats)])


def append_day(target: Table, df: DataFrame, time_column: str, run_date: date) -> int:
    """Write the rows from the day before ``run_date`` as that day's load and return their count.

    A new target is first backfilled with all earlier rows. Days within the backfill are skipped.
    """
    day = yesterday(run_date)
    if not target.exists():
        history = filter_by_period(df, time_column, before(day.first))
        target.put(_HISTORY_LOAD, history, before=str(day.first))
    if day.first < date.fromisoformat(target.loads()[_HISTORY_LOAD].note["before"]):
        return 0
    target.put(str(day.first), filter_by_period(df, time_column, day))
    return target.read([str(day.first)]).count()


def append_incremental_batches(
    target: Table,
    df: DataFrame,
    time_column: str,
    batch_number: Column,
    num_batches: int,
) -> DataFrame:
    """Load batches 1 to ``num_batches`` in order and return per-batch statistics.

    Each batch appends its distinct rows above the high-water mark. That mark is the maximum
    timestamp across the target table and the preceding batches, so all marks can be precomputed
    and the batches are written in one pass and committed atomically.
    """
    timestamp = F.col(time_column)
    batch_numbers = range(1, num_batches + 1)
    max_times = dict(df.groupBy(batch_number).agg(F.max(timestamp)).collect())
    watermarks = [get_high_water_mark(target, time_column)]
    for batch in batch_numbers:
        watermarks.append(
            max(filter(None, (watermarks[-1], max_times.get(batch))), default=None)
        )

    def get_watermark_after(batch: Column) -> Column:
        return F.get(F.array(*map(timestamp_literal, watermarks)), batch)

    is_new = F.coalesce(timestamp > get_watermark_after(batch_number - 1), F.lit(True))
    initial_count = target.read().count()
    appended_df = target.read([target.append(df.filter(is_new).distinct())])

    def count_by_batch(records: DataFrame, **conditions: Column) -> DataFrame:
        return row_counts(
            records.withColumn("batch", batch_number), conditions, by=["batch"]
        )

    counts = [
        literal_frame(
            target.spark, ({"batch": batch} for batch in batch_numbers), "batch int"
        ),
        count_by_batch(df, received=F.lit(True), too_old=~is_new),
        count_by_batch(appended_df, appended=F.lit(True)),
    ]
    return merge_aggregates(counts, by=["batch"]).withColumns(
        {
            "target_rows": initial_count
            + F.sum("appended").over(Window.orderBy("batch")),
            "high_water": get_watermark_after(F.col("batch")),
        }
    )


def get_high_water_mark(target: Table, time_column: str) -> datetime | None:
    """Return the maximum timestamp, read from the last non-empty load as loads are time-ordered."""
    for load_name in reversed(list(target.loads())):
        if watermark := target.read([load_name]).agg(F.max(time_column)).first()[0]:
            return watermark
    return None
