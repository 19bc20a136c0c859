"""Date-partitioned replicas of the large fact tables, so daily jobs can prune partitions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import ONE_DAY, Period
from daybook.operators.frames import union_by_name
from daybook.operators.time_range import filter_by_period, drop_date_partition_columns
from daybook.runs import job_run
from daybook.session import run_in_parallel
from daybook.sinks.daily import DailyTable
from daybook.sources.warehouse import Warehouse

# Table name -> (event time column, arrival time column, owner ID column).
FACT_TABLES = {
    "app_events": ("event_time", "received_at", "device_id"),
    "customer_data": ("last_updated_at", "last_updated_at", "customer_code"),
    "payment_transactions": ("created_at", "created_at", "user_code"),
}
LOAD_STARTS = (date(2024, 12, 14), date(2024, 12, 15), date(2024, 12, 16))


def facts_by_day_load(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Mapping[str, Sequence[str]] = FACT_TABLES,
    first_arrival: date | None = None,
    last_arrival: date | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
    target_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append rows that arrived within a date range to replicas partitioned by event date.

    The range is unbounded by default and is processed in batches, with a new batch starting on
    each date in ``load_starts``. Batches are idempotent: only rows missing from the replica are
    appended. ``target_dir`` defaults to ``warehouse`` in the output directory and can be used as
    the data directory of other jobs. Returns an audit with one row per table and day.
    """
    with job_run(spark, "facts_by_day_load", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        target_root = target_dir or run.output.child("warehouse")
        start_dates = sorted(load_starts)
        load_periods = list(
            map(
                Period,
                [None, *start_dates],
                [*(start - ONE_DAY for start in start_dates), None],
            )
        )

        def load_table(name: str) -> DataFrame:
            time_col, arrival_col, owner_col = tables[name]
            source_df = filter_by_period(
                warehouse.read(name), arrival_col, Period(first_arrival, last_arrival)
            )
            source_df = drop_date_partition_columns(source_df)
            replica = DailyTable(
                spark, f"{target_root}/{name}.parquet", source_df.schema, time_col
            )
            # Spark cannot skip data on a timezone-naive arrival time, but it can prune files by
            # modification time. One scan finds each batch's dates and its modification time range.
            file_mtime = F.unix_micros(
                source_df.metadataColumn("_metadata")["file_modification_time"]
            )
            extents = replica.days_of(
                source_df,
                [period.holds_time(arrival_col) for period in load_periods],
                file_mtime,
            )
            # Batches are disjoint, so only partitions from an earlier run can already contain their rows.
            existing_days = replica.existing(
                day for extent in extents for day in extent.days
            )
            for period, (days, mtime_range) in zip(load_periods, extents):
                if days:
                    batch_df = filter_by_period(source_df, arrival_col, period).filter(
                        file_mtime.between(*mtime_range)
                    )
                    if overlapping_days := existing_days.intersection(days):
                        batch_df = batch_df.exceptAll(
                            filter_by_period(
                                replica.read(overlapping_days), arrival_col, period
                            )
                        )
                    replica.append(batch_df)
                    run.record(
                        "loaded", table=name, arrived_from=period.first, days=len(days)
                    )
            audit_df = _audit_fact_table(
                replica.read(), time_col, arrival_col, owner_col, start_dates
            )
            return audit_df.select(F.lit(name).alias("table_name"), "*")

        return union_by_name(run_in_parallel(spark, load_table, tables))


def _audit_fact_table(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    owner_col: str,
    start_dates: list[date],
) -> DataFrame:
    per_owner_df = df.groupBy(F.to_date(time_col).alias("row_date"), owner_col).agg(
        F.count("*").alias("rows"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count_if(F.to_date(arrival_col) > F.to_date(time_col)).alias("late_rows"),
        F.max(F.to_date(arrival_col)).alias("arrived_on"),
    )
    load_started_flags = (
        (F.max("arrived_on") >= start).cast("int") for start in start_dates
    )
    return per_owner_df.groupBy("row_date").agg(
        F.sum("rows").alias("row_count"),
        F.count(owner_col).alias("owners"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("late_rows").alias("late_rows"),
        sum(load_started_flags, F.lit(1)).alias("last_load"),
    )
