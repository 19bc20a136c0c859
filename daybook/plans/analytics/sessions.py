"""Sessionization of app events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name
from daybook.operators.joins import KeyFrequencies
from daybook.plans.definitions.customers import filter_with_device_id
from daybook.plans.definitions.locker import is_locker_event
from daybook.runs import job_run
from daybook.sources.warehouse import Warehouse

_TIME_BUCKET_KEY = ["device_id", "_slot_start"]


def app_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    idle_minutes: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``app_sessions``. A gap longer than ``idle_minutes`` ends a device's session."""
    with job_run(spark, "app_sessions", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        table = run.table("app_sessions")
        events = filter_with_device_id(warehouse.read("app_events"))
        table.replace(
            sessionize_events(events, is_locker_event(warehouse), idle_minutes)
        )
        return table.read()


def sessionize_events(
    events: DataFrame, is_locker: Column, idle_minutes: int
) -> DataFrame:
    """Return one row per device and session, numbered in time order. Duplicate events count once.

    Events are pre-aggregated into buckets as long as the idle timeout, so no bucket spans two
    sessions. This caps a device's window at a few dozen rows per day, regardless of event volume.
    """
    buckets = _aggregate_time_buckets(events, is_locker, idle_minutes)
    device_window = Window.partitionBy("device_id").orderBy("started_at")
    timeout_at = F.lag("ended_at").over(device_window) + F.lit(
        timedelta(minutes=idle_minutes)
    )
    return (
        buckets.withColumn(
            "begins", F.coalesce(F.col("started_at") > timeout_at, F.lit(True))
        )
        .withColumn("session_no", F.count_if("begins").over(device_window))
        .groupBy("device_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min_by("entry_event", "started_at").alias("entry_event"),
            F.max_by("exit_event", "ended_at").alias("exit_event"),
            F.sum("events").alias("events"),
            F.sum("locker_events").alias("locker_events"),
        )
    )


def _aggregate_time_buckets(
    events: DataFrame, is_locker: Column, bucket_minutes: int
) -> DataFrame:
    """Aggregate distinct events into one row per device and time bucket.

    Duplicates share a bucket, so one shuffle by bucket covers both deduplication and aggregation.
    Skewed buckets, such as a burst from one device, are first shuffled by all columns instead.
    """
    bucket_start = F.window("event_time", f"{bucket_minutes} minutes")["start"]
    bucketed = events.withColumn("_slot_start", bucket_start)
    key = F.xxhash64(*_TIME_BUCKET_KEY)
    is_skewed = key.isin(
        KeyFrequencies(bucketed.select(key.alias("key"))).hot("key", with_null=False)
    )
    deduped_dfs = (
        _deduplicate_by_time_bucket(bucketed.filter(~is_skewed)),
        bucketed.filter(is_skewed).distinct(),
    )
    sort_key = F.struct("event_time", "event_name")
    return union_by_name(
        df.groupBy(*_TIME_BUCKET_KEY).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min(sort_key)["event_name"].alias("entry_event"),
            F.max(sort_key)["event_name"].alias("exit_event"),
            F.count("*").alias("events"),
            F.count_if(is_locker).alias("locker_events"),
        )
        for df in deduped_dfs
    )


def _deduplicate_by_time_bucket(events: DataFrame) -> DataFrame:
    # Duplicates tie in this ordering, so only the first has row_number == rank. The bucket
    # aggregation needs the sort anyway, while ``distinct`` would also hold all rows in hash tables.
    non_key_columns = [name for name in events.columns if name not in _TIME_BUCKET_KEY]
    bucket_window = Window.partitionBy(*_TIME_BUCKET_KEY).orderBy(*non_key_columns)
    is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    return events.withColumn("_first", is_first).filter("_first").drop("_first")
