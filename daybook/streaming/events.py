"""Streaming jobs over app events: half-hourly counts and per-device app version history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.counting import row_counts
from daybook.plans.analytics.versions import get_version_spans, filter_versioned_events
from daybook.runs import job_run
from daybook.session import cached
from daybook.sinks.partitions import (
    read_partitions,
    replace_partitions,
    count_rows_by_partition,
)
from daybook.sources.schemas import TABLE_SCHEMAS
from daybook.sources.warehouse import Warehouse
from daybook.streaming.micro_batches import FILES_PER_BATCH, process_micro_batches

LATENESS_THRESHOLD = timedelta(hours=48)
DEVICE_BUCKETS = 64

_COUNTS_SCHEMA = (
    "slot_start timestamp_ntz, event_name string, events bigint, late_events bigint"
)
_DEVICES_SCHEMA = """
    device_id string, first_seen_at timestamp_ntz, first_version string,
    last_seen_at timestamp_ntz, current_version string, current_since timestamp_ntz,
    versions bigint,
    spans array<struct<
        first_seen_at: timestamp_ntz, app_version: string, last_seen_at: timestamp_ntz>>"""


def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain half-hourly counts of distinct events in ``live_event_counts`` and return the table.

    Deduplicated events are written to ``distinct_events``. Events received more than 48 hours
    after their event time are counted separately and also written to ``late_events``.
    """
    with job_run(spark, "stream_event_counts", output_dir) as run:
        distinct_table, late_table = (
            run.daily_table(name, TABLE_SCHEMAS["app_events"], "event_time")
            for name in ("distinct_events", "late_events")
        )
        counts_table = run.table("live_event_counts", _COUNTS_SCHEMA)
        is_late = F.col("received_at") > F.col("event_time") + F.lit(LATENESS_THRESHOLD)
        measures = {"events": ~is_late, "late_events": is_late}

        def update_counts(batch_df: DataFrame) -> None:
            batch_bounds, late_bounds = distinct_table.days_of(
                batch_df, [F.lit(True), is_late], "received_at"
            )
            affected_days = distinct_table.add_distinct(
                batch_df, arrival="received_at", extent=batch_bounds
            )
            late_table.add_distinct(
                batch_df.filter(is_late), arrival="received_at", extent=late_bounds
            )
            window_start = F.window("event_time", "30 minutes")["start"]
            windowed_df = distinct_table.read(affected_days).withColumn(
                "slot_start", window_start
            )
            counts_df = row_counts(
                windowed_df, measures, by=["slot_start", "event_name"]
            )
            replace_partitions(counts_table, counts_df, F.to_date("slot_start"))

        events_df = Warehouse(spark, data_dir).stream("app_events", files_per_batch)
        process_micro_batches(run, events_df, update_counts, poll_interval)
        return counts_table.read()


def stream_device_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = DEVICE_BUCKETS,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each device's first and current app version in ``live_devices`` and return the table.

    Each stored row also holds the device's span (first and last seen times) for every version.
    This state is enough to merge late events without rereading old ones. Devices are hash
    partitioned into ``buckets`` buckets, and each micro-batch rewrites only those it affects.
    The bucket count cannot change once the table exists.
    """
    with job_run(spark, "stream_device_versions", output_dir) as run:
        devices_table = run.table("live_devices", _DEVICES_SCHEMA)
        suffix = f"-of-{buckets}"
        if not all(name.endswith(suffix) for name in devices_table.loads()):
            raise ValueError(f"live_devices was not written with {buckets} buckets.")
        bucket_expr = F.concat(
            F.pmod(F.xxhash64("device_id"), F.lit(buckets)), F.lit(suffix)
        )

        def upsert_devices(batch_df: DataFrame) -> None:
            with cached(get_version_spans(batch_df)) as new_spans_df:
                existing_df = read_partitions(
                    devices_table, count_rows_by_partition(new_spans_df, bucket_expr)
                )
                spans_df = new_spans_df.unionByName(
                    existing_df.select("device_id", F.inline("spans"))
                )
                replace_partitions(
                    devices_table, build_device_histories(spans_df), bucket_expr
                )

        events_df = filter_versioned_events(
            Warehouse(spark, data_dir).stream("app_events", files_per_batch)
        )
        process_micro_batches(
            run,
            events_df.select("device_id", "app_version", "event_time"),
            upsert_devices,
            poll_interval,
        )
        return devices_table.read().drop("spans")


def build_device_histories(spans_df: DataFrame) -> DataFrame:
    """Merge the spans for each device and app version, then aggregate to one row per device."""
    # Each device has few spans, so a single shuffle on device_id can serve both aggregations.
    merged_df = (
        spans_df.repartition("device_id")
        .groupBy("device_id", "app_version")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    span = F.struct("first_seen_at", "app_version", "last_seen_at")
    per_device_df = merged_df.groupBy("device_id").agg(
        F.min(span).alias("first"),
        F.max(F.struct("last_seen_at", "app_version", "first_seen_at")).alias(
            "current"
        ),
        F.count("*").alias("versions"),
        F.collect_list(span).alias("spans"),
    )
    return per_device_df.select(
        "device_id",
        "first.first_seen_at",
        F.col("first.app_version").alias("first_version"),
        "current.last_seen_at",
        F.col("current.app_version").alias("current_version"),
        F.col("current.first_seen_at").alias("current_since"),
        "versions",
        "spans",
    )
