"""Streaming jobs for app installs: daily counts and uninstalls within 24 hours."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import ONE_DAY
from daybook.operators.counting import row_counts
from daybook.operators.joins import many_to_many_join
from daybook.plans.definitions.customers import (
    is_website_source,
    get_test_devices,
    filter_with_device_id,
)
from daybook.runs import job_run
from daybook.session import cached
from daybook.sinks.partitions import replace_partitions
from daybook.sources.warehouse import Warehouse
from daybook.streaming.micro_batches import FILES_PER_BATCH, process_micro_batches

QUICK_UNINSTALL_WINDOW = timedelta(hours=24)

_COUNTS_SCHEMA = (
    "install_date date, platform string, installs bigint, website_installs bigint"
)
_DEDUP_STATE_SCHEMA = (
    "install_date date, platform string, device_id string, measure string"
)
_INSTALL_EVENTS_SCHEMA = "device_id string, moved_at timestamp_ntz, is_install boolean"
_PAIRS_SCHEMA = (
    "device_id string, install_time timestamp_ntz, uninstall_time timestamp_ntz, "
    "seconds_kept bigint"
)


def stream_daily_installs(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain distinct device counts per install date and platform in ``live_installs``.

    Excludes test devices. Late-arriving rows count toward their install date. Returns the table.
    """
    with job_run(spark, "stream_daily_installs", output_dir) as run:
        counts_table = run.table("live_installs", _COUNTS_SCHEMA)
        state_table = run.daily_table(
            "counted_installs", _DEDUP_STATE_SCHEMA, "install_date"
        )
        group_columns = ["install_date", "platform"]
        measures = {"installs": F.lit(True), "website_installs": is_website_source()}

        def update_counts(batch_df: DataFrame) -> None:
            affected_dates = state_table.add_distinct(batch_df)
            test_devices_df = get_test_devices(
                Warehouse(spark, data_dir).read("customer_master")
            )
            non_test_df = state_table.read(affected_dates).join(
                test_devices_df, "device_id", "left_anti"
            )
            measure_filters = {name: F.col("measure") == name for name in measures}
            replace_partitions(
                counts_table,
                row_counts(non_test_df, measure_filters, group_columns),
                F.col("install_date"),
            )

        matching_measures = F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in measures.items()))
        )
        installs_stream = filter_with_device_id(
            Warehouse(spark, data_dir).stream("app_installs", files_per_batch)
        )
        devices_stream = installs_stream.select(
            *group_columns, "device_id", F.explode(matching_measures).alias("measure")
        )
        process_micro_batches(run, devices_stream, update_counts, poll_interval)
        return counts_table.read()


def stream_quick_uninstalls(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each device's install/uninstall pairs within 24 hours to ``quick_uninstalls``.

    A pair is written by the micro-batch that completes it. Returns the table.
    """
    with job_run(spark, "stream_quick_uninstalls", output_dir) as run:
        events_table = run.daily_table(
            "install_moves", _INSTALL_EVENTS_SCHEMA, "moved_at"
        )
        pairs_table = run.daily_table("quick_uninstalls", _PAIRS_SCHEMA, "install_time")

        def append_pairs(batch_df: DataFrame) -> None:
            with cached(batch_df.distinct()) as incoming_df:
                affected_dates = events_table.add_distinct(incoming_df)
                history_df = events_table.read(
                    {
                        day + offset * ONE_DAY
                        for day in affected_dates
                        for offset in (-1, 0, 1)
                    }
                )
                pairs_df = match_quick_uninstalls(incoming_df, history_df).union(
                    match_quick_uninstalls(history_df, incoming_df)
                )
                with cached(pairs_df):
                    pairs_table.add_distinct(pairs_df)

        def read_event_stream(
            table_name: str, time_column: str, is_install: bool
        ) -> DataFrame:
            source_stream = filter_with_device_id(
                Warehouse(spark, data_dir).stream(table_name, files_per_batch)
            )
            event_time = F.col(time_column).alias("moved_at")
            return source_stream.select(
                "device_id", event_time, F.lit(is_install).alias("is_install")
            )

        installs_stream = read_event_stream(
            "app_installs", "install_time", is_install=True
        )
        uninstalls_stream = read_event_stream(
            "app_uninstalls", "event_time", is_install=False
        )
        process_micro_batches(
            run, installs_stream.union(uninstalls_stream), append_pairs, poll_interval
        )
        return pairs_table.read()


def match_quick_uninstalls(
    left_events_df: DataFrame, right_events_df: DataFrame
) -> DataFrame:
    """Join installs on the left to the same device's uninstalls on the right within 24 hours.

    The join key includes the date, so an install is compared only with uninstalls on the same or
    the next day rather than with the device's entire history.
    """
    install_time = F.col("install_time")
    uninstall_time = F.col("uninstall_time")
    window_end = install_time + F.lit(QUICK_UNINSTALL_WINDOW)
    installs_df = (
        left_events_df.filter("is_install")
        .select("device_id", F.col("moved_at").alias("install_time"))
        .withColumn(
            "day", F.explode(F.sequence(F.to_date(install_time), F.to_date(window_end)))
        )
    )
    uninstalls_df = (
        right_events_df.filter("NOT is_install")
        .select("device_id", F.col("moved_at").alias("uninstall_time"))
        .withColumn("day", F.to_date(uninstall_time))
    )
    return (
        many_to_many_join(installs_df, uninstalls_df, ["device_id", "day"])
        .filter(uninstall_time.between(install_time, window_end))
        .select("device_id", install_time, uninstall_time)
        .withColumn("seconds_kept", (uninstall_time - install_time).cast("bigint"))
    )
