"""App version adoption and upgrade history."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import yesterday
from daybook.functions.ratios import percent
from daybook.functions.text import format_total_with_delta
from daybook.functions.versions import version_rank
from daybook.operators.counting import distinct_counts, merge_aggregates
from daybook.operators.frames import literal_frame
from daybook.operators.joins import KeyFrequencies, lookup_join
from daybook.plans.definitions.customers import (
    PLATFORMS,
    active_rows,
    filter_open_customer_accounts,
    filter_with_device_id,
)
from daybook.sources.warehouse import Warehouse

RELEASES = {
    "2.4.0": date(2024, 4, 29),
    "2.5.0": date(2024, 10, 30),
    "2.5.2": date(2024, 12, 7),
}


def active_users_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users on each app version, and on that version or higher.

    Cumulative counts use both lexicographic order, which matches the daily reports, and
    numeric order, which is only defined for well-formed versions.
    """
    user_versions = (
        get_active_users(Warehouse(spark, data_dir))
        .select("customer_id", "app_version")
        .distinct()
        .withColumn("rank", version_rank(F.col("app_version")))
    )

    def is_customer_max(order_column: str) -> Column:
        return F.col(order_column) == F.max(order_column).over(
            Window.partitionBy("customer_id")
        )

    # A customer is on a version or higher if and only if their highest version is, so the distinct
    # counts can be computed as running totals over one row per version.
    def cumulative_sum_desc(count_column: str, order_column: str) -> Column:
        total = F.sum(count_column).over(Window.orderBy(F.desc(order_column)))
        return F.when(F.col(order_column).isNotNull(), total)

    version_counts = (
        user_versions.withColumn("by_text", is_customer_max("app_version"))
        .withColumn("by_rank", is_customer_max("rank"))
        .groupBy("app_version", "rank")
        .agg(
            F.count("*").alias("users"),
            F.count_if("by_text").alias("by_text"),
            F.count_if("by_rank").alias("by_rank"),
        )
    )
    return version_counts.select(
        "app_version",
        "users",
        cumulative_sum_desc("by_text", "app_version").alias("at_least_text"),
        cumulative_sum_desc("by_rank", "rank").alias("at_least_numeric"),
    )


def users_on_listed_versions(
    spark: SparkSession, data_dir: str, *, versions: Sequence[str] = ("2.4.1", "2.5.0")
) -> DataFrame:
    """Count active users on any of the given versions, overall and per platform.

    Customers on multiple versions are counted once. This gives the audience size for a
    notice or forced upgrade, which summing the per-version counts would overstate.
    """
    users = get_active_users(Warehouse(spark, data_dir)).filter(
        F.col("app_version").isin(*versions)
    )
    platform_conditions = {name: F.col("platform") == name for name in PLATFORMS}
    return distinct_counts(
        users, "customer_id", {"users": F.lit(True), **platform_conditions}
    )


def first_version_cohorts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count active users by their device's lowest observed version and their current version.

    ``added`` counts users who installed on the day before the run date.
    """
    warehouse = Warehouse(spark, data_dir)
    lowest_versions = (
        _rank_version_spans(warehouse.read("app_events"))
        .groupBy("device_id")
        .agg(F.min_by("app_version", "rank").alias("first_version"))
    )
    devices = filter_with_device_id(warehouse.read("customer_master"))
    users = lookup_join(
        get_active_users(warehouse),
        lowest_versions,
        "device_id",
        "left",
        sizes=KeyFrequencies(devices),
    )
    cohorts = distinct_counts(
        users.withColumnRenamed("app_version", "current_version"),
        "customer_id",
        {"users": F.lit(True), "added": yesterday(run_date).holds_date("install_date")},
        by=["first_version", "current_version"],
    )
    return cohorts.withColumn("summary", format_total_with_delta("users", "added"))


def device_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device upgrades for open accounts, with the new version, old version and timestamp."""
    warehouse = Warehouse(spark, data_dir)
    valid_version = F.when(F.col("rank").isNotNull(), F.col("app_version"))
    version_window = Window.partitionBy("device_id").orderBy(F.asc_nulls_first("rank"))
    previous_version = F.lag(valid_version).over(version_window)
    upgrades = (
        _rank_version_spans(warehouse.read("app_events"))
        .select(
            "device_id",
            "app_version",
            previous_version.alias("upgraded_from"),
            F.col("first_seen_at").alias("upgraded_at"),
        )
        .filter(F.col("upgraded_from").isNotNull())
    )
    device_owners = (
        filter_open_customer_accounts(warehouse.read("customer_master"))
        .groupBy("device_id")
        .agg(F.max("customer_id").alias("customer_id"))
    )
    return upgrades.join(device_owners, "device_id")


def release_cutoff_split(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    releases: Mapping[str, date] = RELEASES,
) -> DataFrame:
    """Count active users per release, split by whether they installed before the release date."""
    return split_by_release(
        get_active_users(Warehouse(spark, data_dir)), releases, run_date
    )


def version_adoption_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by the last version they used that day."""
    last_version = F.max(F.struct("event_time", "app_version"))["app_version"]
    return (
        filter_versioned_events(Warehouse(spark, data_dir).read("app_events"))
        .groupBy("device_id", F.to_date("event_time").alias("event_date"))
        .agg(last_version.alias("app_version"))
        .groupBy("event_date", "app_version")
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "day_devices", F.sum("devices").over(Window.partitionBy("event_date"))
        )
        .withColumn("share_pct", percent("devices", "day_devices"))
    )


def get_active_users(warehouse: Warehouse) -> DataFrame:
    """Return the customer master rows of active users."""
    return active_rows(
        warehouse.read("customer_master"), warehouse.read("app_uninstalls")
    )


def filter_versioned_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null device ID and app version."""
    return filter_with_device_id(events).filter(F.col("app_version").isNotNull())


def get_version_spans(events: DataFrame) -> DataFrame:
    """Return the first-seen and last-seen timestamps for each device and version.

    This leaves a few rows per device regardless of event volume, so downstream windows and joins
    on ``device_id`` have no hot keys.
    """
    return (
        filter_versioned_events(events)
        .groupBy("device_id", "app_version")
        .agg(
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
    )


def split_by_release(
    active_users: DataFrame, releases: Mapping[str, date], run_date: date
) -> DataFrame:
    """Return one row per release with user counts from new installs and from upgrades."""
    releases_df = literal_frame(
        active_users.sparkSession,
        (
            {"app_version": version, "release_date": day}
            for version, day in releases.items()
        ),
        "app_version string, release_date date",
    )
    conditions = {
        "from_installs": F.col("install_date") >= F.col("release_date"),
        "from_upgrades": F.col("install_date") < F.col("release_date"),
        "added": yesterday(run_date).holds_date("install_date"),
    }
    release_users = lookup_join(active_users, releases_df, "app_version")
    counts = distinct_counts(
        release_users, "customer_id", conditions, by=releases_df.columns
    )
    return merge_aggregates([releases_df, counts], by=releases_df.columns).withColumn(
        "summary", format_total_with_delta("from_installs", "added")
    )


def _rank_version_spans(events: DataFrame) -> DataFrame:
    """Return version spans with a numeric ``rank``, which is null for malformed versions.

    Those spans are not filtered out, because Spark would push the filter below the aggregate and
    parse the version of every single event.
    """
    return get_version_spans(events).withColumn(
        "rank", version_rank(F.col("app_version"))
    )
