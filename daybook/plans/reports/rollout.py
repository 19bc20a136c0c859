"""Rollout report for every app release, in numeric version order."""

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, yesterday
from daybook.functions.versions import version_rank
from daybook.operators.counting import distinct_counts, row_counts, merge_aggregates
from daybook.operators.frames import literal_frame
from daybook.operators.joins import lookup_join
from daybook.plans.analytics.versions import get_active_users, get_version_spans
from daybook.plans.definitions.customers import filter_open_customer_accounts
from daybook.plans.definitions.locker import locker_events
from daybook.plans.reports.publishing import render, write_metrics_best_effort
from daybook.runs import job_run
from daybook.session import materialize
from daybook.sources.warehouse import Warehouse

_GROUP_COLUMNS = ["app_version"]
_REPORT_TEMPLATE = """\
{rule}
Version {app_version}
Users = {users}
From installs = {fresh} (+{fresh_added})
From upgrades = {upgraded} (+{upgraded_added})
On it or higher = {eligible}
Activated for the locker = {activated}
Used the locker = {clicked}
"""


def release_rollout_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each release's users, fresh installs, upgrades and locker adoption at or above it.

    Every well-formed version in ``app_events`` or ``customer_master`` counts as a release.
    """
    with job_run(spark, "release_rollout_report", output_dir) as run:
        warehouse, day, release_ranks = (
            Warehouse(spark, data_dir),
            yesterday(run_date),
            {},
        )
        for table in ("app_events", "customer_master"):
            table_ranks = run.attempt(
                f"versions in {table}", partial(_get_release_ranks, warehouse, table)
            )
            release_ranks |= table_ranks or {}
        releases_df = literal_frame(
            spark,
            ({"app_version": version} for version in release_ranks),
            "app_version string",
        )

        @cache
        def get_spans_df() -> DataFrame:
            return materialize(
                _get_release_spans(warehouse.read("app_events")), "spans"
            )

        @cache
        def get_active_df() -> DataFrame:
            active_df = get_active_users(warehouse).filter(
                F.col("app_version").isin(list(release_ranks))
            )
            return materialize(
                active_df.select(
                    "customer_id", "device_id", "install_date", *_GROUP_COLUMNS
                ),
                "active",
            )

        def make_per_release_metric(
            get_counts: Callable[[], DataFrame],
        ) -> Callable[[], DataFrame]:
            return lambda: merge_aggregates([releases_df, get_counts()], _GROUP_COLUMNS)

        def make_cumulative_metric(
            metric_name: str, get_records: Callable[[], DataFrame]
        ) -> Callable[[], DataFrame]:
            return lambda: _count_at_or_above_release(
                releases_df, get_active_df(), get_records(), metric_name
            )

        metric_builders = {
            "users bigint": make_per_release_metric(
                lambda: distinct_counts(
                    get_active_df(),
                    "customer_id",
                    {"users": F.lit(True)},
                    _GROUP_COLUMNS,
                )
            ),
            "fresh bigint, fresh_added bigint": make_per_release_metric(
                lambda: _count_fresh_installs(get_active_df(), get_spans_df(), day)
            ),
            "upgraded bigint, upgraded_added bigint": make_per_release_metric(
                lambda: _count_upgrades(warehouse, get_spans_df(), day)
            ),
            "eligible bigint": make_cumulative_metric(
                "eligible", lambda: get_active_df().select("customer_id")
            ),
            "activated bigint": make_cumulative_metric(
                "activated", lambda: _get_bookings(warehouse)
            ),
            "clicked bigint": make_cumulative_metric(
                "clicked", lambda: _get_locker_users(warehouse)
            ),
        }
        metrics_df = write_metrics_best_effort(
            run, run_date, metric_builders, lambda df: df, by="app_version"
        )
        rows = sorted(
            metrics_df.collect(), key=lambda row: release_ranks[row.app_version]
        )
        sections = (render(_REPORT_TEMPLATE, **row.asDict()) for row in rows)
        run.write_report(run_date, f"{day}\n" + "".join(sections))
        return metrics_df


def _with_version_rank(df: DataFrame) -> DataFrame:
    return df.withColumn("rank", version_rank(F.col("app_version")))


def _get_release_ranks(warehouse: Warehouse, table: str) -> dict[str, int]:
    """Map each well-formed version in the table to its rank."""
    return dict(
        _with_version_rank(warehouse.read(table).select(*_GROUP_COLUMNS).distinct())
        .dropna()
        .collect()
    )


def _get_release_spans(events_df: DataFrame) -> DataFrame:
    """Return each device's first-seen time per release, flagging its lowest with ``is_lowest``."""
    min_rank = F.min("rank").over(Window.partitionBy("device_id"))
    spans_df = _with_version_rank(get_version_spans(events_df)).withColumn(
        "is_lowest", F.col("rank") == min_rank
    )
    return spans_df.select(
        "device_id", *_GROUP_COLUMNS, "first_seen_at", "is_lowest"
    ).dropna()


def _count_fresh_installs(
    active_df: DataFrame, spans_df: DataFrame, day: Period
) -> DataFrame:
    lowest_versions_df = spans_df.filter("is_lowest").select(
        "device_id", F.col("app_version").alias("lowest")
    )
    fresh_installs_df = lookup_join(active_df, lowest_versions_df, "device_id").filter(
        "app_version = lowest"
    )
    conditions = {"fresh": F.lit(True), "fresh_added": day.holds_date("install_date")}
    return distinct_counts(fresh_installs_df, "customer_id", conditions, _GROUP_COLUMNS)


def _count_upgrades(
    warehouse: Warehouse, spans_df: DataFrame, day: Period
) -> DataFrame:
    open_account_devices_df = (
        filter_open_customer_accounts(warehouse.read("customer_master"))
        .select("device_id")
        .distinct()
    )
    upgrades_df = spans_df.filter("NOT is_lowest").join(
        open_account_devices_df, "device_id", "left_semi"
    )
    conditions = {
        "upgraded": F.lit(True),
        "upgraded_added": day.holds_time("first_seen_at"),
    }
    return row_counts(upgrades_df, conditions, _GROUP_COLUMNS)


def _get_bookings(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("customer_master")
        .select("customer_id", "discovery_booking_date")
        .dropna()
    )


def _get_locker_users(warehouse: Warehouse) -> DataFrame:
    """Return customers with a booking and a locker event on any of their devices."""
    devices_df = locker_events(warehouse).select("device_id").distinct()
    device_owners_df = lookup_join(
        warehouse.read("customer_master"), devices_df, "device_id", "left_semi"
    )
    booked_customers_df = _get_bookings(warehouse).select("customer_id").distinct()
    return (
        device_owners_df.select("customer_id")
        .distinct()
        .join(booked_customers_df, "customer_id")
    )


def _count_at_or_above_release(
    releases_df: DataFrame,
    active_df: DataFrame,
    records_df: DataFrame,
    metric_name: str,
) -> DataFrame:
    """For each release, count distinct ``records_df`` rows for customers on that release or higher.

    Each customer is assigned to their highest release, so this is a cumulative sum over one row
    per release.
    """
    highest_versions_df = (
        _with_version_rank(active_df)
        .groupBy("customer_id")
        .agg(F.max_by(*_GROUP_COLUMNS, "rank").alias(*_GROUP_COLUMNS))
    )
    counts_df = row_counts(
        highest_versions_df.join(records_df.distinct(), "customer_id"),
        {metric_name: F.lit(True)},
        _GROUP_COLUMNS,
    )
    running_total = F.sum(metric_name).over(Window.orderBy(F.desc("rank")))
    return _with_version_rank(
        merge_aggregates([releases_df, counts_df], _GROUP_COLUMNS)
    ).select(*_GROUP_COLUMNS, running_total.alias(metric_name))
