"""Adoption reports: recent funnel metrics and uptake of the newest app version."""

import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, last_n_days, calendar_month, yesterday
from daybook.functions.ratios import whole_percent
from daybook.functions.versions import VersionComparator
from daybook.operators.counting import distinct_counts, row_counts
from daybook.operators.frames import empty_frame, union_by_name
from daybook.operators.joins import lookup_join
from daybook.plans.analytics.funnel import install_counts, uninstall_counts
from daybook.plans.analytics.versions import get_active_users
from daybook.plans.definitions.customers import (
    filter_open_customer_accounts,
    exclude_test_accounts,
    get_test_devices,
    filter_with_device_id,
)
from daybook.plans.reports.publishing import render, write_metrics_best_effort
from daybook.runs import Run, job_run
from daybook.sources.warehouse import Warehouse

NEWEST_VERSION = "2.5.2"
EARLIER_VERSIONS = ("2.4.1", "2.5.0", "2.5.1")
BASELINE_VERSION = "2.5.0"

_FRESH_INSTALL_COLUMNS = ("fresh", "fresh_added")
_UPGRADE_COLUMNS = ("upgraded", "upgraded_added", "upgraded_so_far")

_ADOPTION_TEMPLATE = """\
{days}
{rule}
Installs = {installs}
iOS = {ios} | Android = {android}
{rule}
Registrations = {registrations}
Same day = {same_day} ({same_day_pct:%}) | Spill-over = {spill_over}
{rule}
Scores completed = {scores} ({score_pct:%})
Agreements signed = {agreements}
{rule}
Uninstalls = {uninstalls}
{rule}
{earlier_versions}Users on {newest} = {newest_users} (+{added})
From installs = {fresh} (+{fresh_added})
From upgrades = {upgraded} (+{upgraded_added})
{rule}
Users on {baseline} or higher = {baseline_users}
"""

_MONTHLY_TEMPLATE = """\
{report_date}
{rule}
Installs = {installs}
Registrations = {registrations}
{rule}
Installs in the month from {month_start} = {month_installs}
"""


def adoption_report_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    newest_version: str = NEWEST_VERSION,
    earlier_versions: Sequence[str] = EARLIER_VERSIONS,
    baseline_version: str = BASELINE_VERSION,
    numeric_versions: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's funnel, the users per app version and the newest version's growth.

    Versions are compared lexicographically by default. With ``numeric_versions`` they are
    compared numerically, so 2.10.0 sorts after 2.5.2.
    """
    with job_run(spark, "adoption_report_daily", output_dir) as run:
        period = yesterday(run_date)
        versions = _ReportVersions(
            newest_version, earlier_versions, baseline_version, numeric_versions
        )
        return _build_adoption_report(
            run, Warehouse(spark, data_dir), run_date, period, period, versions
        )


def adoption_report_three_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    newest_version: str = NEWEST_VERSION,
    earlier_versions: Sequence[str] = EARLIER_VERSIONS,
    baseline_version: str = BASELINE_VERSION,
    numeric_versions: bool = False,
    count_run_date: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Report adoption over the last three days, so a Monday run covers the weekend.

    With ``count_run_date``, ``same_day`` and the upgrades in ``added`` also include activity
    after the end of that period. ``numeric_versions`` works as in the daily report.
    """
    with job_run(spark, "adoption_report_three_day", output_dir) as run:
        period = last_n_days(run_date, 3)
        period_to_date = Period(period.first) if count_run_date else period
        versions = _ReportVersions(
            newest_version, earlier_versions, baseline_version, numeric_versions
        )
        return _build_adoption_report(
            run, Warehouse(spark, data_dir), run_date, period, period_to_date, versions
        )


def monthly_install_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE.replace(day=1),
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's installs and registrations, and monthly installs from two months ago."""
    with job_run(spark, "monthly_install_report", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        day = yesterday(run_date)
        month = calendar_month(run_date, months_back=2)

        def count_installs() -> DataFrame:
            on_day = day.holds_date("install_date")
            in_month = month.holds_date("install_date")
            devices_df = (
                filter_with_device_id(warehouse.read("app_installs"))
                .filter(on_day | in_month)
                .groupBy("device_id")
                .agg(
                    F.bool_or(on_day).alias("on_day"),
                    F.bool_or(in_month).alias("in_month"),
                )
                .join(
                    get_test_devices(warehouse.read("customer_master")),
                    "device_id",
                    "left_anti",
                )
            )
            conditions = {
                "installs": F.col("on_day"),
                "month_installs": F.col("in_month"),
            }
            return row_counts(devices_df, conditions)

        def count_registrations() -> DataFrame:
            customers_df = exclude_test_accounts(warehouse.read("customer_master"))
            conditions = {"registrations": day.holds_date("registration_date")}
            return distinct_counts(customers_df, "customer_id", conditions)

        def select_report_columns(df: DataFrame) -> DataFrame:
            return df.select(
                F.lit(day.first).alias("report_date"),
                "installs",
                "registrations",
                F.lit(month.first).alias("month_start"),
                "month_installs",
            )

        metric_queries = {
            "installs bigint, month_installs bigint": count_installs,
            "registrations bigint": count_registrations,
        }
        metrics_df = write_metrics_best_effort(
            run, run_date, metric_queries, select_report_columns
        )
        run.write_report(
            run_date, render(_MONTHLY_TEMPLATE, **metrics_df.first().asDict())
        )
        return metrics_df


class _ReportVersions:
    """App versions shown in a report and their column names, such as ``users_252``."""

    def __init__(
        self, newest: str, earlier: Sequence[str], baseline: str, numeric: bool
    ):
        self.order = VersionComparator(numeric)
        self.newest = newest
        self.earlier = [version for version in earlier if version != newest]
        self.baseline = baseline
        self.columns = {
            version: f"users_{_version_suffix(version)}"
            for version in (*self.earlier, newest)
        }
        self.baseline_column = f"users_from_{_version_suffix(baseline)}"


def _version_suffix(version: str) -> str:
    return re.sub(r"\W", "", version)


def _build_adoption_report(
    run: Run,
    warehouse: Warehouse,
    run_date: date,
    period: Period,
    period_to_date: Period,
    versions: _ReportVersions,
) -> DataFrame:
    user_columns = [*versions.columns.values(), versions.baseline_column]
    funnel_steps = _funnel_conditions(period, period_to_date)

    def count_funnel_steps(*step_names: str) -> DataFrame:
        customers_df = exclude_test_accounts(warehouse.read("customer_master"))
        return distinct_counts(
            customers_df,
            "customer_id",
            {name: funnel_steps[name] for name in step_names},
        )

    def compute_growth(uninstalls_df: DataFrame) -> DataFrame:
        return _compute_version_growth(
            warehouse, uninstalls_df, versions, period, period_to_date
        )

    def count_upgrades() -> DataFrame:
        return compute_growth(empty_frame(run.spark, "device_id string")).select(
            *_UPGRADE_COLUMNS
        )

    metric_queries = {
        "installs bigint, ios bigint, android bigint": lambda: install_counts(
            warehouse.read("app_installs"), warehouse.read("customer_master"), period
        ),
        _counts_schema(*funnel_steps): partial(count_funnel_steps, *funnel_steps),
        "uninstalls bigint": lambda: uninstall_counts(
            warehouse.read("app_uninstalls"), warehouse.read("customer_master"), period
        ),
        _counts_schema(*user_columns): lambda: _count_users_by_version(
            get_active_users(warehouse), versions
        ),
        _counts_schema(
            *_FRESH_INSTALL_COLUMNS, *_UPGRADE_COLUMNS
        ): lambda: compute_growth(warehouse.read("app_uninstalls")),
    }
    fallback_queries = {
        _counts_schema(*funnel_steps): {
            _counts_schema(name): partial(count_funnel_steps, name)
            for name in funnel_steps
        },
        _counts_schema(*_FRESH_INSTALL_COLUMNS, *_UPGRADE_COLUMNS): {
            _counts_schema(*_UPGRADE_COLUMNS): count_upgrades
        },
    }

    def select_report_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *("installs", "ios", "android", "registrations", "same_day"),
            (F.col("registrations") - F.col("same_day")).alias("spill_over"),
            whole_percent("same_day", "installs").alias("same_day_pct"),
            "scores",
            whole_percent("scores", "registrations").alias("score_pct"),
            *("agreements", "uninstalls", *user_columns),
            *("fresh", "fresh_added", "upgraded", "upgraded_added"),
            (F.col("fresh_added") + F.col("upgraded_so_far")).alias("added"),
        )

    metrics_df = write_metrics_best_effort(
        run, run_date, metric_queries, select_report_columns, fallback_queries
    )
    run.write_report(
        run_date, _render_adoption_report(metrics_df.first().asDict(), period, versions)
    )
    return metrics_df


def _counts_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _funnel_conditions(period: Period, period_to_date: Period) -> dict[str, Column]:
    return {
        "registrations": period.holds_date("registration_date"),
        "same_day": period_to_date.holds_date("registration_date")
        & period_to_date.holds_date("install_date"),
        "scores": period.holds_time("score_completed_at"),
        "agreements": period.holds_date("agreement_signed_date"),
    }


def _count_users_by_version(
    active_users_df: DataFrame, versions: _ReportVersions
) -> DataFrame:
    app_version = F.col("app_version")
    conditions = {
        column: app_version == version for version, column in versions.columns.items()
    }
    conditions[versions.baseline_column] = versions.order.at_least(versions.baseline)
    return distinct_counts(active_users_df, "customer_id", conditions)


def _compute_version_growth(
    warehouse: Warehouse,
    uninstalls_df: DataFrame,
    versions: _ReportVersions,
    period: Period,
    period_to_date: Period,
) -> DataFrame:
    """Count customers with a fresh install of the newest version and devices that upgraded to it.

    Events and uninstalls are unioned and aggregated by device in a single pass, so the largest
    table is scanned and shuffled only once.
    """
    app_version = F.col("app_version")
    newest = versions.newest
    events_df = warehouse.read("app_events").filter(versions.order.at_most(newest))
    activity_dfs = [
        events_df.select(
            "device_id",
            (app_version != newest).alias("was_on_lesser"),
            F.when(app_version == newest, F.col("event_time")).alias("on_newest_at"),
            F.lit(False).alias("uninstalled"),
        ),
        uninstalls_df.select("device_id", F.lit(True).alias("uninstalled")),
    ]
    devices_df = (
        filter_with_device_id(union_by_name(activity_dfs))
        .groupBy("device_id")
        .agg(
            F.bool_or("was_on_lesser").alias("was_on_lesser"),
            F.min("on_newest_at").alias("on_newest_at"),
            F.bool_or("uninstalled").alias("uninstalled"),
        )
        .filter(F.col("on_newest_at").isNotNull())
    )
    is_upgrade = F.col("was_on_lesser")
    is_fresh_install = ~is_upgrade & ~F.col("uninstalled") & (app_version == newest)
    conditions = {
        "fresh": is_fresh_install,
        "fresh_added": is_fresh_install & period.holds_date("install_date"),
        "upgraded": is_upgrade,
        "upgraded_added": is_upgrade & period.holds_time("on_newest_at"),
        "upgraded_so_far": is_upgrade & period_to_date.holds_time("on_newest_at"),
    }
    joined_df = lookup_join(
        filter_open_customer_accounts(warehouse.read("customer_master")),
        devices_df,
        "device_id",
    )
    count_key = F.when(is_upgrade, F.col("device_id")).otherwise(F.col("customer_id"))
    return distinct_counts(
        joined_df.withColumn("counted_id", count_key), "counted_id", conditions
    )


def _render_adoption_report(
    metrics: dict, period: Period, versions: _ReportVersions
) -> str:
    earlier_version_lines = (
        render(
            "Users on {name} = {users}\n",
            name=version,
            users=metrics[versions.columns[version]],
        )
        for version in versions.earlier
    )
    return render(
        _ADOPTION_TEMPLATE,
        **metrics,
        days=period,
        earlier_versions="".join(earlier_version_lines),
        newest=versions.newest,
        newest_users=metrics[versions.columns[versions.newest]],
        baseline=versions.baseline,
        baseline_users=metrics[versions.baseline_column],
    )
