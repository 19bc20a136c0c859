"""Document locker adoption report."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.ratios import whole_percent
from daybook.functions.text import any_of
from daybook.functions.versions import VersionComparator
from daybook.operators.counting import row_counts, sum_or_zero
from daybook.operators.joins import lookup_join
from daybook.plans.analytics.versions import get_active_users
from daybook.plans.definitions.locker import locker_events, upload_role_conditions
from daybook.plans.reports.publishing import render, write_metrics_best_effort
from daybook.runs import job_run
from daybook.session import materialize
from daybook.sources.warehouse import Warehouse

LOCKER_VERSIONS = ("2.5.0", "2.5.1", "2.5.2")

_REPORT_TEMPLATE = """\
Document locker
{rule}
Users on {versions} = {total_users}
Activated by a booked meeting = {activated} ({activation_pct:%})
Used it = {clicked}
{rule}
Uploads = {total_uploads}
By the system = {system_uploads}
By advisers = {adviser_uploads}
By users = {user_uploads} (shared with their adviser = {shared_uploads})
"""


def document_locker_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    eligible_versions: Sequence[str] = LOCKER_VERSIONS,
    numeric_versions: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Report locker eligibility, activation (by booking a meeting) and usage.

    ``total_users`` sums the active users of each listed version. A customer is eligible on any
    version at or above the lowest listed one. Versions are compared lexicographically, or
    numerically if ``numeric_versions`` is set. The metrics are all-time totals.
    """
    with job_run(spark, "document_locker_report", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        upload_conditions = upload_role_conditions("total_uploads")

        @cache
        def get_eligible_df() -> DataFrame:
            comparator = VersionComparator(numeric_versions)
            return materialize(
                _get_eligible_customers(warehouse, eligible_versions, comparator),
                "eligible",
            )

        def count_users() -> DataFrame:
            return get_eligible_df().agg(
                sum_or_zero("total_users"), sum_or_zero("activated")
            )

        def count_locker_users() -> DataFrame:
            devices_df = locker_events(warehouse).select("device_id").distinct()
            master_df = warehouse.read("customer_master")
            device_owners_df = lookup_join(
                master_df, devices_df, "device_id", "left_semi"
            )
            return (
                get_eligible_df()
                .filter(F.col("activated") > 0)
                .join(
                    device_owners_df.select("customer_id").distinct(),
                    "customer_id",
                    "left_semi",
                )
                .agg(F.count("*").alias("clicked"))
            )

        def count_uploads() -> DataFrame:
            return row_counts(warehouse.read("document_uploads"), upload_conditions)

        def add_activation_pct(df: DataFrame) -> DataFrame:
            activation_pct = whole_percent("activated", "total_users").alias(
                "activation_pct"
            )
            return df.select(
                "total_users",
                "activated",
                activation_pct,
                "clicked",
                *upload_conditions,
            )

        metric_builders = {
            "total_users bigint, activated bigint": count_users,
            "clicked bigint": count_locker_users,
            ", ".join(f"{name} bigint" for name in upload_conditions): count_uploads,
        }
        metrics_df = write_metrics_best_effort(
            run, run_date, metric_builders, add_activation_pct
        )
        versions = ", ".join(eligible_versions)
        run.write_report(
            run_date,
            render(_REPORT_TEMPLATE, versions=versions, **metrics_df.first().asDict()),
        )
        return metrics_df


def _get_eligible_customers(
    warehouse: Warehouse, versions: Sequence[str], comparator: VersionComparator
) -> DataFrame:
    """Return one row per eligible customer.

    ``total_users`` counts their listed versions and ``activated`` their distinct booking dates.
    """
    version = F.col("app_version")
    listed_version_count = sum(
        F.bool_or(version == name).cast("bigint") for name in dict.fromkeys(versions)
    )
    customers_df = (
        get_active_users(warehouse)
        .filter(any_of(map(comparator.at_least, versions)))
        .groupBy("customer_id")
        .agg(listed_version_count.alias("total_users"))
    )
    bookings_df = (
        warehouse.read("customer_master")
        .filter(F.col("discovery_booking_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("discovery_booking_date").alias("activated"))
    )
    return customers_df.join(bookings_df, "customer_id", "left")
