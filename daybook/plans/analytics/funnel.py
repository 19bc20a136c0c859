"""Adoption funnel metrics from install to agreement, per period or per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_DAY, LAST_DAY
from daybook.functions.periods import Period
from daybook.functions.ratios import whole_percent
from daybook.operators.counting import (
    daily_distinct_counts,
    row_counts,
    merge_aggregates,
)
from daybook.operators.frames import calendar
from daybook.plans.definitions.customers import (
    PLATFORMS,
    exclude_test_accounts,
    flag_shared_test_devices,
    filter_with_device_id,
)
from daybook.runs import job_run
from daybook.sinks.partitions import upsert
from daybook.sources.warehouse import Warehouse


def adoption_funnel_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the adoption report's daily funnel metrics for a date range in one run.

    Results are upserted into ``adoption_funnel`` by date; dates outside the range are unchanged.
    """
    with job_run(spark, "adoption_funnel_backfill", output_dir) as run:
        period = Period(first_day, last_day)
        metrics = daily_funnel(Warehouse(spark, data_dir), period)
        table = run.table("adoption_funnel", metrics.schema)
        upsert(table, metrics, ["report_date"], F.year("report_date"))
        return table.read().filter(period.holds_date("report_date"))


def daily_funnel(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute daily funnel counts and rates for the period, including days with no activity."""
    master = warehouse.read("customer_master")
    group_keys = ["report_date"]
    registration_date = F.col("registration_date")
    step_dates = {
        "registrations": registration_date,
        "same_day": F.when(
            registration_date == F.col("install_date"), registration_date
        ),
        "scores": F.to_date("score_completed_at"),
        "agreements": F.col("agreement_signed_date"),
    }
    counts = [
        calendar(warehouse.spark, period.first, period.last, "report_date"),
        install_counts(warehouse.read("app_installs"), master, period, group_keys),
        daily_distinct_counts(
            exclude_test_accounts(master), "customer_id", step_dates, period
        ),
        uninstall_counts(warehouse.read("app_uninstalls"), master, period, group_keys),
    ]
    return (
        merge_aggregates(counts, group_keys)
        .withColumn("spill_over", F.col("registrations") - F.col("same_day"))
        .select(
            "report_date",
            "installs",
            *PLATFORMS,
            "registrations",
            "same_day",
            "spill_over",
            "scores",
            "agreements",
            "uninstalls",
            whole_percent("registrations", "installs").alias("registration_pct"),
            whole_percent("same_day", "installs").alias("same_day_pct"),
            whole_percent("spill_over", "registrations").alias("spill_over_pct"),
            whole_percent("scores", "registrations").alias("score_pct"),
        )
    )


def install_counts(
    installs: DataFrame, master: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Count installing devices in the period, overall and per platform, optionally by report_date.

    The total excludes every device used by a test account. Platform counts include test devices
    shared with a real account, so their sum can exceed the total.
    """
    platform_flags = [
        F.bool_or(F.col("platform") == name).alias(name) for name in PLATFORMS
    ]
    devices = (
        filter_with_device_id(installs)
        .filter(period.holds_date("install_date"))
        .withColumnRenamed("install_date", "report_date")
        .groupBy(*by, "device_id")
        .agg(*platform_flags)
        .join(flag_shared_test_devices(master), "device_id", "left")
    )
    conditions = {
        "installs": F.col("shared_with_real").isNull(),
        **{name: F.col(name) & _is_not_test_only() for name in PLATFORMS},
    }
    return row_counts(devices, conditions, by)


def uninstall_counts(
    uninstalls: DataFrame, master: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Count uninstalling devices in the period, excluding those used only by test accounts."""
    devices = (
        filter_with_device_id(uninstalls)
        .filter(period.holds_date("event_date"))
        .withColumnRenamed("event_date", "report_date")
        .select(*by, "device_id")
        .distinct()
        .join(flag_shared_test_devices(master), "device_id", "left")
    )
    return row_counts(devices, {"uninstalls": _is_not_test_only()}, by)


def _is_not_test_only() -> Column:
    return F.coalesce("shared_with_real", F.lit(True))
