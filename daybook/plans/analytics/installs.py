"""Install analytics: counts per reporting period, late-arriving data and retention cohorts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import FIRST_DAY, RUN_DATE
from daybook.functions.periods import ONE_DAY, Period, before, month_start
from daybook.functions.ratios import percent
from daybook.operators.counting import row_counts, merge_aggregates
from daybook.operators.frames import calendar
from daybook.operators.joins import lookup_join
from daybook.operators.time_range import filter_by_period
from daybook.plans.definitions.customers import get_test_devices, filter_with_device_id
from daybook.sources.warehouse import Warehouse

# Each daily report runs at 04:00 the next day and is rechecked for restatement two days later.
REPORT_DELAY = timedelta(days=1, hours=4)
RESTATEMENT_DELAY = timedelta(hours=48)

RETENTION_DAYS = (1, 7, 30)


def trailing_install_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_date: date = FIRST_DAY + ONE_DAY,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute exact distinct counts of installing devices per run date and reporting period.

    The periods are yesterday, the trailing three days, month to date and the month before last.
    Each device is counted at its first install within a period, so the distinct counts for all
    overlapping periods can be summed from a few aggregates per install date.
    """
    warehouse = Warehouse(spark, data_dir)
    lookback_period = Period(
        month_start(first_run_date, months_back=2), run_date - ONE_DAY
    )
    day = F.col("install_date")
    previous_date = F.lag(day).over(Window.partitionBy("device_id").orderBy(day))
    daily_counts = (
        filter_with_device_id(warehouse.read("app_installs"))
        .filter(lookback_period.holds_date("install_date"))
        .select("device_id", day)
        .distinct()
        .join(
            get_test_devices(warehouse.read("customer_master")),
            "device_id",
            "left_anti",
        )
        .select(
            day,
            F.least(F.datediff(day, previous_date), F.lit(3)).alias(
                "days_since_previous"
            ),
            F.coalesce(previous_date < F.trunc(day, "month"), F.lit(True)).alias(
                "first_in_month"
            ),
        )
        .groupBy(day, "days_since_previous", "first_in_month")
        .count()
    )

    def build_run_dates(
        period: str, start: Column, end: Column, condition: Column
    ) -> Column:
        dates = F.when(condition & (start <= end), F.sequence(start, end))
        return F.struct(F.lit(period).alias("period"), dates.alias("run_dates"))

    always_true = F.lit(True)
    is_first_in_month = F.col("first_in_month")
    month_after_next = F.add_months(F.trunc(day, "month"), 2)
    period_specs = {
        "yesterday": (day + 1, day + 1, always_true),
        "three_days": (day + 4 - F.col("days_since_previous"), day + 3, always_true),
        "month_to_date": (day + 1, F.last_day(day), is_first_in_month),
        "month_two_back": (
            month_after_next,
            F.last_day(month_after_next),
            is_first_in_month,
        ),
    }
    date_ranges = F.array(
        *(build_run_dates(name, *spec) for name, spec in period_specs.items())
    )
    contributions = daily_counts.select("count", F.inline(date_ranges)).select(
        F.explode("run_dates").alias("run_date"),
        *(
            F.when(F.col("period") == name, F.col("count")).alias(name)
            for name in period_specs
        ),
    )
    counts_in_range = contributions.filter(
        Period(first_run_date, run_date).holds_date("run_date")
    )
    date_spine = calendar(spark, first_run_date, run_date, "run_date")
    return merge_aggregates([date_spine, counts_in_range], by=["run_date"])


def count_late_arriving_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the installs each daily report missed because their records arrived late."""
    arrivals = (
        filter_with_device_id(Warehouse(spark, data_dir).read("app_installs"))
        .groupBy("install_date", "device_id")
        .agg(F.min("received_at").alias("arrived_at"))
    )
    arrived_at = F.col("arrived_at")
    report_cutoff = F.col("install_date").cast("timestamp_ntz") + F.lit(REPORT_DELAY)
    conditions = {
        "final_installs": F.lit(True),
        "reported": arrived_at < report_cutoff,
        "missed": arrived_at >= report_cutoff,
        "still_missing": arrived_at >= report_cutoff + F.lit(RESTATEMENT_DELAY),
    }
    counts = row_counts(arrivals, conditions, by=["install_date"])
    return counts.withColumn("missed_pct", percent("missed", "final_installs"))


def install_retention_cohorts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute 1-, 7- and 30-day install retention for weekly cohorts of new devices.

    A device counts towards a rate only once that many days have elapsed, to avoid inflating
    retention for recent cohorts. Test devices are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    installed_at = F.col("installed_at")
    removed_at = F.col("removed_at")
    first_installs = (
        filter_with_device_id(
            filter_by_period(
                warehouse.read("app_installs"), "install_time", before(run_date)
            )
        )
        .groupBy("device_id")
        .agg(F.min("install_time").alias("installed_at"))
    )
    first_uninstalls = (
        lookup_join(warehouse.read("app_uninstalls"), first_installs, "device_id")
        .filter(F.col("event_time") >= installed_at)
        .groupBy("device_id")
        .agg(F.min("event_time").alias("removed_at"))
    )

    def compute_retention_pct(days: int) -> Column:
        cutoff = installed_at + F.lit(days * ONE_DAY)
        is_eligible = F.to_date(cutoff) < run_date
        is_retained = is_eligible & (removed_at.isNull() | (removed_at > cutoff))
        return F.try_divide(
            100 * F.count_if(is_retained), F.count_if(is_eligible)
        ).alias(f"kept_{days}d_pct")

    return (
        first_installs.join(
            get_test_devices(warehouse.read("customer_master")),
            "device_id",
            "left_anti",
        )
        .join(first_uninstalls, "device_id", "left")
        .groupBy(F.trunc(F.to_date(installed_at), "week").alias("week_start"))
        .agg(F.count("*").alias("devices"), *map(compute_retention_pct, RETENTION_DAYS))
    )
