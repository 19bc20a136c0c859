"""Daily meeting counts and rates, and historical progress against monthly meeting targets."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import FIRST_DAY, RUN_DATE
from daybook.functions.periods import ALL_TIME, Period, month_start, calendar_month
from daybook.functions.ratios import percent_text, two_decimal_percent
from daybook.operators.counting import daily_row_counts, row_counts, merge_aggregates
from daybook.operators.frames import calendar
from daybook.plans.definitions.customers import (
    filter_open_customer_accounts,
    filter_open_accounts,
)
from daybook.plans.definitions.meetings import (
    COMPLETED,
    HOLIDAYS,
    MONTHLY_TARGETS,
    NO_SHOW_STATUSES,
    TARGETED_MEETINGS,
    with_required_run_rate,
)
from daybook.sources.warehouse import Warehouse

# The customer_master date and status columns for each meeting type.
MEETING_COLUMNS = {
    "discovery": ("discovery_appointment_date", "discovery_meeting_status"),
    "plan": ("plan_appointment_date", "plan_meeting_status"),
    "quarterly": ("quarterly_meeting_date", "quarterly_meeting_status"),
}

_END_OF_RUN_MONTH = calendar_month(RUN_DATE).last


def meeting_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meetings booked, scheduled and completed per day, by meeting type."""
    return meeting_counts(Warehouse(spark, data_dir).read("customer_master"))


def meeting_rates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily same-day booking, spill-over, no-show and cancellation rates."""
    return meeting_rates(Warehouse(spark, data_dir).read("customer_master"))


def required_run_rate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = _END_OF_RUN_MONTH,
    targets: Mapping[str, int] = MONTHLY_TARGETS,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Compute month-to-date meetings held and the required run rate at the start of each day."""
    held_date_structs = [
        F.struct(
            F.lit(name).alias("kind"),
            F.when(kind.was_held(), F.col(kind.date_column)).alias("day"),
        )
        for name, kind in TARGETED_MEETINGS.items()
    ]
    # Counting a customer on their first meeting of a month makes the distinct count a running sum.
    first_meetings = (
        filter_open_customer_accounts(
            Warehouse(spark, data_dir).read("customer_master")
        )
        .select("customer_id", F.inline(F.array(*held_date_structs)))
        .filter(Period(month_start(first_day), last_day).holds_date("day"))
        .groupBy("kind", "customer_id", F.trunc("day", "month"))
        .agg(F.min("day").alias("run_date"))
        .groupBy("run_date", "kind")
        .agg(F.count("*").alias("customers"))
    )
    target_structs = [
        F.struct(F.lit(kind).alias("kind"), F.lit(target).alias("target"))
        for kind, target in targets.items()
    ]
    prior_days_window = (
        Window.partitionBy("kind", F.trunc("run_date", "month"))
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    progress = (
        calendar(spark, month_start(first_day), last_day, "run_date")
        .select("run_date", F.inline(F.array(*target_structs)))
        .join(first_meetings, ["run_date", "kind"], "left")
        .withColumn(
            "done", F.coalesce(F.sum("customers").over(prior_days_window), F.lit(0))
        )
        .filter(F.col("run_date") >= first_day)
    )
    return with_required_run_rate(progress, F.col("run_date"), holidays).drop(
        "target", "customers"
    )


def meeting_counts(
    master: DataFrame,
    period: Period = ALL_TIME,
    columns: Mapping[str, tuple[str, str]] = MEETING_COLUMNS,
) -> DataFrame:
    """Count bookings, and scheduled and completed meetings by type, per ``report_date``.

    These are row counts over open accounts.
    """
    metric_dates = {"booked": F.col("discovery_booking_date")}
    for kind, (date_column, status_column) in columns.items():
        scheduled_date = F.when(F.col("customer_id").isNotNull(), F.col(date_column))
        metric_dates[f"{kind}_scheduled"] = scheduled_date
        metric_dates[f"{kind}_completed"] = F.when(
            F.col(status_column) == COMPLETED, scheduled_date
        )
    return daily_row_counts(filter_open_accounts(master), metric_dates, period)


def meeting_rates(master: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Compute discovery meeting rates for days in the period with a registration or appointment."""
    customers = filter_open_customer_accounts(master)

    def filter_by_date(column: str) -> DataFrame:
        return customers.filter(period.holds_date(column)).withColumn(
            "report_date", F.col(column)
        )

    is_same_day_booking = F.col("discovery_booking_date") == F.col("report_date")
    registrations = row_counts(
        filter_by_date("registration_date"),
        {"registrations": F.lit(True), "same_day": is_same_day_booking},
        by=["report_date", "customer_id"],
    ).withColumn("spill_over", F.when(F.col("same_day") == 0, F.col("registrations")))
    outcomes = {
        "appointments": F.lit(True),
        "no_shows": F.col("discovery_meeting_status").isin(*NO_SHOW_STATUSES),
        "cancelled": F.col("meeting_remark") == "Cancelled",
    }
    appointments = row_counts(
        filter_by_date("discovery_appointment_date"), outcomes, ["report_date"]
    )
    return merge_aggregates(
        [registrations.drop("customer_id"), appointments], ["report_date"]
    ).select(
        "report_date",
        "registrations",
        percent_text("same_day", "registrations").alias("same_day_rate"),
        percent_text("spill_over", "registrations").alias("spill_over_rate"),
        "appointments",
        two_decimal_percent("no_shows", "appointments").alias("no_show_pct"),
        two_decimal_percent("cancelled", "appointments").alias("cancelled_pct"),
    )
