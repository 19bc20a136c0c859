"""Payment reports: recent payments by price band and billing cycle, and running totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import (
    Period,
    before,
    last_n_days,
    month_to_date,
    yesterday,
)
from daybook.operators.counting import row_counts
from daybook.plans.definitions.payments import (
    summarize_billing_cycles,
    is_paid_in_period,
    payments,
)
from daybook.plans.reports.publishing import render, write_metrics_best_effort
from daybook.runs import Run, job_run
from daybook.sources.warehouse import Warehouse

_REPORT_TEMPLATE = """\
Payments, {days}
{rule}
Total = {total}
Standard = {standard_summary}
Priority = {priority_summary}
{rule}
Month to date = {mtd_summary}
Priority to date = {priority_total}
"""


def payment_report_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's payments by band and cycle, plus month-to-date and priority totals.

    ``standard_summary`` is null if the day has no standard payments to list.
    """
    with job_run(spark, "payment_report_daily", output_dir) as run:
        return _build_payment_report(
            run,
            Warehouse(spark, data_dir),
            run_date,
            days=yesterday(run_date),
            priority_history=before(run_date),
            no_standard_summary=None,
        )


def payment_report_three_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report payments for the last three days, so a Monday run covers the weekend.

    ``priority_total`` excludes the last of those days.
    """
    with job_run(spark, "payment_report_three_day", output_dir) as run:
        days = last_n_days(run_date, 3)
        return _build_payment_report(
            run,
            Warehouse(spark, data_dir),
            run_date,
            days=days,
            priority_history=before(days.last),
            no_standard_summary="0",
        )


def _build_payment_report(
    run: Run,
    warehouse: Warehouse,
    run_date: date,
    *,
    days: Period,
    priority_history: Period,
    no_standard_summary: str | None,
) -> DataFrame:
    def get_band_summary(band: str, default: str | None) -> Column:
        summary = F.max(F.when(F.col("band") == band, F.col("summary")))
        return F.coalesce(summary, F.lit(default)).alias(f"{band}_summary")

    def summarize_recent_payments() -> DataFrame:
        payments_df = payments(warehouse.read("payment_transactions"), days)
        return summarize_billing_cycles(payments_df, "band").agg(
            F.zeroifnull(F.sum("payments")).alias("total"),
            get_band_summary("standard", no_standard_summary),
            get_band_summary("priority", "0"),
        )

    def compute_running_totals() -> DataFrame:
        is_month_to_date = is_paid_in_period(month_to_date(run_date))
        is_priority = F.col("band") == "priority"
        conditions = {
            "month": is_month_to_date,
            "month_priority": is_month_to_date & is_priority,
            "priority_total": is_priority & is_paid_in_period(priority_history),
        }
        return row_counts(
            payments(warehouse.read("payment_transactions")), conditions
        ).select(
            F.format_string("%d (%d Priority)", "month", "month_priority").alias(
                "mtd_summary"
            ),
            "priority_total",
        )

    metric_builders = {
        "total bigint, standard_summary string, priority_summary string": summarize_recent_payments,
        "mtd_summary string, priority_total bigint": compute_running_totals,
    }
    metrics_df = write_metrics_best_effort(
        run,
        run_date,
        metric_builders,
        lambda df: df.select(F.lit(days.last).alias("report_date"), "*"),
    )
    run.write_report(
        run_date, render(_REPORT_TEMPLATE, days=days, **metrics_df.first().asDict())
    )
    return metrics_df
