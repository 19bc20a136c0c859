"""Adviser progress reports: plans sent, and meetings held against monthly targets."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, month_start, month_to_date, yesterday
from daybook.operators.counting import distinct_counts
from daybook.plans.definitions.customers import (
    filter_open_accounts,
    exclude_test_accounts,
)
from daybook.plans.definitions.meetings import (
    HOLIDAYS,
    MONTHLY_TARGETS,
    TARGETED_MEETINGS,
    with_required_run_rate,
)
from daybook.plans.reports.publishing import (
    render,
    write_metrics,
    write_metrics_best_effort,
)
from daybook.runs import job_run
from daybook.sources.warehouse import Warehouse

_PLANS_TEMPLATE = """\
{report_date}
{rule}
Plans sent = {plans_sent}
Plans sent this month = {plans_sent_mtd}
"""

_TARGET_TEMPLATE = """\
{rule}
Target for {kind} meetings = {target}
Done = {done}
Still to do = {remaining}
Days left = {days_left}
Needed per day = {asking_rate}
"""


def plans_sent_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report how many customers were sent their plan yesterday and month to date."""
    with job_run(spark, "plans_sent_report", output_dir) as run:
        period = yesterday(run_date)

        def count_plans_sent() -> DataFrame:
            conditions = {
                "plans_sent": period.holds_date("plan_sent_date"),
                "plans_sent_mtd": month_to_date(run_date).holds_date("plan_sent_date"),
            }
            customers_df = exclude_test_accounts(
                Warehouse(spark, data_dir).read("customer_master")
            )
            return distinct_counts(customers_df, "customer_id", conditions)

        metrics_df = write_metrics_best_effort(
            run,
            run_date,
            {"plans_sent bigint, plans_sent_mtd bigint": count_plans_sent},
            lambda df: df.select(F.lit(period.first).alias("report_date"), "*"),
        )
        run.write_report(
            run_date, render(_PLANS_TEMPLATE, **metrics_df.first().asDict())
        )
        return metrics_df


def meeting_target_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    targets: Mapping[str, int] = MONTHLY_TARGETS,
    holidays: Sequence[date] = HOLIDAYS,
    count_future_meetings: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Report progress towards the monthly meeting targets and the required daily run rate.

    With ``count_future_meetings``, a meeting marked as held counts even if it is dated on or
    after the run date. Raises an alert if ``holidays`` has no dates in the run date's year, as
    the list is likely stale.
    """
    with job_run(spark, "meeting_target_report", output_dir) as run:
        if all(holiday.year != run_date.year for holiday in holidays):
            run.alert("no holidays are listed for the year", year=run_date.year)
        period = (
            Period(month_start(run_date))
            if count_future_meetings
            else month_to_date(run_date)
        )
        meeting_types = {name: TARGETED_MEETINGS[name] for name in targets}
        conditions = {
            name: meeting.was_held() & period.holds_date(meeting.date_column)
            for name, meeting in meeting_types.items()
        }
        customers_df = filter_open_accounts(
            Warehouse(spark, data_dir).read("customer_master")
        )
        progress_structs = [
            F.struct(
                F.lit(name).alias("kind"),
                F.lit(target).cast("bigint").alias("target"),
                F.col(name).alias("done"),
            )
            for name, target in targets.items()
        ]
        progress_df = distinct_counts(customers_df, "customer_id", conditions).select(
            F.inline(F.array(*progress_structs))
        )
        run_rates_df = with_required_run_rate(progress_df, F.lit(run_date), holidays)
        metrics_df = write_metrics(run, run_date, run_rates_df)

        sections = {
            row.kind: render(_TARGET_TEMPLATE, **row.asDict())
            for row in metrics_df.collect()
        }
        run.write_report(
            run_date, f"{run_date}\n" + "".join(sections[name] for name in targets)
        )
        return metrics_df
