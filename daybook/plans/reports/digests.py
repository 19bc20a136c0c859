"""Two daily business summary reports. They count rows, whereas the other reports count IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, yesterday
from daybook.functions.ratios import percent_text
from daybook.functions.text import any_of
from daybook.operators.counting import row_counts
from daybook.operators.frames import combine_single_rows
from daybook.operators.time_range import filter_by_period
from daybook.plans.analytics.meetings import (
    MEETING_COLUMNS,
    meeting_counts,
    meeting_rates,
)
from daybook.plans.analytics.payments import aggregate_member_payments
from daybook.plans.analytics.portfolio import summarize_portfolio
from daybook.plans.analytics.registrations import compute_registration_rates
from daybook.plans.analytics.scores import count_score_matches
from daybook.plans.analytics.versions import (
    RELEASES,
    get_active_users,
    split_by_release,
)
from daybook.plans.definitions.customers import (
    PLATFORMS,
    filter_open_customer_accounts,
    filter_open_accounts,
)
from daybook.plans.reports.adoption import NEWEST_VERSION
from daybook.plans.reports.publishing import render, write_metrics
from daybook.runs import job_run
from daybook.session import cached
from daybook.sources.warehouse import Warehouse

KEY_RESULT_COLUMNS = """
    installs android_share ios_share registrations scores booked discovery_scheduled
    discovery_completed agreements plan_scheduled plan_completed quarterly_scheduled
    quarterly_completed quarterly_statuses uninstalls
""".split()

OVERALL_RESULT_COLUMNS = """
    report_date installs android_share ios_share registrations same_day_rate registration_rate
    scores agreements from_installs from_upgrades uninstalls booked discovery_scheduled
    discovery_completed same_day_booking_rate spill_over_rate no_show_pct cancelled_pct
    plan_scheduled plan_completed quarterly_scheduled quarterly_completed payments total_assets
    avg_assets avg_income_lac avg_age
""".split()

_ACTIVITY_DATE_COLUMNS = """
    registration_date agreement_signed_date discovery_booking_date discovery_appointment_date
    plan_appointment_date quarterly_meeting_date latest_quarterly_date
""".split()
_METRIC_INPUT_COLUMNS = """
    customer_id device_id system_status internal_test_tagging install_date meeting_remark
    discovery_meeting_status plan_meeting_status quarterly_meeting_status latest_quarterly_status
""".split()

_KEY_RESULTS_TEMPLATE = """\
Key results, {day}
{rule}
App
{rule}
Installs = {installs} (Android {android_share} / iOS {ios_share})
Registrations = {registrations}
Scores completed = {scores}
Uninstalls = {uninstalls}
{rule}
Meetings
{rule}
Booked = {booked}
Discovery scheduled = {discovery_scheduled}
Discovery completed = {discovery_completed}
Agreements signed = {agreements}
Plan consultations scheduled = {plan_scheduled}
Plan consultations completed = {plan_completed}
Quarterly reviews scheduled = {quarterly_scheduled} (in {quarterly_statuses} statuses)
Quarterly reviews completed = {quarterly_completed}
"""

_OVERALL_TEMPLATE = """\
Overall adoption, {report_date}
{rule}
App
{rule}
Installs = {installs} (Android {android_share} / iOS {ios_share})
Registrations = {registrations}
Registered on the day of install = {same_day_rate}
Registrations per install = {registration_rate}
Scores completed = {scores}
Agreements signed = {agreements}
Users on {version} from installs = {from_installs}
Users on {version} from upgrades = {from_upgrades}
Uninstalls = {uninstalls}
{rule}
Meetings
{rule}
Booked = {booked}
Discovery scheduled = {discovery_scheduled}
Discovery completed = {discovery_completed}
Booked on the day of registration = {same_day_booking_rate}
Spill-over = {spill_over_rate}
No-shows = {no_show_pct:%}
Cancellations = {cancelled_pct:%}
Plan consultations scheduled = {plan_scheduled}
Plan consultations completed = {plan_completed}
Quarterly reviews scheduled = {quarterly_scheduled}
Quarterly reviews completed = {quarterly_completed}
{rule}
Members
{rule}
Payments = {payments}
Assets under advice = {total_assets}
Average assets = {avg_assets}
Average income in lac = {avg_income_lac}
Average age = {avg_age}
"""


def key_results_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's installs, registrations, scores, meetings, agreements and uninstalls."""
    with job_run(spark, "key_results_report", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        day = yesterday(run_date)
        latest_review_columns = ("latest_quarterly_date", "latest_quarterly_status")
        with cached(_get_accounts_with_activity(warehouse, day)) as accounts_df:
            status_count_df = (
                accounts_df.filter(day.holds_date("latest_quarterly_date"))
                .select("latest_quarterly_status")
                .distinct()
                .agg(F.count("*").alias("quarterly_statuses"))
            )
            meeting_counts_df = meeting_counts(
                accounts_df,
                day,
                {**MEETING_COLUMNS, "quarterly": latest_review_columns},
            )
            combined_df = _combine_metrics(
                [
                    *_app_counts(warehouse, accounts_df, day),
                    meeting_counts_df,
                    status_count_df,
                ]
            )
            metrics_df = write_metrics(
                run, run_date, combined_df.select(*KEY_RESULT_COLUMNS)
            )
        run.write_report(
            run_date,
            render(_KEY_RESULTS_TEMPLATE, day=day, **metrics_df.first().asDict()),
        )
        return metrics_df


def overall_adoption_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    newest_version: str = NEWEST_VERSION,
    release_date: date = RELEASES[NEWEST_VERSION],
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's funnel, meetings, rates and payments with today's users and assets.

    Each metric comes from yesterday's row of the corresponding daily analysis, so the two match.
    """
    with job_run(spark, "overall_adoption_report", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        day = yesterday(run_date)
        latest_release_df = split_by_release(
            get_active_users(warehouse), {newest_version: release_date}, run_date
        )
        with cached(_get_accounts_with_activity(warehouse, day)) as accounts_df:
            registration_rates_df = compute_registration_rates(
                warehouse.read("app_installs"), accounts_df, day
            )
            booking_rates_df = meeting_rates(accounts_df, day).drop("registrations")
            metric_dfs = [
                *_app_counts(warehouse, accounts_df, day),
                registration_rates_df.select("same_day_rate", "registration_rate"),
                latest_release_df.select("from_installs", "from_upgrades"),
                meeting_counts(accounts_df, day),
                booking_rates_df.withColumnRenamed(
                    "same_day_rate", "same_day_booking_rate"
                ),
                aggregate_member_payments(warehouse, day).select("payments"),
                summarize_portfolio(warehouse.read("customer_master")),
            ]
            combined_df = (
                _combine_metrics(metric_dfs)
                .fillna("0%", subset=["same_day_rate", "registration_rate"])
                .withColumn("report_date", F.lit(day.first))
            )
            metrics_df = write_metrics(
                run, run_date, combined_df.select(*OVERALL_RESULT_COLUMNS)
            )
        text = render(
            _OVERALL_TEMPLATE, version=newest_version, **metrics_df.first().asDict()
        )
        run.write_report(run_date, text)
        return metrics_df


def _get_accounts_with_activity(warehouse: Warehouse, day: Period) -> DataFrame:
    """Return open accounts with any activity on the day, so multiple metrics can share one scan."""
    has_activity = any_of(day.holds_date(column) for column in _ACTIVITY_DATE_COLUMNS)
    master_df = warehouse.read("customer_master").select(
        *_ACTIVITY_DATE_COLUMNS, *_METRIC_INPUT_COLUMNS
    )
    return filter_open_accounts(master_df).filter(has_activity)


def _app_counts(
    warehouse: Warehouse, accounts_df: DataFrame, day: Period
) -> list[DataFrame]:
    """Return the app metrics shared by both reports."""
    install_conditions = {
        "all_rows": F.lit(True),
        "installs": F.col("device_id").isNotNull(),
        **{name: F.col("platform") == name for name in PLATFORMS},
    }
    installs_df = filter_by_period(warehouse.read("app_installs"), "install_time", day)
    platform_shares = [
        percent_text(name, "all_rows").alias(f"{name}_share") for name in PLATFORMS
    ]
    funnel_conditions = {
        "registrations": day.holds_date("registration_date"),
        "agreements": day.holds_date("agreement_signed_date"),
    }
    uninstalls_df = warehouse.read("app_uninstalls").filter(
        day.holds_date("event_date")
    )
    return [
        row_counts(installs_df, install_conditions).select(
            "installs", *platform_shares
        ),
        row_counts(filter_open_customer_accounts(accounts_df), funnel_conditions),
        count_score_matches(warehouse, day).select("scores"),
        uninstalls_df.agg(F.count("customer_user_id").alias("uninstalls")),
    ]


def _combine_metrics(metric_dfs: list[DataFrame]) -> DataFrame:
    """Combine metrics into one row. Counts default to zero if an input has no row for the day."""
    combined_df = combine_single_rows(metric_dfs)
    return combined_df.fillna(
        0, subset=[name for name, dtype in combined_df.dtypes if dtype == "bigint"]
    )
