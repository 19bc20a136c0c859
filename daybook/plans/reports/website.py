"""Conversion funnel reports for app users acquired through the website's homepage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, yesterday
from daybook.operators.counting import distinct_counts
from daybook.operators.frames import combine_single_rows
from daybook.operators.time_range import filter_by_period
from daybook.plans.definitions.customers import is_website_source, filter_open_accounts
from daybook.plans.definitions.meetings import COMPLETED
from daybook.plans.reports.publishing import render, write_metrics
from daybook.runs import job_run
from daybook.sources.warehouse import Warehouse

HOMEPAGE_CAMPAIGNS = ("home_button", "home_banner")
VARIANT_CAMPAIGNS = {"A": HOMEPAGE_CAMPAIGNS, "B": ("home_v2_button",)}
TOTAL = "Total"

STAGE_LABELS = {
    "installs": "Installs",
    "registrations": "Registrations",
    "scores": "Scores completed",
    "booked": "Discovery booked",
    "attended": "Discovery attended",
    "uninstalls": "Uninstalls",
}

_HEADING_TEMPLATE = """\
{title}, {day}
{rule}
Installs from the website = {website_installs}
{rule}
"""


def website_funnel_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    campaigns: Sequence[str] = HOMEPAGE_CAMPAIGNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's installs from the website and the homepage campaigns' funnel."""
    with job_run(spark, "website_funnel_report", output_dir) as run:
        day = yesterday(run_date)
        funnel_df = _compute_funnels(
            Warehouse(spark, data_dir), day, [campaigns]
        ).select(
            F.lit(day.first).alias("report_date"),
            "website_installs",
            *(F.col(f"{stage}_0").alias(stage) for stage in STAGE_LABELS),
        )
        metrics_df = write_metrics(run, run_date, funnel_df)
        counts = metrics_df.first().asDict()
        heading = render(
            _HEADING_TEMPLATE, title="Homepage to app", day=day.first, **counts
        )
        lines = [
            f"{label} = {counts[stage]}\n" for stage, label in STAGE_LABELS.items()
        ]
        run.write_report(run_date, heading + "".join(lines))
        return metrics_df


def website_variant_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    variants: Mapping[str, Sequence[str]] = VARIANT_CAMPAIGNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's funnel for each homepage variant, identified by its campaigns.

    The total sums the variants, so a user who appears in two variants is counted twice.
    """
    with job_run(spark, "website_variant_report", output_dir) as run:
        day = yesterday(run_date)

        def build_variant_struct(name: str, group_indices: Sequence[int]) -> Column:
            stage_totals = (
                sum(F.col(f"{s}_{i}") for i in group_indices).alias(s)
                for s in STAGE_LABELS
            )
            return F.struct(F.lit(name).alias("variant"), *stage_totals)

        variant_structs = [
            build_variant_struct(name, [index]) for index, name in enumerate(variants)
        ]
        variant_structs.append(build_variant_struct(TOTAL, range(len(variants))))
        funnels_df = _compute_funnels(
            Warehouse(spark, data_dir), day, list(variants.values())
        )
        metrics_df = write_metrics(
            run,
            run_date,
            funnels_df.select(F.inline(F.array(*variant_structs)), "website_installs"),
        )

        counts = {row.variant: row.asDict() for row in metrics_df.collect()}
        text = render(
            _HEADING_TEMPLATE, title="Homepage variants", day=day.first, **counts[TOTAL]
        )
        for stage, label in STAGE_LABELS.items():
            breakdown = " | ".join(
                f"{name} = {counts[name][stage]}" for name in variants
            )
            text += f"{label} = {counts[TOTAL][stage]} ({breakdown})\n"
        run.write_report(run_date, text)
        return metrics_df


def _compute_funnels(
    warehouse: Warehouse, day: Period, campaign_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row with ``website_installs`` and ``<stage>_<n>`` for the n-th campaign group.

    Each table is scanned once, regardless of the number of groups, and filtered on its own columns.
    """

    def build_group_conditions(**stage_conditions: Column) -> dict[str, Column]:
        return {
            f"{stage}_{index}": condition & F.col("campaign").isin(list(campaigns))
            for stage, condition in stage_conditions.items()
            for index, campaigns in enumerate(campaign_groups)
        }

    installed_on_day = day.holds_date("install_date")
    customer_conditions = build_group_conditions(
        registrations=day.holds_date("registration_date"),
        scores=day.holds_time("score_completed_at"),
        booked=day.holds_date("discovery_booking_date"),
        attended=day.holds_date("discovery_appointment_date")
        & (F.col("discovery_meeting_status") == COMPLETED),
    )
    install_conditions = {
        "website_installs": installed_on_day,
        **build_group_conditions(installs=installed_on_day),
    }
    uninstalls_df = filter_by_period(
        warehouse.read("app_uninstalls"), "event_time", day
    )
    sources = [
        (warehouse.read("app_installs"), "device_id", install_conditions),
        (
            filter_open_accounts(warehouse.read("customer_master")),
            "customer_id",
            customer_conditions,
        ),
        (uninstalls_df, "device_id", build_group_conditions(uninstalls=F.lit(True))),
    ]
    return combine_single_rows(
        distinct_counts(df.filter(is_website_source()), key, conditions)
        for df, key, conditions in sources
    )
