"""Reports of yesterday's callback leads by web form."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import Period, yesterday
from daybook.operators.counting import distinct_counts, sum_or_zero
from daybook.operators.frames import literal_frame, union_by_name
from daybook.operators.time_range import filter_by_period
from daybook.plans.definitions.forms import get_new_leads
from daybook.plans.reports.publishing import SEPARATOR_LINE, write_metrics
from daybook.runs import job_run
from daybook.sources.warehouse import Warehouse

# The homepage form and the tax-return form.
MAIN_FORMS = ("Website - Adoption", "Website - ITR")
FORM_PREFIX = "Website - "


def callback_two_form_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    forms: Sequence[str] = MAIN_FORMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's new leads from the homepage form and the tax-return form."""
    with job_run(spark, "callback_two_form_report", output_dir) as run:
        period = yesterday(run_date)
        forms_df = _build_form_lookup(spark, dict.fromkeys(forms))
        counts_df = _count_leads_by_form(Warehouse(spark, data_dir), forms_df, period)
        metrics_df = write_metrics(
            run,
            run_date,
            counts_df.select(
                F.lit(period.first).alias("report_date"), "request", "leads"
            ),
        )
        leads_by_form = {row.request: row.leads for row in metrics_df.collect()}
        run.write_report(
            run_date, _text(period, [(form, leads_by_form[form]) for form in forms])
        )
        return metrics_df


def callback_source_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    forms: Mapping[str, str | None] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's new leads per listed web form, including zero counts, plus a total.

    ``forms`` maps each form to its display name, in display order. It defaults to the
    ``callback_source`` lookup.
    """
    with job_run(spark, "callback_source_report", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        period = yesterday(run_date)
        if forms is None:
            forms_df = warehouse.lookup("callback_source", "request")
        else:
            forms_df = _build_form_lookup(spark, forms)
        display_name = F.coalesce(
            "caption", F.replace("request", F.lit(FORM_PREFIX))
        ).alias("display_name")
        counts_df = _count_leads_by_form(warehouse, forms_df, period)
        per_form_df = counts_df.select("request", "sort_order", display_name, "leads")
        total_df = per_form_df.agg(
            F.lit("Total").alias("display_name"), sum_or_zero("leads")
        )
        metrics_df = write_metrics(
            run, run_date, union_by_name([per_form_df, total_df])
        )

        sorted_rows = sorted(
            metrics_df.collect(), key=lambda row: (row.request is None, row.sort_order)
        )
        run.write_report(
            run_date,
            _text(period, [(row.display_name, row.leads) for row in sorted_rows]),
        )
        return metrics_df


def _build_form_lookup(
    spark: SparkSession, captions: Mapping[str, str | None]
) -> DataFrame:
    rows = (
        {"request": form, "caption": caption, "sort_order": position}
        for position, (form, caption) in enumerate(captions.items(), start=1)
    )
    return literal_frame(spark, rows, "request string, caption string, sort_order int")


def _count_leads_by_form(
    warehouse: Warehouse, forms: DataFrame, period: Period
) -> DataFrame:
    entries_df = filter_by_period(warehouse.read("customer_data"), "created_at", period)
    leads_df = get_new_leads(entries_df, warehouse.read("customer_master"))
    counts_df = distinct_counts(
        leads_df, "mobile", {"leads": F.lit(True)}, by=["request"]
    )
    return forms.join(counts_df, "request", "left").fillna({"leads": 0})


def _text(period: Period, lead_counts: Sequence[tuple[str, int]]) -> str:
    lines = [
        f"Call-back leads, {period.first}",
        SEPARATOR_LINE,
        *(f"{name} = {count}" for name, count in lead_counts),
    ]
    return "\n".join(lines) + "\n"
