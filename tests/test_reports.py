"""Reports: metric definitions on handcrafted rows, rendered text and source failure handling."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from daybook.plans.reports.adoption import (
    adoption_report_daily,
    adoption_report_three_day,
    monthly_install_report,
)
from daybook.plans.reports.advisory import meeting_target_report, plans_sent_report
from daybook.plans.reports.analyst_sql import parameterised_sql_report
from daybook.plans.reports.callbacks import callback_source_report
from daybook.plans.reports.digests import key_results_report, overall_adoption_report
from daybook.plans.reports.history import report_lines_with_gaps
from daybook.plans.reports.locker import document_locker_report
from daybook.plans.reports.payments import (
    payment_report_daily,
    payment_report_three_day,
)
from daybook.plans.reports.publishing import SEPARATOR_LINE
from daybook.plans.reports.website import website_funnel_report, website_variant_report
from daybook.runs import read_run_log, read_table
from tests.rows import customer, event, form_entry, install, payment
from tests.support import (
    collect_single_row,
    read_journal_entries,
    read_report_text,
    collect_sorted_rows,
    corrupt_parquet_files,
)

DAY = "2024-12-15"


def test_adoption_report_text(spark, tables, output):
    tables.add(
        "app_installs",
        install("new", platform="ios"),
        install("shared", platform="android"),
        install("qa", platform="ios"),
    )
    tables.add(
        "customer_master",
        customer(
            "c1", "new", app_version="2.5.2", install_date=DAY, registration_date=DAY
        ),
        customer("c2", "shared", app_version="2.5.2", registration_date=DAY),
        customer("c3", "later", app_version="2.10.0"),
        customer("t1", "shared", internal_test_tagging=""),
        customer("t2", "qa", internal_test_tagging="qa"),
    )
    tables.add(
        "app_events",
        event("new", "2.5.2"),
        event("shared", "2.5.2"),
        event("shared", "2.4.1"),
    )
    adoption_report_daily(spark, tables.path, output_dir=output)
    lines = read_report_text(output, adoption_report_daily).splitlines()
    assert [line for line in lines if line != SEPARATOR_LINE] == [
        "2024-12-15",
        "Installs = 1",
        "iOS = 1 | Android = 1",
        "Registrations = 2",
        "Same day = 1 (100%) | Spill-over = 1",
        "Scores completed = 0 (0%)",
        "Agreements signed = 0",
        "Uninstalls = 0",
        "Users on 2.4.1 = 0",
        "Users on 2.5.0 = 0",
        "Users on 2.5.1 = 0",
        "Users on 2.5.2 = 2 (+2)",
        "From installs = 1 (+1)",
        "From upgrades = 1 (+1)",
        "Users on 2.5.0 or higher = 2",
    ]


def test_new_app_version_gets_its_own_column(spark, tables, output):
    tables.add("customer_master", customer("c1", "d1", app_version="2.6.0"))
    adoption_report_daily(spark, tables.path, output_dir=output)
    report_df = adoption_report_daily(
        spark,
        tables.path,
        run_date=date(2024, 12, 17),
        newest_version="2.6.0",
        output_dir=output,
    )
    assert (
        collect_single_row(report_df)["users_260"] == 1
        and "users_252" not in report_df.columns
    )


def test_corrupt_file_nulls_only_dependent_metrics(spark, tables, output):
    tables.add("app_installs", install("d1"))
    tables.add("customer_master", customer("c1", "d1", app_version="2.5.2"))
    # Deliberately corrupt; the table's first file is valid, so this fails only during the scan.
    tables.next_file("app_events").write_text("not parquet")

    metrics = collect_single_row(
        adoption_report_daily(spark, tables.path, output_dir=output)
    )
    assert (metrics["installs"], metrics["users_252"]) == (1, 1)
    assert metrics["fresh"] is metrics["upgraded"] is metrics["added"] is None
    assert "From upgrades = NA (+NA)" in read_report_text(output, adoption_report_daily)
    [alert] = read_run_log(spark, output).filter("alert").collect()
    assert alert.facts["step"].startswith("fresh")


@pytest.mark.parametrize(
    "job",
    [
        monthly_install_report,
        plans_sent_report,
        payment_report_daily,
        document_locker_report,
    ],
)
def test_fault_tolerant_reports_show_na_for_missing_tables(
    spark, tmp_path, output, job
):
    report_df = job(
        spark, str(tmp_path / "nothing"), run_date=date(2024, 12, 16), output_dir=output
    )
    assert all(
        value is None or isinstance(value, date)
        for value in collect_single_row(report_df).values()
    )
    assert "= NA" in read_report_text(output, job)
    assert read_journal_entries(output, "step failed")


@pytest.mark.parametrize(
    "job",
    [
        website_funnel_report,
        callback_source_report,
        meeting_target_report,
        key_results_report,
    ],
)
def test_strict_reports_fail_and_alert_on_missing_tables(spark, tmp_path, output, job):
    with pytest.raises(AnalysisException):
        job(spark, str(tmp_path / "nothing"), output_dir=output)
    [failure] = read_journal_entries(output, "job failed")
    assert "PATH_NOT_FOUND" in failure["error"]


def test_rerun_overwrites_only_its_report_date(spark, tables, output):
    tables.add("customer_master", customer("c1", plan_sent_date="2024-11-30"))
    month_start_df = plans_sent_report(
        spark, tables.path, run_date=date(2024, 12, 1), output_dir=output
    )
    assert collect_sorted_rows(month_start_df, "plans_sent", "plans_sent_mtd") == [
        (1, 0)
    ]

    plans_sent_report(spark, tables.path, output_dir=output)
    tables.add("customer_master", customer("c2", plan_sent_date=DAY))
    plans_sent_report(spark, tables.path, output_dir=output)
    assert "Plans sent = 1\n" in read_report_text(output, plans_sent_report)
    history_df = read_table(spark, output, "plans_sent_report")
    assert collect_sorted_rows(history_df) == [
        (date(2024, 11, 30), 1, 0),
        (date(2024, 12, 15), 1, 1),
    ]


@pytest.mark.parametrize(("count_run_date", "same_day"), [(True, 1), (False, 0)])
def test_three_day_report_respects_count_run_date(
    spark, tables, count_run_date, same_day
):
    today = "2024-12-16"
    tables.add(
        "customer_master", customer("c1", install_date=today, registration_date=today)
    )
    report_df = adoption_report_three_day(
        spark, tables.path, count_run_date=count_run_date
    )
    assert collect_sorted_rows(report_df, "registrations", "same_day") == [
        (0, same_day)
    ]


def test_payment_reports_aggregate_by_band_cycle_and_ist_date(spark, tables):
    tables.add(
        "payment_transactions",
        payment(1, 7000, current_cycle=10, created_at="2024-12-14 18:30:00"),
        payment(2, 6001, current_cycle=2),
        payment(3, 9000, current_cycle=None),
        payment(4, 6000),
        payment(5, 7000, created_at="2024-12-15 18:30:00"),
        payment(6, 7000, created_at="2024-11-30 18:29:59"),
    )
    priority_summary = "3 ( C2 - 1 , C10 - 1 )"
    mtd_summary = "4 (3 Priority)"
    daily_df = payment_report_daily(spark, tables.path)
    three_day_df = payment_report_three_day(spark, tables.path)
    assert collect_sorted_rows(daily_df) == [
        (date(2024, 12, 15), 4, None, priority_summary, mtd_summary, 4)
    ]
    assert collect_sorted_rows(three_day_df) == [
        (date(2024, 12, 15), 4, "0", priority_summary, mtd_summary, 1)
    ]


def test_asking_rate_handles_exceeded_target_and_zero_days_left(spark, tables):
    completed_status = {"discovery_meeting_status": "Completed"}
    tables.add(
        "customer_master",
        *(
            customer(
                f"c{n}", discovery_appointment_date="2024-12-02", **completed_status
            )
            for n in range(4)
        ),
        customer("early", discovery_appointment_date="2025-01-05", **completed_status),
    )

    def run_report(**settings):
        report_df = meeting_target_report(
            spark, tables.path, targets={"discovery": 1}, **settings
        )
        return collect_sorted_rows(
            report_df, "done", "days_left", "remaining", "asking_rate"
        )

    year_end = date(2024, 12, 31)
    assert run_report(run_date=date(2024, 12, 29)) == [(5, 3, -4, -1)]
    assert run_report(
        run_date=year_end, holidays=[year_end], count_future_meetings=False
    ) == [(4, 0, -3, None)]


def test_callback_report_sorts_lead_sources_with_total_last(spark, tables, output):
    tables.add(
        "customer_master", customer("known", customer_name="Ann"), customer("unnamed")
    )
    # The phone numbers and names are synthetic.
    responses = [(None, "1,Bo"), (None, "1,Bo"), ("unnamed", ",")]
    responses += [("known", "2,Ann"), (None, "3,Test")]
    tables.add(
        "customer_data",
        *(
            form_entry(
                n,
                customer_code=code,
                category_id=151,
                request="Website - Tax",
                response=response,
            )
            for n, (code, response) in enumerate(responses)
        ),
    )
    forms = {"Zeta": "Idle form", "Website - Tax": None}
    callback_source_report(spark, tables.path, forms=forms, output_dir=output)
    lines = read_report_text(output, callback_source_report).splitlines()
    assert lines[2:] == ["Idle form = 0", "Tax = 2", "Total = 2"]


def test_device_in_two_variants_counts_twice_in_total(spark, tables, output):
    tables.add(
        "app_installs",
        *(install("d1", media_source="Website", campaign=c) for c in "xy"),
    )
    variants = {"old": ["x"], "new": ["y"], "idle": ["z"]}
    website_variant_report(spark, tables.path, variants=variants, output_dir=output)
    text = read_report_text(output, website_variant_report)
    assert "Installs from the website = 1\n" in text
    assert "Installs = 2 (old = 1 | new = 1 | idle = 0)\n" in text


def test_overall_report_renders_all_metrics(spark, sample_data, output):
    report_df = overall_adoption_report(
        spark, str(sample_data / "sf0.01"), output_dir=output
    )
    text = read_report_text(output, overall_adoption_report)
    row = collect_single_row(report_df)
    assert "NA" not in text
    assert f"No-shows = {row['no_show_pct']:g}%\n" in text
    assert f"Assets under advice = {row['total_assets']:.0f}\n" in text


def test_report_shows_na_for_missing_data_and_zero_for_test_only_data(
    spark, tables, output
):
    tables.add(
        "customer_master",
        customer("t1", plan_sent_date=DAY, internal_test_tagging="qa"),
    )
    tables.add("app_installs", install("d1"))
    day = date.fromisoformat(DAY)
    report_lines_with_gaps(
        spark, tables.path, first_day=day, last_day=day, output_dir=output
    )
    assert read_report_text(
        output, report_lines_with_gaps, f"{DAY}_{DAY}"
    ).splitlines() == [
        *(
            DAY,
            SEPARATOR_LINE,
            "Installs = 1",
            "Uninstalls = NA",
            "Plans sent = 0",
            "Quarterly meetings = NA",
        )
    ]
    assert read_report_text(
        output, report_lines_with_gaps, f"{DAY}_{DAY}_warnings"
    ) == (f"{DAY}: no data for Uninstalls\n{DAY}: no data for Quarterly meetings\n")


def test_parameter_binding_prevents_sql_injection(spark, tables):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    tables.add(
        "app_installs",
        install("d1", media_source=payload),
        install("d2", media_source="web"),
    )
    statement = "SELECT Device_ID FROM App_Installs WHERE media_source = :s AND install_date = :day"
    parameters = {"s": payload, "day": date.fromisoformat(DAY)}
    result_df = parameterised_sql_report(
        spark, tables.path, statement=statement, parameters=parameters
    )
    assert collect_sorted_rows(result_df) == [("d1",)]


def test_upgrade_metrics_are_computed_when_uninstalls_table_is_corrupt(
    spark, tables, output
):
    tables.add("customer_master", customer("c1", "d1", app_version="2.5.2"))
    tables.add("app_events", event("d1", "2.5.1"), event("d1", "2.5.2"))
    corrupt_parquet_files(f"{tables.path}/app_uninstalls.parquet")
    report_df = adoption_report_daily(spark, tables.path, output_dir=output)
    assert collect_sorted_rows(report_df, "upgraded", "upgraded_added", "fresh") == [
        (1, 1, None)
    ]
    assert len(read_journal_entries(output, "computing the metrics one by one")) == 1


@pytest.mark.parametrize("numeric, expected", [(False, 0), (True, 1)])
def test_versions_compare_numerically_only_when_enabled(
    spark, tables, numeric, expected
):
    customer_row = customer(
        "c1", "d1", app_version="2.10.0", discovery_booking_date=DAY
    )
    tables.add("customer_master", customer_row)
    tables.add("app_events", event("d1", "2.5.2"), event("d1", "2.10.0"))
    adoption_df = adoption_report_daily(
        spark, tables.path, newest_version="2.10.0", numeric_versions=numeric
    )
    assert collect_sorted_rows(adoption_df, "upgraded", "users_from_250") == [
        (expected, expected)
    ]
    locker_df = document_locker_report(spark, tables.path, numeric_versions=numeric)
    assert collect_sorted_rows(locker_df, "activated") == [(expected,)]


def test_alerts_when_year_has_no_configured_holidays(spark, tables, output):
    meeting_target_report(
        spark, tables.path, run_date=date(2025, 1, 2), output_dir=output
    )
    assert read_journal_entries(output, "no holidays are listed for the year") == [
        {"year": 2025}
    ]
