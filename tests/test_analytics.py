"""Tests for the analytics jobs, using small inputs whose results can be verified by hand."""

import json
from contextlib import nullcontext
from datetime import date
from decimal import Decimal

import pytest

from daybook.plans.analytics.campaigns import (
    campaign_cost_per_customer,
    settled_ad_spend,
)
from daybook.plans.analytics.funnel import adoption_funnel_backfill
from daybook.plans.analytics.installs import (
    install_retention_cohorts,
    trailing_install_counts,
)
from daybook.plans.analytics.meetings import required_run_rate_history
from daybook.plans.analytics.members import member_extract
from daybook.plans.analytics.payments import refund_reconciliation, renewals_due
from daybook.plans.analytics.sessions import app_sessions
from daybook.plans.analytics.versions import active_users_by_version, device_upgrades
from daybook.plans.ingest.ads import social_campaign_ingest
from daybook.plans.quality.master import build_account_groups
from daybook.plans.reports.adoption import adoption_report_daily
from daybook.runs import read_table
from daybook.sources.warehouse import Warehouse
from tests.rows import (
    customer,
    event,
    install,
    landed_file,
    payment,
    search_report,
    uninstall,
)
from tests.support import (
    collect_single_row,
    planned_for_large_tables,
    read_journal_entries,
    collect_sorted_rows,
    interrupt_at_write,
)


def test_lexicographic_and_numeric_version_order_differ(spark, tables):
    versions = [
        ("a", "2.10.0"),
        ("b", "2.5.2"),
        ("b", "2.4.1"),
        ("c", "beta"),
        ("d", None),
    ]
    tables.add("customer_master", *(customer(c, c, app_version=v) for c, v in versions))
    tables.add("app_uninstalls", uninstall(None))
    assert collect_sorted_rows(active_users_by_version(spark, tables.path)) == [
        ("2.10.0", 1, 3, 1),
        ("2.4.1", 1, 2, 2),
        ("2.5.2", 1, 2, 2),
        ("beta", 1, 1, None),
        (None, 1, None, None),
    ]


def test_upgrades_follow_version_order_and_skip_malformed_versions(spark, tables):
    tables.add("customer_master", customer("c1", "d1"))
    tables.add(
        "app_events", *(event("d1", v) for v in ("2.10.0", "2.5", "2.5.2", "2.4.1"))
    )
    upgrades = collect_sorted_rows(
        device_upgrades(spark, tables.path), "upgraded_from", "app_version"
    )
    assert upgrades == [("2.4.1", "2.5.2"), ("2.5.2", "2.10.0")]


def test_backfill_matches_daily_report(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    day = date(2024, 12, 9)
    report = collect_single_row(
        adoption_report_daily(spark, data_dir, run_date=date(2024, 12, 10))
    )
    backfill = collect_single_row(
        adoption_funnel_backfill(spark, data_dir, first_day=day, last_day=day)
    )
    common_cols = report.keys() & backfill.keys()
    assert len(common_cols) == 11 and all(
        report[name] == backfill[name] for name in common_cols
    )


def test_backfill_overwrites_only_requested_dates(spark, tables, output):
    days = [date(2024, 12, day) for day in (13, 14, 15)]
    adoption_funnel_backfill(spark, tables.path, first_day=days[0], output_dir=output)
    tables.add("app_installs", *(install("d1", f"{day} 10:00:00") for day in days))
    adoption_funnel_backfill(
        spark, tables.path, first_day=days[1], last_day=days[1], output_dir=output
    )
    funnel_df = read_table(spark, output, "adoption_funnel")
    assert collect_sorted_rows(funnel_df, "report_date", "installs") == list(
        zip(days, (0, 1, 0))
    )


def test_device_with_reinstalls_is_counted_once_per_period(spark, tables):
    days = ("2024-10-01", "2024-10-31", "2024-11-29", "2024-12-01")
    tables.add("app_installs", *(install("d1", f"{day} 10:00:00") for day in days))
    counts_df = trailing_install_counts(
        spark, tables.path, first_run_date=date(2024, 12, 1), run_date=date(2024, 12, 5)
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        *((0, 1, 0, 1), (1, 1, 1, 1), (0, 1, 1, 1), (0, 1, 1, 1), (0, 0, 1, 1))
    ]


def test_run_rate_history_starting_mid_month_counts_from_month_start(spark, tables):
    meeting = {
        "discovery_meeting_status": "Completed",
        "discovery_appointment_date": "2024-12-02",
    }
    tables.add("customer_master", customer("c1", **meeting))
    day = date(2024, 12, 24)
    history_df = required_run_rate_history(
        spark, tables.path, first_day=day, last_day=day, targets={"discovery": 16}
    )
    assert collect_sorted_rows(history_df) == [(day, "discovery", 1, 7, 15, 3)]


def test_wallet_refund_matches_payment_on_full_merchant_id(spark, tables):
    refund_fields = {"transaction_type": "Debit", "gateway": "App Wallet"}
    tables.add(
        "payment_transactions",
        payment(1, 100, gateway="App Wallet", merchant_transaction_id="m-12"),
        payment(2, 40, merchant_transaction_id="REF-m-12", **refund_fields),
        payment(3, 5, merchant_transaction_id="REF-m-13", **refund_fields),
        payment(4, 5, merchant_transaction_id="REF", **refund_fields),
    )
    assert collect_sorted_rows(
        refund_reconciliation(spark, tables.path), "ledger_key", "net", "outcome"
    ) == [
        ("m-12", Decimal(60), "partial"),
        ("m-13", Decimal(-5), "orphan"),
    ]


def test_payment_on_or_after_renewal_date_clears_renewal(spark, tables):
    member = {"member_id": "m", "mobile_number": "1", "plan_sent_date": "2024-09-20"}
    tables.add("customer_master", customer("paid", **member), customer("due", **member))
    tables.add(
        "payment_transactions",
        payment(1, 100, user_code="paid", created_at="2024-12-13 18:30:00"),
        payment(2, 100, user_code="due", created_at="2024-12-13 18:29:00"),
    )
    assert collect_sorted_rows(renewals_due(spark, tables.path)) == [
        ("due", date(2024, 12, 14), date(2024, 12, 13), 0, 2)
    ]


def test_retention_excludes_devices_with_incomplete_observation_window(spark, tables):
    monday = "2024-12-02 10:00:00"
    sunday = "2024-12-08 10:00:00"
    tables.add(
        "app_installs",
        install("kept", monday),
        install("gone", monday),
        install("new", sunday),
    )
    tables.add(
        "app_uninstalls",
        uninstall("gone", sunday),
        uninstall("kept", "2024-11-01 10:00:00"),
    )
    cohorts_df = install_retention_cohorts(
        spark, tables.path, run_date=date(2024, 12, 10)
    )
    assert collect_sorted_rows(cohorts_df) == [
        (date(2024, 12, 2), 3, 100.0, 50.0, None)
    ]


def test_spend_uses_latest_pull(spark, tables):
    tables.add(
        "landed_files",
        landed_file(
            1, "ad_report", search_report(spend="10.00"), "2024-12-15 03:00:00"
        ),
        landed_file(
            2, "ad_report", search_report(spend="12.50"), "2024-12-16 03:00:00"
        ),
    )
    spend_df = settled_ad_spend(spark, tables.path)
    assert collect_sorted_rows(spend_df, "spend", "restated_by", "pulls") == [
        (12.5, 2.5, 2)
    ]
    assert collect_sorted_rows(
        campaign_cost_per_customer(spark, tables.path), "spend"
    ) == [(12.5,)]


def ad_analytics_file(file_id, day, *costs):
    start = {"year": 2024, "month": 12, "day": 14}
    record = {
        "pivotValues": ["urn:net:campaign:7"],
        "dateRange": {"start": start},
        "clicks": 4,
    }
    elements = [{**record, "costInLocalCurrency": cost} for cost in costs]
    return landed_file(
        file_id, "ad_analytics", json.dumps({"elements": elements}), f"{day} 03:00:00"
    )


AD_CAMPAIGNS_FILE = landed_file(
    0, "ad_campaigns", '{"elements": [{"id": 7, "name": "spring"}]}'
)


def test_settled_spend_handles_duplicate_record_and_empty_campaign_response(
    spark, tables
):
    tables.add(
        "landed_files",
        AD_CAMPAIGNS_FILE,
        ad_analytics_file(1, "2024-12-15", "10"),
        ad_analytics_file(2, "2024-12-16", "15", "15"),
        landed_file(3, "ad_campaigns", "", "2024-12-16 03:00:00"),
    )
    spend_df = settled_ad_spend(spark, tables.path)
    assert collect_sorted_rows(spend_df, "campaign", "spend", "restated_by") == [
        ("spring", 15.0, 5.0)
    ]


def test_large_costs_do_not_overflow(spark, tables):
    tables.add(
        "landed_files",
        AD_CAMPAIGNS_FILE,
        ad_analytics_file(1, "2024-12-15", "10000000000000", "0.5"),
    )
    assert collect_sorted_rows(
        campaign_cost_per_customer(spark, tables.path), "spend"
    ) == [(1e13 + 0.5,)]
    assert collect_sorted_rows(settled_ad_spend(spark, tables.path), "spend") == [
        (1e13,)
    ]
    assert collect_sorted_rows(social_campaign_ingest(spark, tables.path), "cpc") == [
        (0.12,),
        (2.5e12,),
    ]


def test_interrupted_extract_preserves_previous_member_register(spark, tables, output):
    def add_member(profile_id):
        profile = {
            "user_code": f"c{profile_id}",
            "member_id": "m",
            "created_at": "2024-01-01",
        }
        tables.add("customer_profile", {"profile_id": profile_id, **profile})

    add_member(1)
    member_extract(spark, tables.path, output_dir=output)
    add_member(2)
    interrupt_at_write(1, lambda: member_extract(spark, tables.path, output_dir=output))
    register_df = read_table(spark, output, "member_register")
    assert collect_sorted_rows(register_df, "user_code", "status", "welcome_mail") == [
        ("c1", "Member Active", "Not Sent")
    ]
    assert (
        len(read_journal_entries(output, "job succeeded"))
        == len(read_journal_entries(output, "job failed"))
        == 1
    )


def test_accounts_linked_transitively_by_device_or_mobile_form_one_group(spark, tables):
    linked_customers = [
        customer(f"c{n:02}", f"d{n // 2}", mobile_number=f"Deleted{(n + 1) // 2}")
        for n in range(30)
    ]
    tagged_customer = customer("c29", internal_test_tagging="")
    device_mobile_collision = customer("alone", "3", mobile_number="Deleted")
    tables.add(
        "customer_master", *linked_customers, tagged_customer, device_mobile_collision
    )
    groups_df = build_account_groups(
        Warehouse(spark, tables.path).read("customer_master")
    )
    assert set(
        collect_sorted_rows(groups_df, "group_id", "group_size", "group_tagged")
    ) == {
        ("c00", 30, True),
        ("alone", 1, False),
    }


@pytest.mark.parametrize("planning", [nullcontext, planned_for_large_tables])
def test_sessions_deduplicate_only_identical_events_and_keep_edge_cases(
    spark, tables, planning
):
    rows = [
        event("d1", None),
        event("d1", ""),
        event("d1", None, received_at=None),
        event("d1", event_name=None),
        event("d1", at="2024-12-15 12:30:00", event_name=None),
        event("d1", at="1969-12-31 23:59:59", event_name="b"),
        event("d1", at="1970-01-01 00:00:00", event_name="a"),
        event("", event_name="Z"),
        event("", event_name="a"),
        event("timeless", at=None),
        event(None),
    ]
    tables.add("app_events", *rows, rows[0])
    tables.add("app_events", *reversed(rows))
    with planning(spark):
        sessions_df = app_sessions(spark, tables.path)
    assert collect_sorted_rows(
        sessions_df, "device_id", "session_no", "entry_event", "exit_event", "events"
    ) == [
        ("", 1, "Z", "a", 2),
        ("d1", 1, "b", "a", 2),
        ("d1", 2, None, None, 5),
    ]
