"""Test each analysis against hand-computed results covering nulls, ties and boundary values."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from daybook.plans.analytics.attribution import campaign_revenue_attribution
from daybook.plans.analytics.campaigns import campaign_funnel
from daybook.plans.analytics.forms import (
    dict_text_fields,
    latest_entry_per_category,
    lead_conversion,
)
from daybook.plans.analytics.installs import count_late_arriving_installs
from daybook.plans.analytics.locker import locker_usage_by_customer
from daybook.plans.analytics.meetings import meeting_counts_by_day, meeting_rates_by_day
from daybook.plans.analytics.members import welcome_email_status
from daybook.plans.analytics.payments import (
    paying_customers_by_day,
    payment_cycle_backfill,
    payment_ledger,
)
from daybook.plans.analytics.portfolio import portfolio_summary
from daybook.plans.analytics.registrations import (
    registration_flow_split,
    registration_rates_by_day,
)
from daybook.plans.analytics.scores import scores_by_cleaned_mobile
from daybook.plans.analytics.sessions import app_sessions
from daybook.plans.analytics.versions import (
    release_cutoff_split,
    users_on_listed_versions,
    version_adoption_by_day,
)
from daybook.plans.ingest.pages import page_visitors_ingest
from daybook.plans.quality.master import master_key_audit
from daybook.plans.replication.facts import facts_by_day_load
from daybook.plans.replication.upserts import replica_drift
from daybook.plans.reports.callbacks import callback_two_form_report
from daybook.plans.reports.payments import payment_report_daily
from daybook.plans.reports.rollout import release_rollout_report
from tests.rows import (
    NOON,
    customer,
    event,
    form_entry,
    install,
    landed_file,
    payment,
    uninstall,
)
from tests.support import read_report_text, collect_sorted_rows, corrupt_parquet_files

DAY = date(2024, 12, 15)
NEXT_DAY = date(2024, 12, 16)
NOON_DATETIME = datetime(2024, 12, 15, 12)
EARLIER = "2024-12-01 00:00:00"
INTERNAL_TEST_TAG = {"internal_test_tagging": ""}


def lookup_row(list_name, code, caption=None):
    return {"list_name": list_name, "code": code, "caption": caption, "sort_order": 1}


def callback(response, request="Website - Adoption", at=NOON, **fields):
    return form_entry(
        1, at, category_id=151, request=request, response=response, **fields
    )


def test_callback_report_counts_leads_per_form(spark, tables):
    tables.add(
        "customer_master", customer("known", customer_name="Asha"), customer("nameless")
    )
    tables.add(
        "customer_data",
        *map(callback, ["1,a", "1,b", " 1,", ",a", "2", "3,Tester", None]),
        callback("4,a", customer_code="known"),
        callback("5,a", customer_code="nameless", is_active=False),
        callback("6,a", at="2024-12-15 00:00:00"),
        callback("7,a", "Website - ITR", "2024-12-16 00:00:00"),
    )
    assert collect_sorted_rows(callback_two_form_report(spark, tables.path)) == [
        (DAY, "Website - Adoption", 5),
        (DAY, "Website - ITR", 0),
    ]


def test_funnel_rolls_up_campaigns_to_source_and_total(spark, tables):
    ads = {"media_source": "ads"}
    tables.add(
        "app_installs", *[install("d1", **ads, campaign="a")] * 2, install("d1", **ads)
    )
    tables.add("app_uninstalls", uninstall(None))
    steps = {"registration_date": str(DAY), "discovery_meeting_status": "Completed"}
    tables.add(
        "customer_master",
        customer("c1", **ads, **steps),
        customer("c2", **steps, **INTERNAL_TEST_TAG),
    )
    assert collect_sorted_rows(campaign_funnel(spark, tables.path)) == [
        ("campaign", "ads", "a", 1, 0, 0, 0, 0, 0, 0),
        ("campaign", "ads", None, 1, 1, 0, 0, 1, 0, 0),
        ("campaign", None, None, 0, 0, 0, 0, 0, 0, 0),
        ("source", "ads", None, 2, 1, 0, 0, 1, 0, 0),
        ("source", None, None, 0, 0, 0, 0, 0, 0, 0),
        ("total", None, None, 2, 1, 0, 0, 1, 0, 0),
    ]


def test_dict_text_parsing_returns_null_for_invalid_values(spark, tables):
    responses = [
        "{'amount': '12.5', 'start': {'day': 9, 'month': 3, 'year': 2025}}",
        """{"amount": 7, 'start': {'year': 2025, 'month': 2, 'day': 29}}""",
        "{'amount': '1,200'}",
        "{}",
        "{'amount': 1",
        None,
    ]
    entries = [
        form_entry(n, category_id=88, response=text) for n, text in enumerate(responses)
    ]
    tables.add(
        "customer_data", *entries, form_entry(9, EARLIER, category_id=88), form_entry(9)
    )
    assert collect_sorted_rows(dict_text_fields(spark, tables.path)) == [
        (0, True, 12.5, date(2025, 3, 9), "09-03-2025"),
        (1, True, 7.0, None, None),
        (2, True, None, None, None),
        (3, True, None, None, None),
        (4, False, None, None, None),
        (5, False, None, None, None),
    ]


def test_latest_entry_excludes_inactive_and_breaks_ties_by_highest_id(spark, tables):
    group_key = {"customer_code": "GUEST", "category_id": 57}
    tables.add(
        "customer_data",
        form_entry(1, EARLIER, **group_key),
        form_entry(2, params="loses the tie", **group_key),
        *[form_entry(3, **group_key)] * 2,
        form_entry(4, EARLIER, **group_key),
        form_entry(4, is_active=None, **group_key),
        form_entry(5, category_id=57),
    )
    assert collect_sorted_rows(latest_entry_per_category(spark, tables.path)) == [
        ("GUEST", 57, 3, NOON_DATETIME, None, None, 3, datetime(2024, 12, 1))
    ]


def test_lead_conversion_uses_first_form_and_counts_same_day_registration(
    spark, tables
):
    requests = [callback(f"{mobile},a", "A") for mobile in ("1", "2", "3", "4", "")]
    tables.add("customer_data", *requests, callback("1,a", "B"))
    registered = {"registration_date": str(DAY)}
    tables.add(
        "customer_master",
        customer(
            "c1", mobile_number="Deleted1", agreement_signed_date=str(DAY), **registered
        ),
        customer("c2", mobile_number="2", registration_date="2024-12-14"),
        customer("c2", mobile_number="2", **registered),
        customer("c3", mobile_number="3", **registered, **INTERNAL_TEST_TAG),
    )
    assert collect_sorted_rows(lead_conversion(spark, tables.path)) == [
        ("A", 4, 1, 1, 1, 25.0)
    ]


def test_install_received_at_report_cutoff_is_late(spark, tables):
    arrivals = [
        ("d1", "16 03:59:59"),
        ("d1", "20 00:00:00"),
        ("d2", "16 04:00:00"),
        ("d3", "18 03:59:59"),
        ("d4", "18 04:00:00"),
        (None, "16 00:00:00"),
    ]
    tables.add(
        "app_installs", *(install(d, received_at=f"2024-12-{at}") for d, at in arrivals)
    )
    assert collect_sorted_rows(count_late_arriving_installs(spark, tables.path)) == [
        (DAY, 4, 1, 3, 1, 75.0)
    ]


def test_locker_events_on_shared_device_count_for_each_customer(spark, tables):
    tables.add("lookups", lookup_row("locker_event", "open"))
    tables.add(
        "customer_master",
        *[customer("c1", "d1")] * 2,
        customer("c2", "d1"),
        customer("c3"),
    )
    non_locker_event = event("d1", event_name="Open")
    tables.add(
        "app_events",
        *[event("d1")] * 2,
        event("d1", flow="A"),
        non_locker_event,
        event(None),
    )
    upload = {"user_code": "c1", "is_shared": True, "created_at": NOON}
    roles = enumerate(["USER/fc", "", None])
    tables.add(
        "document_uploads",
        *({**upload, "upload_id": n, "uploader_role": r} for n, r in roles),
    )
    assert collect_sorted_rows(locker_usage_by_customer(spark, tables.path)) == [
        ("c1", 2, 1, NOON_DATETIME, 2, 0, 1, 1, 1),
        ("c2", 2, 1, NOON_DATETIME, 0, 0, 0, 0, 0),
        ("c3", 0, 0, None, 0, 0, 0, 0, 0),
    ]


def test_only_booking_counts_include_null_customer_ids(spark, tables):
    discovery = {
        "discovery_booking_date": str(DAY),
        "discovery_appointment_date": str(NEXT_DAY),
    }
    tables.add(
        "customer_master",
        *[customer("c1", **discovery, discovery_meeting_status="Completed")] * 2,
        customer(None, **discovery),
        customer("c2", plan_appointment_date=str(DAY), plan_meeting_status="completed"),
        customer(
            "c3", quarterly_meeting_date=str(DAY), quarterly_meeting_status="Completed"
        ),
        customer("c4", **discovery, **INTERNAL_TEST_TAG),
    )
    assert collect_sorted_rows(meeting_counts_by_day(spark, tables.path)) == [
        (DAY, 3, 0, 0, 1, 0, 1, 1),
        (NEXT_DAY, 0, 2, 2, 0, 0, 0, 0),
    ]


def test_meeting_rates_round_half_up(spark, tables):
    registered = {"registration_date": str(DAY)}
    scheduled = {"discovery_appointment_date": "2024-12-16"}
    tables.add(
        "customer_master",
        customer("c1", **registered, discovery_booking_date=str(DAY)),
        customer("c1", **registered),
        *[customer("c2", **registered)] * 6,
        customer("c3", **scheduled, discovery_meeting_status="No Show"),
        *[customer("c4", **scheduled, meeting_remark="cancelled")] * 31,
    )
    assert collect_sorted_rows(meeting_rates_by_day(spark, tables.path)) == [
        (DAY, 8, "13%", "75%", 0, None, None),
        (NEXT_DAY, 0, None, None, 32, 3.13, 0.0),
    ]


def test_welcome_email_prefers_sent_on_tie_and_remap_is_not_transitive(spark, tables):
    def email_log_row(email, status, at=NOON, log_type="Response"):
        fields = {
            "subject": "Important: Welcome aboard!",
            "log_type": log_type,
            "created_at": at,
        }
        return {"email": email, "delivery_status": status, **fields}

    tables.add(
        "lookups",
        lookup_row("email_remap", "a", "b"),
        lookup_row("email_remap", "b", "c"),
    )
    tables.add(
        "email_log",
        *(email_log_row("a", "sent"), email_log_row("b", "bounced")),
        *(email_log_row("d", "opened", EARLIER), email_log_row("d", "bounced")),
        *(email_log_row("e", "sent", log_type="Request"), email_log_row(None, "sent")),
    )
    assert collect_sorted_rows(welcome_email_status(spark, tables.path)) == [
        ("a", "Sent", NOON_DATETIME),
        ("b", "Sent", NOON_DATETIME),
        ("d", "bounced", NOON_DATETIME),
    ]


def test_paying_customer_requires_a_master_row_passing_all_filters(spark, tables):
    tables.add(
        "lookups",
        lookup_row("excluded_member", "demo"),
        lookup_row("test_contact", "9"),
    )
    tables.add(
        "customer_master",
        *[customer("c1", member_id="", mobile_number="Deleted9")] * 2,
        customer("c2", member_id="demo", mobile_number="1"),
        customer("c2", member_id="m", mobile_number="9"),
        customer("c3", member_id="m"),
    )
    tables.add(
        "payment_transactions",
        *(
            payment(n, 10, user_code=code)
            for n, code in enumerate(["c1", "c2", "c3", None])
        ),
        payment(
            5, 1, user_code="c1", transaction_id="t0", created_at="2024-12-15 18:29:59"
        ),
        payment(6, 2, user_code="c1", created_at="2024-12-15 18:30:00"),
    )
    assert collect_sorted_rows(paying_customers_by_day(spark, tables.path)) == [
        (DAY, 2, 1, Decimal(11)),
        (NEXT_DAY, 1, 1, Decimal(2)),
    ]


def test_cycle_backfill_resets_running_totals_at_ist_month_start(spark, tables):
    month_end = {"created_at": "2024-11-30 18:29:59"}
    month_start = {"created_at": "2024-11-30 18:30:00"}
    tables.add(
        "payment_transactions",
        payment(0, 5999, **month_end),
        *(
            payment(n, 1, current_cycle=cycle, **month_start)
            for n, cycle in enumerate([10, 2, None], 1)
        ),
        payment(4, 6000, current_cycle=None, **month_start),
        payment(5, 0, **month_start),
    )
    assert collect_sorted_rows(payment_cycle_backfill(spark, tables.path)) == [
        (date(2024, 11, 30), "standard", 1, Decimal(5999), 1, "1 ( C0 - 1 )", 1, 1),
        (date(2024, 12, 1), "neither", 1, Decimal(6000), 4, "0", 1, 1),
        (
            date(2024, 12, 1),
            "standard",
            3,
            Decimal(3),
            4,
            "3 ( C2 - 1 , C10 - 1 )",
            3,
            4,
        ),
    ]


def test_ledger_keys_depend_on_the_gateway(spark, tables):
    def wallet_payment(payment_id, transaction_type, merchant_txn_id):
        fields = {
            "transaction_type": transaction_type,
            "merchant_transaction_id": merchant_txn_id,
        }
        return payment(payment_id, 5, gateway="A Wallet", **fields)

    customers = [
        customer("c1", plan_sent_date=day) for day in ("2023-01-01", "2024-01-01")
    ]
    tables.add("customer_master", *customers)
    tables.add(
        "payment_transactions",
        payment(1, 5, user_code="c1"),
        wallet_payment(2, "Credit", "m-1"),
        wallet_payment(3, "Debit", "REF-m-1"),
        wallet_payment(4, "Debit", "REFm"),
        wallet_payment(5, "Debit", "m-1"),
        payment(6, 5, is_success=None),
    )
    assert collect_sorted_rows(
        payment_ledger(spark, tables.path).drop("payment_date", "amount")
    ) == [
        (1, "t1", "c1", None, date(2024, 3, 26)),
        (2, "m-1", None, None, None),
        (3, "m-1", None, "Yes", None),
        (4, None, None, "Yes", None),
        (5, "t5", None, "Yes", None),
    ]


def test_portfolio_ignores_non_finite_values_and_rounds_half_away_from_zero(
    spark, tables
):
    plan_ready = {"plan_ready_date": str(DAY)}
    tables.add(
        "customer_master",
        customer("c1", assets_advised=-2.0, income_lac=math.inf, age=30, **plan_ready),
        customer(None, assets_advised=-3.0, **plan_ready),
        customer("c2", assets_advised=math.nan, **plan_ready),
        customer("c3", assets_advised=100.0, age=31),
        customer("c4", age=99, **INTERNAL_TEST_TAG),
    )
    assert collect_sorted_rows(portfolio_summary(spark, tables.path)) == [
        (-5.0, -3.0, None, 31.0)
    ]


def test_customer_can_count_in_both_registration_flows(spark, tables):
    customer_devices = [
        ("b", "d1"),
        ("both", "d1"),
        ("both", "d2"),
        ("unmarked", None),
        ("by form", "d3"),
    ]
    tables.add(
        "customer_master",
        *(customer(*row, registration_date=str(DAY)) for row in customer_devices),
    )
    flows = [("d1", "A"), ("d1", "B"), ("d2", None), (None, "B")]
    tables.add("app_events", *(event(device, flow=flow) for device, flow in flows))
    tables.add(
        "customer_data",
        form_entry(1, customer_code="by form", category_id=134, params="3"),
    )
    assert collect_sorted_rows(registration_flow_split(spark, tables.path)) == [
        (DAY, 4, 2, 3)
    ]


def test_registration_rates_keep_days_without_installs(spark, tables):
    tables.add(
        "app_installs", *[install("d1", install_date=str(NEXT_DAY))] * 8, install(None)
    )
    same_day = {"registration_date": str(DAY), "install_date": str(DAY)}
    tables.add(
        "customer_master",
        customer(None, "d1", **same_day),
        *[customer("c1", **same_day)] * 3,
        customer("c2", registration_date=str(NEXT_DAY)),
    )
    assert collect_sorted_rows(registration_rates_by_day(spark, tables.path)) == [
        (DAY, 8, 3, 1, "13%", "38%"),
        (NEXT_DAY, 0, 1, 0, "0%", "0%"),
    ]


def test_scores_join_all_master_rows_with_matching_mobile(spark, tables):
    lines = [f"{mobile},{NOON}," for mobile in ("1", "1", "", "2")] + [
        "1,2024-02-30 00:00:00,"
    ]
    tables.add("landed_files", landed_file(1, "score_master", "\n".join(lines)))
    mobiles = [
        ("c1", "1"),
        ("c1", "Deleted1"),
        ("c2", "1Deleted"),
        ("c3", "Deleted"),
        (None, "2"),
    ]
    tables.add(
        "customer_master", *(customer(c, mobile_number=mobile) for c, mobile in mobiles)
    )
    assert collect_sorted_rows(scores_by_cleaned_mobile(spark, tables.path)) == [
        (DAY, 4, 6, 2, 2)
    ]


def test_install_on_release_day_is_not_an_upgrade(spark, tables):
    install_dates = [
        ("c1", "2024-12-07"),
        ("c1", "2024-12-06"),
        ("c2", str(DAY)),
        ("c3", None),
    ]
    users = [
        customer(c, c, app_version="2.5.2", install_date=day)
        for c, day in install_dates
    ]
    uninstalled_user = customer("c4", "d4", app_version="2.5.0", install_date=str(DAY))
    tables.add("customer_master", *users, uninstalled_user)
    tables.add("app_uninstalls", uninstall("d4"))
    assert collect_sorted_rows(release_cutoff_split(spark, tables.path)) == [
        ("2.4.0", date(2024, 4, 29), 0, 0, 0, "0 (+0)"),
        ("2.5.0", date(2024, 10, 30), 0, 0, 0, "0 (+0)"),
        ("2.5.2", date(2024, 12, 7), 2, 1, 1, "2 (+1)"),
    ]


def test_user_on_two_listed_versions_counts_once(spark, tables):
    tables.add(
        "customer_master",
        customer("c1", "d1", app_version="2.4.1", platform="ios"),
        customer("c1", "d2", app_version="2.5.0", platform="android"),
        customer("c2", "d3", app_version="2.5.0"),
        customer("c3", None, app_version="2.5.0", platform="ios"),
        customer("c4", "d4", app_version="2.5.1", platform="ios"),
    )
    assert collect_sorted_rows(users_on_listed_versions(spark, tables.path)) == [
        (2, 1, 1)
    ]


def test_daily_adoption_uses_latest_device_version_with_lexicographic_tiebreak(
    spark, tables
):
    tables.add(
        "app_events",
        *(
            event("d1", "2.10.0"),
            event("d1", "2.5.2"),
            event("d1", None, "2024-12-15 23:59:59"),
        ),
        *(event("d2", "2.5.2", "2024-12-15 00:00:00"), event("d2", "")),
        *(event("d2", "2.4.0", "2024-12-16 00:00:00"), event(None)),
    )
    assert collect_sorted_rows(version_adoption_by_day(spark, tables.path)) == [
        (DAY, "", 1, 2, 50.0),
        (DAY, "2.5.2", 1, 2, 50.0),
        (NEXT_DAY, "2.4.0", 1, 1, 100.0),
    ]


def test_page_views_load_after_watermark_and_within_400_days(spark, tables):
    noon_ms, day_ms = 1_734_264_000_000, 86_400_000

    def page_stats_file(file_id, *views):
        elements = [
            {
                "timeRange": {"end": end},
                "totalPageStatistics": {
                    "views": {"lifeAtPageViews": {"pageViews": count}}
                },
            }
            for end, count in views
        ]
        return landed_file(file_id, "page_stats", json.dumps({"elements": elements}))

    tables.add(
        "landed_files",
        page_stats_file(
            1,
            (noon_ms - 400 * day_ms - 1, 1),
            (noon_ms - 400 * day_ms, 2),
            *[(noon_ms - day_ms, 3)] * 2,
            (None, 4),
        ),
        landed_file(2, "page_stats", ""),
        page_stats_file(3, (noon_ms - day_ms, 30), (noon_ms, "n/a")),
    )
    columns = "created_at", "life_page_views_total", "life_unique_visitors_total"
    assert collect_sorted_rows(
        page_visitors_ingest(spark, tables.path), *columns, "jobs_page_views_total"
    ) == [
        (datetime(2023, 11, 11, 12), 2, None, 0),
        (datetime(2024, 12, 14, 12), 3, None, 0),
        (NOON_DATETIME, 0, None, 0),
    ]


def test_replica_drift_distinguishes_null_from_empty_string(spark, tables):
    replica_updated_at = datetime(2024, 12, 1)
    source_updated_at = datetime(2024, 12, 14)
    update_fields = {"last_updated_at": str(source_updated_at)}
    tables.add(
        "customer_data",
        *(form_entry(n, EARLIER) for n in (1, 2, 4)),
        form_entry(1, EARLIER, request="", is_active=False, **update_fields),
        *[form_entry(2, EARLIER, **update_fields)] * 2,
        form_entry(3, str(source_updated_at)),
        form_entry(4, "2024-12-13 23:59:59"),
    )
    assert collect_sorted_rows(replica_drift(spark, tables.path)) == [
        (1, "changed", "request,is_active", replica_updated_at, source_updated_at),
        (2, "touched", None, replica_updated_at, source_updated_at),
        (3, "missing", None, None, source_updated_at),
    ]


def test_duplicate_keys_include_empty_string_but_not_null(spark, tables):
    tables.add(
        "customer_master",
        customer("c1", "", mobile_number="1", **INTERNAL_TEST_TAG),
        customer("c1", None, **INTERNAL_TEST_TAG),
        customer("C1", None, mobile_number="Deleted1", system_status="Closed"),
        customer(None, ""),
        customer(None),
    )
    assert collect_sorted_rows(master_key_audit(spark, tables.path)) == [
        ("customer_id", "c1", 2, 1, 2, False),
        ("device_id", "", 2, 1, 1, True),
        ("mobile_number", "1", 2, 2, 1, True),
    ]


def test_session_ends_only_when_gap_exceeds_idle_timeout(spark, tables):
    tables.add("lookups", lookup_row("locker_event", "Upload"))
    times = ["15 23:45:00", "16 00:15:00", "16 00:45:00.000001"]
    events = [event("d1", at=f"2024-12-{time}") for time in times]
    tables.add(
        "app_events",
        *events,
        events[1],
        {**events[0], "event_name": "Upload"},
        event(None),
    )
    start, end, next_start = (
        datetime.fromisoformat(row["event_time"]) for row in events
    )
    assert collect_sorted_rows(app_sessions(spark, tables.path)) == [
        ("d1", 1, start, end, "Upload", "open", 3, 1),
        ("d1", 2, next_start, next_start, "open", "open", 1, 0),
    ]


def test_revenue_is_attributed_to_latest_install_as_of_first_payment(spark, tables):
    customer_devices = [
        ("c1", "d1"),
        ("c1", "d2"),
        ("c2", "d2"),
        ("c3", "0000000000-000000000"),
    ]
    tables.add(
        "customer_master",
        *(customer(*row) for row in customer_devices),
        customer("c4", **INTERNAL_TEST_TAG),
    )
    tables.add(
        "app_installs",
        *(install("d1", media_source=source) for source in (None, "b", "a")),
        install("d2", "2024-03-31 23:59:59", campaign="spring"),
        install("d2", "2024-12-15 12:00:01", media_source="too late"),
        install("0000000000-000000000", EARLIER),
    )
    tables.add(
        "payment_transactions",
        *(
            payment(n, 10, user_code=code)
            for n, code in enumerate(["c1", "c2", "c3", "c4", None])
        ),
        payment(5, 10, user_code="c1", transaction_id="t0"),
        payment(6, 4, user_code="c1", transaction_id="t0", transaction_type="Debit"),
    )
    assert collect_sorted_rows(campaign_revenue_attribution(spark, tables.path)) == [
        (False, None, None, None, 1, 20, 0, 20),
        (True, "a", None, date(2024, 12, 1), 1, 10, 4, 6),
        (True, None, "spring", date(2024, 3, 1), 1, 10, 0, 10),
    ]


def test_rollout_report_sorts_versions_numerically_and_shows_failed_metric_as_na(
    spark, tables, output
):
    tables.add("lookups", lookup_row("locker_event", "open"))
    tables.add(
        "customer_master",
        customer("c1", "d1", app_version="2.10.0", discovery_booking_date=str(DAY)),
        customer("c2", "d2", app_version="2.5.2", install_date=str(DAY)),
        customer("c3", "d3", app_version="2.05.2"),
    )
    tables.add(
        "app_events", event("d1", "2.5.2", EARLIER), event("d1", "2.10.0"), event("d2")
    )
    assert collect_sorted_rows(
        release_rollout_report(spark, tables.path, output_dir=output)
    ) == [
        ("2.10.0", 1, 0, 0, 1, 1, 1, 1, 1),
        ("2.5.2", 1, 1, 1, 0, 0, 2, 1, 1),
    ]
    corrupt_parquet_files(f"{tables.path}/app_uninstalls.parquet")
    release_rollout_report(spark, tables.path, output_dir=output)
    lines = read_report_text(output, release_rollout_report).splitlines()
    assert [
        line for line in lines if line.startswith(("Version", "Users", "From up"))
    ] == [
        *("Version 2.5.2", "Users = NA", "From upgrades = 0 (+0)"),
        *("Version 2.10.0", "Users = NA", "From upgrades = 1 (+1)"),
    ]


def test_fact_load_partitions_late_rows_by_event_date_and_is_idempotent(
    spark, tables, output
):
    def run_load(**arrival_range):
        return collect_sorted_rows(
            facts_by_day_load(spark, tables.path, output_dir=output, **arrival_range)
        )

    on_time_event = event("d1", at=EARLIER)
    tables.add(
        "app_events",
        on_time_event,
        on_time_event,
        event(None, at=EARLIER, received_at=NOON),
    )
    tables.add("customer_data", form_entry(1, EARLIER))
    tables.add("payment_transactions", payment(1, 5))
    event_time = datetime(2024, 12, 1)
    expected = [
        ("app_events", event_time.date(), 3, 1, event_time, event_time, 1, 3),
        ("customer_data", event_time.date(), 1, 0, event_time, event_time, 0, 1),
        ("payment_transactions", DAY, 1, 0, NOON_DATETIME, NOON_DATETIME, 0, 3),
    ]
    assert len(run_load(last_arrival=date(2024, 12, 14))) == 2
    files_before = set(
        Path(output, "warehouse/customer_data.parquet").rglob("*.parquet")
    )
    assert run_load(first_arrival=DAY, last_arrival=DAY) == run_load() == expected
    assert (
        set(Path(output, "warehouse/customer_data.parquet").rglob("*.parquet"))
        == files_before
    )
    reports = (
        payment_report_daily(spark, data_dir)
        for data_dir in (tables.path, f"{output}/warehouse")
    )
    assert collect_sorted_rows(next(reports)) == collect_sorted_rows(next(reports))
