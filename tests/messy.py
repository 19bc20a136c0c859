"""Generate a small warehouse of synthetic test data that is dense in edge cases.

Values are drawn from small pools, so duplicate keys, conflicting rows and tied or boundary
timestamps are far more common than in real data. Keys are skewed: the hot key of each pool
accounts for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from daybook.plans.definitions.customers import PLACEHOLDER_DEVICE
from daybook.sources.csv_feeds import (
    POLICY_EVALUATION,
    POST_SHEET,
    SCORE_MASTER,
    TERM_PLANS,
)
from daybook.sources.json_feeds import FOLLOWER_DIMENSIONS, PAGE_VIEW_KEYS
from tests.support import Tables

DAYS = [
    *(
        "2024-02-29",
        "2024-03-10",
        "2024-09-20",
        "2024-10-01",
        "2024-10-31",
        "2024-11-03",
    ),
    *(
        "2024-11-30",
        "2024-12-01",
        "2024-12-11",
        "2024-12-12",
        "2024-12-13",
        "2024-12-14",
    ),
    *["2024-12-15"] * 6,
    *("2024-12-16", "2025-01-02"),
]
# Covers midnight, a time in the DST gap, the report's run time, and midnight in India.
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "04:00:00",
    "18:29:59.999999",
    "18:30:00",
    "23:59:59.999999",
]
VERSIONS = ["2.5.2"] * 4 + [
    "2.4.0",
    "2.4.1",
    "2.5.0",
    "2.5.1",
    "2.10.0",
    "",
    "2.05.0",
    "3.0.0\n",
]
STATUSES = [
    "Completed",
    "Completed",
    "completed",
    "No Show",
    "Not attended",
    "Not Interested",
]
SOURCES = [
    "Website",
    "Website-to-App",
    "Landing_Page",
    "website",
    "referral",
    "x' OR '1'='1",
]
CAMPAIGNS = [
    "home_button",
    "home_banner",
    "home_v2_button",
    "home_button ",
    "spring",
    "autumn",
]
PLATFORMS = ["ios", "android", "iOS"]
EMAILS = [
    "a@example.org",
    "A@example.org",
    "desk@example.org",
    "own@example.org",
    "x@example.org",
]
EDGE_CASE_STRINGS = ["", " ", "NULL", "None", 'a "b", c', "x\r\ny\\", "\\N", "₹ 🙂"]
INVALID_RESPONSES = [
    None,
    "",
    " \n",
    "<html></html>",
    '{"elements":[',
    '{"status":429}',
    "[]",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, probability=0.85):
        return self.choice(values) if self.random() < probability else None

    def key(self, hot_key, prefix, cardinality):
        if self.random() < 1 / 3:
            return hot_key
        return self.maybe([f"{prefix}{self.randrange(cardinality)}"], 0.95)

    def device(self):
        return self.key(self.choice(["d0", PLACEHOLDER_DEVICE]), "d", 150)

    def customer(self):
        return self.key("c0", "c", 120)

    def mobile(self):
        return self.key("900", self.choice(["9", "9", "Deleted9"]), 150)

    def time(self):
        return f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}"

    def later(self, timestamp):
        delay = timedelta(hours=self.choice([0, 1, 48, 48.001, 100]))
        return datetime.fromisoformat(timestamp) + delay

    def several(self, make_item, most=3):
        return [make_item() for _ in range(self.randrange(most + 1))]

    def sparse(self, **fields):
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def figure(self):
        return self.choice([0, 1, 8, 40, 200, -3, "n/a", None])

    def money(self):
        return self.choice(["0", "0.2", "1.00", "2.01", "12.345", "n/a"])


def populate_tables(warehouse: Tables, seed: int) -> None:
    """Populate every table, splitting random rows across files and adding duplicates if allowed."""
    dice = _RandomDataGenerator(seed)

    def write_table(table_name, make_row, row_count, add_duplicates=True):
        rows = [make_row(dice, number) for number in range(row_count)]
        rows += dice.sample(rows, row_count // 10) if add_duplicates else []
        dice.shuffle(rows)
        for part in range(3):
            warehouse.add(table_name, *rows[part::3])

    write_table("app_events", _make_event, 400)
    write_table("app_installs", _make_install, 300)
    write_table("app_uninstalls", _make_uninstall, 60)
    write_table("customer_master", _make_master_row, 300)
    write_table("customer_data", _make_form_version, 600)
    write_table("email_log", _make_email, 80)
    write_table("customer_profile", _make_profile, 40, add_duplicates=False)
    write_table("payment_transactions", _make_payment, 400, add_duplicates=False)
    write_table("calendar_bookings", _make_booking, 150, add_duplicates=False)
    write_table("document_uploads", _make_upload, 80, add_duplicates=False)
    write_table("landed_files", _make_landed_file, 300, add_duplicates=False)
    warehouse.add("lookups", *_lookup_rows())


def _make_attribution(dice):
    return {"media_source": dice.maybe(SOURCES), "campaign": dice.maybe(CAMPAIGNS)}


def _make_event(dice, _):
    event_time = dice.time()
    return {
        "device_id": dice.device(),
        "event_time": event_time,
        "event_name": dice.choice(["open", "OPEN", "locker_tap", "locker_view", ""]),
        "app_version": dice.maybe(VERSIONS),
        "flow": dice.maybe(["A", "B", "B", "b", ""]),
        "received_at": dice.later(event_time),
    }


def _make_install(dice, _):
    install_time = dice.time()
    return {
        "device_id": dice.device(),
        "install_time": install_time,
        "install_date": dice.choice(
            [install_time[:10], install_time[:10], dice.choice(DAYS)]
        ),
        "platform": dice.maybe(PLATFORMS),
        "received_at": dice.later(dice.time()),
        **_make_attribution(dice),
    }


def _make_uninstall(dice, _):
    return {
        "device_id": dice.device(),
        "customer_user_id": dice.customer(),
        "event_time": dice.time(),
        "event_date": dice.choice(DAYS),
        **_make_attribution(dice),
    }


def _make_master_row(dice, _):
    date_columns = """install_date registration_date agreement_signed_date discovery_booking_date
        discovery_appointment_date plan_appointment_date plan_ready_date plan_sent_date
        quarterly_meeting_date latest_quarterly_date"""
    status_columns = """discovery_meeting_status plan_meeting_status quarterly_meeting_status
        latest_quarterly_status"""
    return {
        "customer_id": dice.customer(),
        "device_id": dice.device(),
        "customer_name": dice.maybe(["Ann", ""]),
        "mobile_number": dice.choice([dice.mobile()] * 8 + ["", "Deleted"]),
        "member_id": dice.maybe(["m1", "", "DEMO"]),
        "app_version": dice.maybe(VERSIONS),
        "platform": dice.maybe(PLATFORMS),
        "system_status": dice.maybe(["Live"] * 8 + ["live"], 0.95),
        "internal_test_tagging": dice.maybe(["", "qa"], 0.15),
        "score_completed_at": dice.maybe([dice.time()]),
        "meeting_remark": dice.maybe(["Cancelled", "cancelled"]),
        "assets_advised": dice.maybe([1000.5, -2.25, 7.0, float("nan"), float("inf")]),
        "income_lac": dice.maybe([2.5, 10.0, -4.0, float("nan"), float("-inf")]),
        "age": dice.maybe([20, 31, 64, -1]),
        **{name: dice.maybe(DAYS) for name in date_columns.split()},
        **{name: dice.maybe(STATUSES) for name in status_columns.split()},
        **_make_attribution(dice),
    }


def _make_form_version(dice, number):
    category = dice.maybe([151, 151, 151, 57, 59, 64, 88, 88, 134, 12], 0.95)
    mobile = dice.choice([dice.mobile() or "", ""])
    responses_by_category = {
        151: [f"{mobile},{name}" for name in ("Ann", "", "Bo,test", "a Test", "tEst")]
        + [mobile],
        88: [
            "{'amount': '12.5', 'start': {'year': 2025, 'month': 3, 'day': 9}}",
            '{"start": {"day": 30, "month": 2, "year": 2025}, "amount": 12345678.5}',
            "{'amount': '1,200', 'start': 'soon'}",
            "{'start': 5, 'amount': '3'}",
            *("{'Amount': '1'}", "{}", "{'amount': '1'", "{} {}", "[{}]", "nan"),
        ],
    }
    # Give each of an id's three versions a distinct time of day so last_updated_at never ties.
    update_time = ("00:00:00", "12:00:00.5", "23:59:59.999999")[number % 3]
    return {
        "id": number // 3,
        "customer_code": dice.choice([dice.customer()] * 4 + ["GUEST"]),
        "category_id": category,
        "request": dice.maybe(
            ["Website - Adoption", "Website - ITR", "Footer", "Unlisted"]
        ),
        "response": dice.maybe(responses_by_category.get(category, EDGE_CASE_STRINGS)),
        "params": dice.maybe(["3", "03", f"link-{number}"]),
        "is_active": dice.maybe([True, True, False]),
        "created_at": dice.time(),
        "last_updated_at": f"{dice.choice(DAYS)} {update_time}",
    }


def _make_email(dice, _):
    return {
        "email": dice.maybe(EMAILS),
        "subject": dice.maybe(
            ["Important: Welcome aboard!", "Re: Important: Welcome", "Hello"]
        ),
        "log_type": dice.maybe(["Response"] * 4 + ["Request"]),
        "delivery_status": dice.maybe(
            ["sent", "sent", "opened", "bounced", "bounced", "Sent"]
        ),
        "created_at": dice.choice(["2024-12-01 10:00:00", "2024-12-02 10:00:00"]),
    }


def _make_profile(dice, number):
    def make_verified_details():
        entry = {
            "dob": dice.maybe([date(1990, 1, 1), date(1991, 2, 2)]),
            "nationality": dice.maybe(["IN"]),
            "resident_status": dice.maybe(["Resident", ""], 0.6),
            "is_active": dice.maybe([True, True, False]),
        }
        return dice.maybe([entry])

    def make_address():
        entry = {
            "address_type": dice.maybe(
                ["correspondence", "correspondence - KRA", "permanent"]
            ),
            "address_line_1": dice.maybe(EDGE_CASE_STRINGS),
            "address_proof": dice.maybe(
                ["via E-KYC", "Voter ID", "Voters Identity", "Passport"]
            ),
            "address_proof_date": dice.maybe(["last May"]),
            "is_active": dice.maybe([True, True, False]),
        }
        return dice.maybe([entry])

    return {
        "profile_id": number,
        "user_code": dice.customer() or "",
        "member_id": dice.maybe(["m1", "m2", " ", ""]),
        "pan_name": dice.maybe(["Ann"]),
        "mobile_number": dice.choice([dice.mobile(), "91", "92"]),
        "email": dice.maybe([*EMAILS, "none@example.org"]),
        "occupation": dice.maybe(EDGE_CASE_STRINGS),
        "remarks": dice.maybe(EDGE_CASE_STRINGS),
        "created_at": dice.time(),
        "verified_details": dice.maybe([dice.several(make_verified_details)]),
        "addresses": dice.maybe([dice.several(make_address)]),
        "alert_counts": dice.maybe([dice.several(lambda: dice.maybe([0, 1]), 2)]),
    }


def _make_payment(dice, number):
    merchant_id = f"m-{dice.randrange(20)}"
    return {
        "payment_id": number,
        "user_code": dice.customer(),
        "transaction_id": dice.key("t0", "t", 150),
        "merchant_transaction_id": dice.maybe(
            [merchant_id, f"REF-{merchant_id}", "REF", "REF-"]
        ),
        "amount": dice.maybe(
            ["5999.99", "6000", "6000.01", "7000", "100", "0", "-5"], 0.95
        ),
        "gateway": dice.maybe(["Card", "App Wallet", "wallet"]),
        "transaction_type": dice.maybe(["Credit", "Credit", "Debit"], 0.95),
        "payment_status": dice.maybe(["COMPLETED"] * 9 + ["Completed"], 0.95),
        "narration": dice.maybe(EDGE_CASE_STRINGS),
        "invoice_doc_link": dice.maybe(["i1", "i2", "i3", ""]),
        "current_cycle": dice.maybe([0, 2, 10]),
        "is_active": dice.maybe([True] * 9 + [False], 0.95),
        "is_success": dice.maybe([True] * 9 + [False], 0.95),
        "created_at": dice.time(),
    }


def _make_booking(dice, number):
    return {
        "booking_id": number,
        "meeting_scheduled_by": dice.customer(),
        "meeting_name": dice.maybe(["Plan", "Plan", "plan"]),
        "created_at": dice.time(),
        "start_time": dice.maybe([dice.time()]),
        "is_cancelled": dice.maybe([False, False, False, True]),
        "is_rescheduled": dice.maybe([False, False, False, True]),
    }


def _make_upload(dice, number):
    return {
        "upload_id": number,
        "user_code": dice.customer(),
        "uploader_role": dice.maybe(["User", "SYSTEM", "fc", "user via FC", ""]),
        "is_shared": dice.maybe([True, False]),
        "file_name": dice.maybe(EDGE_CASE_STRINGS),
        "created_at": dice.time(),
    }


def _make_landed_file(dice, number):
    feed, make_body = dice.choice(list(_BODY_GENERATORS.items()))
    account_id = dice.choice([1, 1, 2])
    return {
        "file_id": number,
        "account_id": account_id,
        "feed": feed,
        "filename": f"{feed}/{account_id}/{dice.choice('abB')}",
        "file_size": dice.randrange(100),
        "file_updated": f"2024-12-{dice.randint(14, 16)} {dice.choice(TIMES_OF_DAY)}",
        "body": (
            dice.choice(INVALID_RESPONSES) if dice.random() < 0.2 else make_body(dice)
        ),
    }


def _elements_payload_factory(make_element):
    return lambda dice: json.dumps(
        {"elements": dice.several(lambda: make_element(dice), 6)}
    )


def _make_campaign(dice):
    return dice.sparse(
        id=dice.randint(1, 2),
        name=dice.choice(CAMPAIGNS),
        costType="CPC",
        status="ACTIVE",
        unitCost=dice.choice([{"amount": dice.money()}, "free"]),
    )


def _make_ad_metrics(dice):
    start = dice.sparse(
        year=2024, month=dice.choice([12, 12, 11]), day=dice.choice([15, 15, 31])
    )
    return dice.sparse(
        pivotValues=[f"urn:campaign:{dice.randint(1, 3)}", "urn:company:7"][
            : dice.randint(1, 2)
        ],
        dateRange={"start": start},
        impressions=dice.figure(),
        clicks=dice.figure(),
        companyPageClicks=dice.figure(),
        costInLocalCurrency=dice.money(),
        conversionValueInLocalCurrency=dice.money(),
    )


def _make_ad_report(dice):
    def make_metrics():
        return dice.sparse(
            date=dice.choice(["2024-12-15", "2024-12-14", "2024-02-30"]),
            impressions=dice.figure(),
            taps=dice.figure(),
            ttr=dice.choice([0.125, 0, 1e-05]),
            localSpend={"amount": dice.money()},
            avgCPA=dice.maybe([{"amount": dice.money()}]),
        )

    def make_row():
        status = dice.choice(["ENABLED", "PAUSED", "paused"])
        return dice.sparse(
            metadata=dice.sparse(
                campaignId=7, campaignName=dice.maybe(CAMPAIGNS), campaignStatus=status
            ),
            granularity=dice.several(make_metrics),
            total=dice.maybe([make_metrics()], 0.5),
        )

    return json.dumps(
        {"data": {"reportingDataResponse": {"row": dice.several(make_row, 6)}}}
    )


def _make_time_range(dice):
    end_times = ["2023-11-10", "2023-11-11", "2024-11-03 05:30", *DAYS[7:13]]
    end_time = datetime.fromisoformat(dice.choice(end_times)).replace(
        tzinfo=timezone.utc
    )
    return dice.sparse(end=int(end_time.timestamp()) * 1000)


def _make_daily_follower_stats(dice):
    gains = dice.sparse(
        organicFollowerGain=dice.figure(), paidFollowerGain=dice.choice([0, 1])
    )
    return dice.sparse(followerGains=gains, timeRange=_make_time_range(dice))


def _make_daily_page_stats(dice):
    views = {
        key: dice.sparse(pageViews=dice.figure(), uniquePageViews=dice.figure())
        for keys in PAGE_VIEW_KEYS.values()
        for key in keys.values()
    }
    statistics = {"views": dice.sparse(**views)}
    return dice.sparse(totalPageStatistics=statistics, timeRange=_make_time_range(dice))


def _follower_breakdown(dice):
    def make_entries(code):
        return dice.several(
            lambda: dice.sparse(
                **{code: dice.choice(["g1", "g2", "g3"])},
                followerCounts={"organicFollowerCount": dice.choice([5, 5, 9, "n/a"])},
            ),
            most=5,
        )

    return dice.sparse(
        **{field: make_entries(code) for field, code in FOLLOWER_DIMENSIONS.values()}
    )


def _make_csv_generator(feed, make_line):
    def make_body(dice):
        header = dice.choice([feed.header] * 5 + ["Something,Else"])
        lines = [*["banner"] * feed.banner_lines, header]
        lines += dice.several(lambda: dice.choice([make_line(dice)] * 5 + ["", " "]), 8)
        return dice.choice(["\n", "\r\n"]).join(lines) + dice.choice(["", "\n"])

    return make_body


def _post_line(dice):
    title = dice.choice(["Hi", '"a, ""b"""', "", '""', "  ", " x ", "#1"])
    day = dice.choice(["12/15/2024", "02/29/2024", "02/30/2024", "1/2/2024", ""])
    cells = [
        title,
        "link",
        "",
        day,
        dice.choice(["12", "1.5", "", "n/a"]),
        "",
        "3",
        "0.5",
        "extra",
    ]
    return ",".join(cells[: dice.choice([2, 8, 8, 9])])


def _score_line(dice):
    timestamp = dice.choice(
        [dice.time()[:19]] * 4 + ["", "2024-12-15", "2024-02-30 10:00:00"]
    )
    return f"{dice.mobile() or ''},{timestamp},low"


def _export_line(dice):
    return ",".join(dice.several(lambda: dice.choice(["1", "", '"a,b"', " é "]), 6))


_BODY_GENERATORS = {
    "ad_campaigns": _elements_payload_factory(_make_campaign),
    "ad_analytics": _elements_payload_factory(_make_ad_metrics),
    "ad_report": _make_ad_report,
    "followers": _elements_payload_factory(_make_daily_follower_stats),
    "page_stats": _elements_payload_factory(_make_daily_page_stats),
    "follower_dims": _elements_payload_factory(_follower_breakdown),
    "post_sheet": _make_csv_generator(POST_SHEET, _post_line),
    "score_master": _make_csv_generator(SCORE_MASTER, _score_line),
    "policy_evaluation": _make_csv_generator(POLICY_EVALUATION, _export_line),
    "term_plans": _make_csv_generator(TERM_PLANS, _export_line),
}


def _lookup_rows():
    lookups = {
        "callback_source": {
            "Website - Adoption": "Home",
            "Website - ITR": None,
            "Idle": "Idle",
        },
        "locker_event": {"locker_tap": None, "locker_view": None},
        "plan_meeting": {"Plan": None},
        "test_contact": {"91": "Staff", "92": None},
        "excluded_member": {"DEMO": None},
        "email_remap": {
            "desk@example.org": "own@example.org",
            "own@example.org": "far@example.org",
            "x@example.org": None,
        },
        "seniority": {"g1": "Zed", "g2": None},
        "geo": {"g1": "Same", "g2": "Same"},
    }
    return [
        {"list_name": name, "code": code, "caption": caption, "sort_order": position}
        for name, entries in lookups.items()
        for position, (code, caption) in enumerate(entries.items())
    ]
