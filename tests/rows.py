"""Test row factories with overridable defaults, dated 2024-12-15."""

import json

from daybook.sources.csv_feeds import POST_SHEET

NOON = "2024-12-15 12:00:00"


def customer(customer_id, device_id=None, **fields):
    return {
        "customer_id": customer_id,
        "device_id": device_id,
        "system_status": "Live",
        **fields,
    }


def install(device_id, at=NOON, **fields):
    defaults = {"install_time": at, "install_date": at[:10], "received_at": at}
    return {"device_id": device_id, **defaults, **fields}


def uninstall(device_id, at=NOON):
    return {"device_id": device_id, "event_time": at, "event_date": at[:10]}


def event(device_id, app_version="2.5.2", at=NOON, **fields):
    defaults = {"event_name": "open", "event_time": at, "received_at": at}
    return {"device_id": device_id, "app_version": app_version, **defaults, **fields}


def form_entry(entry_id, at=NOON, **fields):
    return {
        "id": entry_id,
        "is_active": True,
        "created_at": at,
        "last_updated_at": at,
        **fields,
    }


def payment(payment_id, amount, **fields):
    defaults = {
        "transaction_id": f"t{payment_id}",
        "transaction_type": "Credit",
        "payment_status": "COMPLETED",
        "current_cycle": 0,
        "is_active": True,
        "is_success": True,
        "created_at": NOON,
    }
    return {"payment_id": payment_id, "amount": amount, **defaults, **fields}


def landed_file(file_id, feed, body, at=NOON, **fields):
    defaults = {
        "account_id": 1,
        "filename": f"{feed}/1/{file_id}",
        "file_size": 1,
        "file_updated": at,
    }
    return {"file_id": file_id, "feed": feed, "body": body, **defaults, **fields}


def search_report(spend="1.00"):
    daily_metrics = {
        "date": "2024-12-14",
        "impressions": 5,
        "localSpend": {"amount": spend},
    }
    row = {
        "metadata": {"campaignId": 1, "campaignName": "brand"},
        "granularity": [daily_metrics],
    }
    return json.dumps({"data": {"reportingDataResponse": {"row": [row]}}})


def post_sheet_csv(*titles):
    posts = [f"{title},link,,12/01/2024,10,,2,0.5" for title in titles]
    return "\n".join(["banner", POST_SHEET.header, *posts])
