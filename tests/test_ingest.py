"""Loading landed files: reruns, stopped runs, unreadable files and landing folders."""

import csv
import io
import json
import os
import random
from datetime import date, datetime, timezone

import pytest

from daybook.plans.ingest.ads import search_ads_ingest, social_campaign_ingest
from daybook.plans.ingest.pages import (
    company_page_loads,
    follower_breakdown_refresh,
    follower_gains_ingest,
)
from daybook.plans.ingest.sheets import post_sheet_ingest
from daybook.plans.ingest.validation import landed_file_validation
from daybook.runs import read_table
from daybook.sources.csv_feeds import CsvFeed
from daybook.sources.json_feeds import FOLLOWER_DIMENSIONS
from tests.rows import NOON, landed_file, search_report, post_sheet_csv
from tests.support import (
    create_dataframe,
    sort_rows,
    read_journal_entries,
    collect_sorted_rows,
    interrupt_at_write,
)

NEXT_DAY = "2024-12-16 12:00:00"


def to_epoch_seconds(timestamp):
    return int(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
    )


def follower_gains_json(**gains_by_day):
    elements = [
        {
            "followerGains": {"organicFollowerGain": gain},
            "timeRange": {"end": to_epoch_seconds(f"2024-12-{day[-2:]}") * 1000},
        }
        for day, gain in gains_by_day.items()
    ]
    return json.dumps({"elements": elements})


@pytest.fixture
def drop_file(tmp_path):
    def write_file(name, body, modified_at=NOON):
        path = tmp_path / "landing zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (to_epoch_seconds(modified_at),) * 2)
        return str(tmp_path / "landing zone")

    return write_file


def test_reload_overwrites_only_the_requested_date(spark, tables, output):
    def load(day):
        df = search_ads_ingest(
            spark, tables.path, landing_dates=[date(2024, 12, day)], output_dir=output
        )
        return [spend for (spend,) in collect_sorted_rows(df, "total_spend")]

    tables.add(
        "landed_files",
        landed_file(1, "ad_report", search_report("1")),
        landed_file(3, "ad_report", search_report("3"), NEXT_DAY),
    )
    assert load(15) == [1]
    assert load(16) == load(16) == [1, 3]
    tables.add("landed_files", landed_file(2, "ad_report", search_report("2")))
    assert load(15) == [2, 3]


def test_reports_unreadable_latest_file_and_falls_back_to_previous(
    spark, tables, output
):
    # The second body is intentionally truncated.
    bodies = [search_report("1"), search_report("2")[:-5]]
    tables.add(
        "landed_files",
        *(landed_file(n, "ad_report", body) for n, body in enumerate(bodies)),
    )
    df = search_ads_ingest(spark, tables.path, output_dir=output)
    assert collect_sorted_rows(df, "total_spend") == [(1.0,)]
    assert read_journal_entries(output, "unreadable files") == [
        {"feed": "ad_report", "files": 1}
    ]
    unreadable_df = read_table(spark, output, "unreadable/ad_report")
    assert collect_sorted_rows(unreadable_df, "file_id", "verdict") == [
        (1, "malformed")
    ]


def test_type_mismatch_does_not_affect_other_fields(spark, tables):
    metrics = {
        "pivotValues": ["urn:campaign:5"],
        "dateRange": "yesterday",
        "impressions": {"total": 3},
        "clicks": 2,
        "costInLocalCurrency": "0.05",
    }
    tables.add(
        "landed_files",
        landed_file(1, "ad_analytics", json.dumps({"elements": [7, None, metrics]})),
        landed_file(
            2,
            "ad_campaigns",
            json.dumps({"elements": [{"id": 5, "name": "n", "unitCost": []}]}),
        ),
    )
    df = social_campaign_ingest(spark, tables.path)
    columns = ("campaign_name", "report_date", "impressions", "clicks", "cpc", "cpm")
    assert collect_sorted_rows(df, *columns) == [("n", None, None, 2, 0.02, None)]


def test_duplicate_json_key_uses_last_value(spark, tables):
    body = search_report("1").replace('"amount": "1"', '"amount": "1", "amount": "2"')
    tables.add("landed_files", landed_file(1, "ad_report", body))
    assert collect_sorted_rows(
        search_ads_ingest(spark, tables.path), "impressions", "total_spend"
    ) == [(5, 2)]
    assert collect_sorted_rows(
        landed_file_validation(spark, tables.path), "verdict", "records"
    ) == [("ok", 1)]


def test_incremental_load_appends_only_newer_dates(spark, tables, output):
    def load():
        df = follower_gains_ingest(spark, tables.path, output_dir=output)
        return [
            (day.day, gain)
            for day, gain in collect_sorted_rows(df, "created_at", "total_followers")
        ]

    tables.add(
        "landed_files",
        landed_file(1, "followers", follower_gains_json(on_10=1, on_12=2)),
    )
    interrupt_at_write(2, load)
    assert load() == [(10, 1), (12, 2)]
    tables.add(
        "landed_files",
        landed_file(2, "followers", follower_gains_json(on_11=9, on_12=9, on_13=3)),
    )
    assert load() == load() == [(10, 1), (12, 2), (13, 3)]
    counts = [
        (entry["rows"], entry["total_rows"])
        for entry in read_journal_entries(output, "appended")
    ]
    assert counts == [(2, 2), (1, 3), (0, 3)]


def test_one_entry_point_runs_all_page_loads(spark, sample_data, output):
    summary = company_page_loads(spark, str(sample_data / "sf0.001"), output_dir=output)
    stored_rows = dict(collect_sorted_rows(summary, "load", "stored_rows"))
    assert len(stored_rows) == 3 and all(stored_rows.values())
    replaced = {
        entry["table"]: entry["rows"]
        for entry in read_journal_entries(output, "replaced")
    }
    assert replaced.keys() == {f"followers_by_{name}" for name in FOLLOWER_DIMENSIONS}
    assert sum(replaced.values()) == stored_rows["follower_breakdown_refresh"]


def test_failed_extract_preserves_existing_page_breakdown(spark, tables, output):
    def make_response(followers):
        entry = {"geo": "north", "followerCounts": {"organicFollowerCount": followers}}
        return json.dumps({"elements": [{"followerCountsByGeo": [entry]}]})

    def refresh(day):
        stored_df = follower_breakdown_refresh(
            spark, tables.path, landing_dates=[date(2024, 12, day)], output_dir=output
        )
        return collect_sorted_rows(stored_df, "account_id", "total_followers")

    tables.add(
        "landed_files",
        landed_file(1, "follower_dims", make_response(10)),
        landed_file(2, "follower_dims", make_response(20), account_id=2),
        landed_file(3, "follower_dims", make_response(11), NEXT_DAY),
        landed_file(4, "follower_dims", None, NEXT_DAY, account_id=2),
    )
    assert refresh(15) == [(1, 10), (2, 20)]
    assert refresh(16) == [(1, 11), (2, 20)]


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_interrupted_sheet_load_is_retried_without_duplicates(
    spark, tables, output, stopped_write
):
    def load():
        return collect_sorted_rows(
            post_sheet_ingest(spark, tables.path, output_dir=output), "post_title"
        )

    tables.add("landed_files", landed_file(1, "post_sheet", post_sheet_csv("a")))
    load()
    tables.add(
        "landed_files", landed_file(2, "post_sheet", post_sheet_csv("b", " "), NEXT_DAY)
    )
    interrupt_at_write(stopped_write, load)
    assert load() == load() == [("a",), ("b",), ("vote",)]
    assert read_table(spark, output, "post_sheet_manifest").count() == 2


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_python_csv_writer_output_round_trips(spark, quoting):
    rng, body = random.Random(0), io.StringIO()
    chars = ["a", ",", '"', "\\", " ", "\t", "#", "'", "\x00", "🙂"]
    cells = ["".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(15_000)]
    rows = list(zip(cells[0::3], cells[1::3], cells[2::3]))
    csv.writer(body, quoting=quoting).writerows(rows)

    files = create_dataframe(
        spark, [("any", "a,b,c\n" + body.getvalue())], "feed string, body string"
    )
    parsed_df = CsvFeed("any", "a,b,c").rows(files)
    assert collect_sorted_rows(parsed_df) == sort_rows(
        [cell or None for cell in row] for row in rows
    )


def test_sheets_load_from_landing_dir(spark, drop_file, output):
    def load(directory, day):
        posts = post_sheet_ingest(
            spark,
            "unused",
            run_dates=[date(2024, 12, day)],
            landing_dir=directory,
            output_dir=output,
        )
        return collect_sorted_rows(posts, "account_id", "post_title")

    drop_file("content 1.csv", post_sheet_csv("é"))
    drop_file("followers/7/pull.json", "{}")
    landing_dir = drop_file("post_sheet/7/content.csv", post_sheet_csv("x"))
    assert load(landing_dir, 15) == [(0, "é"), (7, "x")]
    drop_file("post_sheet/7/content.csv", post_sheet_csv("y"), NEXT_DAY)
    assert load(landing_dir, 16) == [(0, "é"), (7, "x"), (7, "y")]


def test_json_feeds_load_and_validate_from_landing_dir(spark, drop_file):
    drop_file("ad_report/7/first.json", search_report("1"), "2024-12-15 03:00:00")
    drop_file("ad_report/7/again.json", search_report("2"), "2024-12-15 04:00:00")
    landing_dir = drop_file("ad_report/7/failed.json", "\n", "2024-12-15 05:00:00")
    df = search_ads_ingest(spark, "unused", landing_dir=landing_dir)
    assert collect_sorted_rows(df, "account_id", "total_spend") == [(7, 2.0)]
    verdicts = landed_file_validation(spark, "unused", landing_dir=landing_dir)
    assert collect_sorted_rows(verdicts, "verdict") == [("empty",), ("ok",), ("ok",)]


def test_incremental_validation_matches_full_run(spark, tables, tmp_path):
    days = [date(2024, 12, day) for day in (14, 15)]
    bodies = [(day, body) for day in days for body in ('{"elements":[]}', "")]
    files = [
        landed_file(n, "followers", body, f"{day} 03:00:00", filename="f")
        for n, (day, body) in enumerate(bodies)
    ]
    tables.add("landed_files", *files)
    full_dir = str(tmp_path / "whole")
    daily_dir = str(tmp_path / "daily")
    landed_file_validation(spark, tables.path, output_dir=full_dir)
    for day in [*days, days[0]]:
        verdicts = landed_file_validation(
            spark, tables.path, landing_dates=[day], output_dir=daily_dir
        )
    assert collect_sorted_rows(verdicts.filter("redelivery"), "file_id") == [(2,)]
    for table, row_count in (("file_verdicts", 4), ("quarantine", 2)):
        rows = collect_sorted_rows(read_table(spark, daily_dir, table))
        assert (
            rows == collect_sorted_rows(read_table(spark, full_dir, table))
            and len(rows) == row_count
        )


def test_json_with_trailing_text_is_always_malformed(spark, tables):
    tables.add(
        "landed_files",
        landed_file(1, "followers", '{"elements":[]},"daybook:end-of-document"'),
    )
    assert collect_sorted_rows(
        landed_file_validation(spark, tables.path), "verdict"
    ) == [("malformed",)]


def test_integer_metrics_load_in_any_notation(spark, tables):
    metrics = '"impressions": 1e3, "installs": "7.0", "taps": 2.5'
    tables.add(
        "landed_files",
        landed_file(
            1, "ad_report", search_report().replace('"impressions": 5', metrics)
        ),
    )
    df = search_ads_ingest(spark, tables.path)
    assert collect_sorted_rows(df, "impressions", "installs", "clicks") == [
        (1000, 7, 0)
    ]


def test_invalid_files_are_quarantined_with_their_bodies(spark, tables, output):
    # The last three bodies simulate failed API responses.
    bodies = [
        '{"elements":[1,{}]}',
        '{"elements":[1,{}]}',
        " ",
        "<html>",
        '{"Elements":[]}',
    ]
    files = [
        landed_file(n, "followers", body, filename="same")
        for n, body in enumerate(bodies)
    ]
    tables.add("landed_files", *files)
    verdicts = landed_file_validation(spark, tables.path, output_dir=output)
    valid_df = verdicts.filter("verdict = 'ok'")
    assert collect_sorted_rows(valid_df, "records", "redelivery") == [
        (2, False),
        (2, True),
    ]
    assert collect_sorted_rows(
        read_table(spark, output, "quarantine"), "verdict", "body"
    ) == list(zip(("empty", "malformed", "no_payload"), bodies[2:]))
