"""A stream's result does not depend on order, batching, stops or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from daybook.jobs import all_jobs
from daybook.runs import read_table
from daybook.sinks.daily import DailyTable
from daybook.sinks.tables import Table
from daybook.streaming.events import stream_device_versions, stream_event_counts
from daybook.streaming.forms import stream_callback_leads, stream_form_upsert
from daybook.streaming.installs import stream_daily_installs, stream_quick_uninstalls
from daybook.streaming.payments import stream_payment_totals
from daybook.streaming.sheets import stream_sheet_ingest
from tests import messy
from tests.rows import (
    customer,
    event,
    form_entry,
    install,
    landed_file,
    payment,
    post_sheet_csv,
    uninstall,
)
from tests.support import (
    Stopped,
    Tables,
    assert_matches_sql,
    collect_sorted_rows,
    corrupt_parquet_files,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
MAX_INTERRUPTIONS = 20


@pytest.fixture(scope="module")
def stopped_after_every_write(request, spark, tmp_path_factory):
    """Runs the streams file by file over shuffled rows, stopping after each write of a batch."""
    tables = Tables(tmp_path_factory.mktemp("messy"))
    messy.populate_tables(tables, seed=2)
    seen = set()

    def then_stop(write):
        def write_then_stop(table, *arguments):
            write(table, *arguments)
            batch = spark.sparkContext.getLocalProperty("streaming.sql.batchId")
            if (table._folder.path, batch) not in seen:
                seen.add((table._folder.path, batch))
                raise Stopped

        return write_then_stop

    def run_to_the_end(name):
        output = str(tmp_path_factory.mktemp(name))
        for stops in range(MAX_INTERRUPTIONS):
            try:
                result = STREAMING_JOBS[name](
                    spark, tables.path, files_per_batch=1, output_dir=output
                )
            except StreamingQueryException as error:
                assert Stopped.__name__ in str(error)
            else:
                assert_matches_sql(result, STREAMING_JOBS[name], tables.path)
                return stops
        raise AssertionError("The stream does not get past its stops.")

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "_publish", then_stop(Table._publish))
        patch.setattr(DailyTable, "append", then_stop(DailyTable.append))
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(run_to_the_end, name) for name in names}


def test_an_earlier_record_that_arrives_late_takes_over_its_transaction(
    spark, tables, output
):
    def totals():
        return collect_sorted_rows(
            stream_payment_totals(spark, tables.path, output_dir=output),
            "band",
            "revenue",
        )

    tables.add("payment_transactions", payment(5, 7000, transaction_id="t"))
    assert totals() == [("priority", Decimal(7000))]
    tables.add(
        "payment_transactions", *(payment(n, n, transaction_id="t") for n in (4, 6))
    )
    assert totals() == [("standard", Decimal(4))]


def test_an_uninstall_may_arrive_before_its_install(spark, tables, output):
    def pairs():
        return collect_sorted_rows(
            stream_quick_uninstalls(spark, tables.path, output_dir=output),
            "seconds_kept",
        )

    times = (
        "09 11:59:59",
        "09 12:00:00",
        "09 12:00:01.9",
        "10 12:00:00",
        "10 12:00:00.000001",
    )
    tables.add(
        "app_uninstalls", *(uninstall("d1", f"2024-03-{time}") for time in times)
    )
    assert pairs() == []
    tables.add("app_installs", install("d1", "2024-03-09 12:00:00"))
    assert pairs() == [(0,), (1,), (86_400,)]


def test_late_events_go_to_the_side_table_once(spark, tables, output):
    on_time = event("d1", at="2024-12-01 10:29:59", received_at="2024-12-03 10:29:59")
    late = event(
        None, at="2024-12-01 10:30:00", received_at="2024-12-03 10:30:00.000001"
    )
    tables.add("app_events", on_time, late)
    tables.add("app_events", late)
    counts = stream_event_counts(
        spark, tables.path, files_per_batch=1, output_dir=output
    )
    assert collect_sorted_rows(counts) == [
        (datetime(2024, 12, 1, 10, 0), "open", 1, 0),
        (datetime(2024, 12, 1, 10, 30), "open", 0, 1),
    ]
    assert collect_sorted_rows(
        read_table(spark, output, "late_events"), "device_id"
    ) == [(None,)]


@pytest.mark.parametrize("received_at, scans", [("2024-12-01", 2), ("2024-12-09", 3)])
def test_events_are_scanned_once_for_their_days_and_once_per_table_they_go_to(
    spark, tables, monkeypatch, received_at, scans
):
    stop, rows_read = StreamingQuery.stop, []

    def noting(query):
        rows_read.extend(progress.numInputRows for progress in query.recentProgress)
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", noting)
    events = [event("d1"), event("d2", at="2024-12-01", received_at=received_at)]
    tables.add("app_events", *events)
    stream_event_counts(spark, tables.path)
    assert sum(rows_read) == scans * len(events)


def test_odd_events_count_once_across_batches_in_any_order(spark, tables, output):
    blank = event(None, None, "2024-12-01 10:00:00", event_name="")
    late, later = (
        {**blank, "received_at": f"2024-12-{day} 00:00:00"} for day in (10, 20)
    )
    for rows in (
        [later, blank, blank],
        [],
        [late, late],
        [blank],
        [later, late, event("d1")],
    ):
        tables.add("app_events", *rows)
    counts = stream_event_counts(
        spark, tables.path, files_per_batch=1, output_dir=output
    )
    assert collect_sorted_rows(counts) == [
        (datetime(2024, 12, 1, 10), "", 1, 2),
        (datetime(2024, 12, 15, 12), "open", 1, 0),
    ]
    arrivals = collect_sorted_rows(
        read_table(spark, output, "late_events"), "received_at"
    )
    assert arrivals == [(datetime(2024, 12, 10),), (datetime(2024, 12, 20),)]


def test_posts_are_stored_once_across_a_restart_and_lost_progress(
    spark, tables, tmp_path, output
):
    append = DailyTable.append

    def append_then_stop(*arguments):
        append(*arguments)
        raise Stopped

    def ingest(folder):
        sheets = stream_sheet_ingest(spark, tables.path, output_dir=folder)
        posts = read_table(spark, folder, "live_posts")
        return collect_sorted_rows(sheets, "file_id", "posts"), collect_sorted_rows(
            posts, "file_id", "post_title"
        )

    tables.add("landed_files", landed_file(1, "post_sheet", post_sheet_csv("a", "a")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=Stopped.__name__
    ):
        patch.setattr(DailyTable, "append", append_then_stop)
        ingest(output)
    tables.add("landed_files", landed_file(2, "post_sheet", post_sheet_csv("b")))
    expected = [(1, 2), (2, 1)], [(1, "a"), (1, "a"), (2, "b")]
    assert ingest(output) == expected
    shutil.copytree(f"{output}/tables", tmp_path / "restored" / "tables")
    assert ingest(str(tmp_path / "restored")) == expected


def test_a_stream_that_lost_its_progress_neither_skips_nor_repeats(
    spark, tables, tmp_path, output
):
    tables.add("app_events", event("d1"))
    stream_event_counts(spark, tables.path, output_dir=output)
    restored = tmp_path / "restored"
    shutil.copytree(f"{output}/tables", restored / "tables")
    tables.add("app_events", event("d2"))
    counts = stream_event_counts(spark, tables.path, output_dir=str(restored))
    assert collect_sorted_rows(counts, "events") == [(2,)]


def test_a_polling_stream_picks_up_new_files_until_it_is_stopped(spark, tables, output):
    tables.add("payment_transactions", payment(1, 10))
    with ThreadPoolExecutor(1) as pool:
        settings = {"poll_interval": "1 second", "output_dir": output}
        running = pool.submit(stream_payment_totals, spark, tables.path, **settings)
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        [stream] = spark.streams.active
        try:
            stream.processAllAvailable()
            tables.add("payment_transactions", payment(2, 20))
            # The first wait may end with a poll that had listed the folder just before.
            stream.processAllAvailable()
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert collect_sorted_rows(running.result(), "payments", "revenue") == [
        (2, Decimal(30))
    ]


def lead(number, at):
    return form_entry(
        number, at, category_id=151, request="home", response=f"{number},Asha"
    )


DAILY_STREAM_ROW_FACTORIES = {
    stream_event_counts: ("app_events", lambda n, at: event(f"d{n}", at=at)),
    stream_daily_installs: ("app_installs", lambda n, at: install(f"d{n}", at)),
    stream_quick_uninstalls: ("app_installs", lambda n, at: install(f"d{n}", at)),
    stream_callback_leads: ("customer_data", lead),
    stream_payment_totals: (
        "payment_transactions",
        lambda n, at: payment(n, 5, created_at=at),
    ),
    stream_sheet_ingest: (
        "landed_files",
        lambda n, at: landed_file(n, "post_sheet", post_sheet_csv("a"), at),
    ),
}


@pytest.mark.parametrize("stream", DAILY_STREAM_ROW_FACTORIES)
def test_a_very_late_row_opens_no_day_in_between(spark, tables, output, stream):
    table, row = DAILY_STREAM_ROW_FACTORIES[stream]
    tables.add(
        "lookups", {"list_name": "callback_source", "code": "home", "sort_order": 1}
    )
    tables.add(table, row(1, "2024-03-04 12:00:00"), row(2, "2024-12-13 12:00:00"))
    stream(spark, tables.path, output_dir=output)
    earlier = corrupt_parquet_files(f"{output}/tables")
    tables.add(table, row(3, "2024-03-02 12:00:00"), row(4, "2024-12-15 12:00:00"))
    stream(spark, tables.path, output_dir=output)
    added = set(Path(output, "tables").rglob("*.parquet")) - earlier
    assert {file.parent.name[-10:] for file in added} == {"2024-03-02", "2024-12-15"}


@pytest.mark.parametrize(
    "stream, table, stored, new",
    [
        (
            stream_form_upsert,
            "customer_data",
            [form_entry(1), form_entry(1_000_000)],
            form_entry(2_000_000),
        ),
        (stream_device_versions, "app_events", [event("d1"), event("d2")], event("d3")),
    ],
)
def test_a_one_row_batch_neither_reads_nor_rewrites_other_partitions(
    spark, tables, output, stream, table, stored, new
):
    tables.add(table, *stored)
    before = set(stream(spark, tables.path, output_dir=output).inputFiles())
    corrupt_parquet_files(f"{output}/tables")
    tables.add(table, new)
    after = set(stream(spark, tables.path, output_dir=output).inputFiles())
    assert len(before) == 2 and before < after and len(after) == 3


def test_a_late_event_moves_a_device_s_first_version_back(spark, tables):
    def at(day):
        return datetime(2024, 12, day)

    def on(version, day, device="d1"):
        return event(device, version, str(at(day)))

    tables.add(
        "app_events", on("2.10.0", 9), on("2.5.2", 9), on(None, 1), on("1.0", 1, None)
    )
    tables.add("app_events", on("2.5.2", 4), on("", 2), on("2.4.0", 2), on("2.5.2", 9))
    devices = stream_device_versions(spark, tables.path, files_per_batch=1)
    assert collect_sorted_rows(devices) == [("d1", at(2), "", at(9), "2.5.2", at(4), 4)]


def test_an_older_version_of_a_form_never_replaces_a_newer_one(spark, tables):
    tables.add(
        "customer_data",
        form_entry(1, params="new"),
        form_entry(2, "2024-12-01 00:00:00", params="old"),
    )
    tables.add(
        "customer_data",
        form_entry(1, "2024-12-01 00:00:00"),
        *[form_entry(2, is_active=False)] * 2,
    )
    copy = stream_form_upsert(spark, tables.path, files_per_batch=1)
    assert collect_sorted_rows(copy, "id", "params", "is_active") == [
        (1, "new", True),
        (2, None, False),
    ]


def test_installs_count_each_untagged_device_once_per_day_and_platform(spark, tables):
    tester = customer("c2", "tagged", internal_test_tagging="")
    tables.add("customer_master", customer("c1", "tagged"), tester)
    tables.add(
        "app_installs", install("d1"), install("tagged", platform="web"), install(None)
    )
    tables.add(
        "app_installs",
        install("d1", media_source="Website"),
        install("d2", media_source="website"),
        install("d1", "2024-03-01 23:59:59", platform="ios"),
    )
    assert collect_sorted_rows(
        stream_daily_installs(spark, tables.path, files_per_batch=1)
    ) == [
        (date(2024, 3, 1), "ios", 1, 0),
        (date(2024, 12, 15), None, 2, 1),
    ]


def test_leads_leave_out_known_customers_tests_and_repeats(spark, tables):
    def request(response, **fields):
        return form_entry(
            1, **{"category_id": 151, "request": "home", "response": response, **fields}
        )

    tables.add(
        "lookups", {"list_name": "callback_source", "code": "home", "sort_order": 1}
    )
    tables.add(
        "customer_master", customer("known", customer_name="Asha"), customer("nameless")
    )
    tables.add(
        "customer_data",
        request("1,a"),
        request(",a"),
        request("2"),
        request("3,a Test"),
    )
    tables.add(
        "customer_data",
        request("1,b,c"),
        request("4,a", customer_code="known"),
        request("5,a", customer_code="nameless", is_active=False),
        request("6,a", request="unlisted"),
    )
    leads = stream_callback_leads(spark, tables.path, files_per_batch=1)
    assert collect_sorted_rows(leads) == [
        (date(2024, 12, 15), "home", mobile) for mobile in ("", "1", "5")
    ]
