"""Table replication: failure handling, reruns, restart recovery and output file contents."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.plans.replication import transfers
from daybook.plans.replication.appends import (
    events_high_water_append,
    uploads_daily_append,
)
from daybook.plans.replication.facts import FACT_TABLES, facts_by_day_load
from daybook.plans.replication.refresh import (
    replicate_allowlisted,
    replicate_full_refresh,
    serving_store_load,
    weekly_text_refresh,
)
from daybook.plans.replication.upserts import customer_data_upsert, upsert_catch_up
from daybook.runs import read_table
from daybook.sinks.daily import DailyTable
from daybook.sinks.tables import RowCountMismatch
from daybook.sources.csv_feeds import SCORE_MASTER, TERM_PLANS
from daybook.sources.warehouse import Warehouse
from tests.rows import NOON, event, form_entry, landed_file, payment
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_physical_plan,
    read_journal_entries,
    collect_sorted_rows,
    corrupt_parquet_files,
    interrupt_at_write,
)


def on(day):
    return f"2024-12-{day} 12:00:00"


def test_failed_table_refresh_preserves_rows_and_does_not_block_others(
    spark, tables, output
):
    def run_refresh():
        table_names = ["email_log", "payment_transactions"]
        audit_df = replicate_full_refresh(
            spark, tables.path, tables=table_names, output_dir=output
        )
        return set(collect_sorted_rows(audit_df, "table_name", "row_count", "loaded"))

    tables.add("email_log", {"created_at": NOON})
    assert run_refresh() == {("email_log", 1, True), ("payment_transactions", 0, True)}

    tables.add("payment_transactions", payment(1, 5))
    # Deliberately add a corrupt Parquet file.
    tables.next_file("email_log").write_text("not parquet")
    assert run_refresh() == {
        ("email_log", None, False),
        ("payment_transactions", 1, True),
    }
    assert read_table(spark, output, "email_log").count() == 1
    assert read_journal_entries(output, "fewer tables loaded than expected") == [
        {"missing": ["email_log"]}
    ]


def test_replicates_only_allowlisted_tables(spark, tables, output):
    tables.add(
        "landed_files",
        landed_file(1, "term_plans", TERM_PLANS.header),
        landed_file(2, "score_master", SCORE_MASTER.header + "\n1,,"),
        landed_file(3, "policy_evaluation", "Wrong,Header\n1,2"),
    )
    audit_df = replicate_allowlisted(spark, tables.path, output_dir=output)
    assert set(collect_sorted_rows(audit_df, "table_name", "row_count", "loaded")) == {
        ("term_plans", 0, True),
        ("policy_evaluation", None, False),
        ("rider_terms", None, False),
    }
    assert [table_dir.name for table_dir in Path(output, "tables").iterdir()] == [
        "term_plans"
    ]


def test_allowlisted_replication_loads_only_feeds_and_uses_configured_headers(
    spark, tables, output
):
    tables.add("landed_files", landed_file(1, "rider_terms", "Rider Id,Name\n7,Care"))
    audit_df = replicate_allowlisted(
        spark,
        tables.path,
        allow_list=["rider_terms", "email_log"],
        headers={"rider_terms": "Rider Id,Name"},
        output_dir=output,
    )
    assert collect_sorted_rows(audit_df, "table_name", "column_name", "loaded") == [
        ("email_log", None, False),
        ("rider_terms", "Name", True),
        ("rider_terms", "Rider_Id", True),
    ]


def test_serving_store_load_writes_ddl_and_limits_batch_size(spark, tables, output):
    tables.add("payment_transactions", *(payment(n, 5) for n in range(7)))
    table_names = ["payment_transactions", "absent"]
    audit_df = serving_store_load(
        spark, tables.path, tables=table_names, batch_rows=3, output_dir=output
    )
    assert set(collect_sorted_rows(audit_df, "table_name", "row_count")) == {
        ("payment_transactions", 7)
    }
    assert (
        '"amount" NUMERIC'
        in Path(output, "definitions/payment_transactions.sql").read_text()
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet"))
        == 3
    )


def test_weekly_refresh_is_independent_of_chunk_size(spark, tables, output):
    tables.add(
        "customer_data",
        *(form_entry(n % 9, on(10 + n // 9), response=" a\nb ") for n in range(20)),
    )
    small_chunks_df, large_chunks_df = (
        weekly_text_refresh(
            spark, tables.path, chunk_rows=chunk_size, output_dir=output
        )
        for chunk_size in (2, 50)
    )
    assert (
        collect_sorted_rows(small_chunks_df) == collect_sorted_rows(large_chunks_df)
        and len(small_chunks_df.inputFiles()) >= 5
    )
    counts = [
        (entry["rows"], entry["columns"])
        for entry in read_journal_entries(output, "replaced")
    ]
    assert counts == [(9, 9), (9, 9)]


def test_transfer_excludes_pii_from_all_output_files(spark, tables, output):
    # Synthetic PII; not a real person.
    pii_fields = {
        "pan_name": "Zyxwv",
        "email": "zyxwv@example.org",
        "addresses": [{"city": "Zyxwv"}],
    }
    profile = {"profile_id": 1, "user_code": "c1", "member_id": "", "remarks": " "}
    tables.add("customer_profile", {**profile, **pii_fields, "created_at": NOON})
    target_df = transfers.transfer_without_personal_data(
        spark, tables.path, personal_columns=["PAN_NAME", "Email"], output_dir=output
    )
    assert collect_sorted_rows(target_df, "member_id", "remarks") == [(None, " ")]
    output_files = [path for path in Path(output).rglob("*") if path.is_file()]
    assert not any(b"yxwv" in file.read_bytes() for file in output_files)


def test_transfer_fails_on_row_count_mismatch_and_preserves_target(
    spark, tables, output, monkeypatch
):
    tables.add("payment_transactions", payment(1, 5))
    transfers.transfer_verbatim(spark, tables.path, output_dir=output)
    tables.add("payment_transactions", payment(2, 5), payment(3, 5))
    original_export = transfers.export_csv
    monkeypatch.setattr(
        transfers, "export_csv", lambda df, path: original_export(df.limit(2), path)
    )
    with pytest.raises(RowCountMismatch):
        transfers.transfer_verbatim(spark, tables.path, output_dir=output)
    assert collect_sorted_rows(
        read_table(spark, output, "payment_transactions"), "payment_id"
    ) == [(1,)]


def test_daily_upsert_handles_zero_one_and_many_ids(spark, tables, output):
    def run_upsert(day):
        target_df = customer_data_upsert(
            spark, tables.path, run_date=date(2024, 12, day), output_dir=output
        )
        return collect_sorted_rows(target_df, "id", "params")

    tables.add(
        "customer_data",
        form_entry(1, on(10), params="old"),
        form_entry(1, on(12), params="None"),
        form_entry(1, on(13), params=None),
        form_entry(2, on(13), params=""),
    )
    assert run_upsert(12) == [("1", "old")]
    assert run_upsert(13) == [("1", "None")]
    interrupt_at_write(1, lambda: run_upsert(14))
    assert collect_sorted_rows(
        read_table(spark, output, "customer_data_text"), "params"
    ) == [("None",)]
    assert (
        run_upsert(14) == run_upsert(14) == run_upsert(13) == [("1", None), ("2", "")]
    )
    assert [entry["rows"] for entry in read_journal_entries(output, "merged")] == [
        0,
        1,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("stopped_write", [2, 3, 6, 7])
def test_resumed_catch_up_produces_expected_log_and_target(
    spark, tables, output, stopped_write
):
    versions = [
        form_entry(n, on(day), is_active=day % 2 == 0)
        for n in range(5)
        for day in range(10 + n, 16)
    ]
    tables.add("customer_data", *versions)

    def run_catch_up():
        return upsert_catch_up(spark, tables.path, output_dir=output)

    interrupt_at_write(stopped_write, run_catch_up)
    run_catch_up()
    assert_matches_sql(run_catch_up(), upsert_catch_up, tables.path)
    target_df = read_table(spark, output, "customer_data_text")
    assert collect_sorted_rows(target_df, "id", "last_updated_at") == [
        (str(n), "2024-12-15 12:00:00.000000") for n in range(5)
    ]


@pytest.mark.parametrize("daily_job_comes_first", [False, True])
def test_catch_up_backfills_missed_daily_upserts(
    spark, tables, tmp_path, daily_job_comes_first
):
    def run_daily_upsert(day, output_dir):
        run_date = date(2024, 12, day)
        customer_data_upsert(
            spark, tables.path, run_date=run_date, output_dir=output_dir
        )

    days = range(10, 16)
    tables.add(
        "customer_data", *(form_entry(n, on(day)) for day in days for n in (0, day))
    )
    baseline_dir = str(tmp_path / "unbroken")
    backfill_dir = str(tmp_path / "repaired")
    for day in days:
        run_daily_upsert(day + 1, baseline_dir)
    run_daily_upsert(11, backfill_dir)
    if daily_job_comes_first:
        run_daily_upsert(16, backfill_dir)
    upsert_catch_up(
        spark, tables.path, last_day=date(2024, 12, 14), output_dir=backfill_dir
    )
    run_daily_upsert(16, backfill_dir)

    def collect_outputs(table_name, *columns):
        return [
            collect_sorted_rows(read_table(spark, path, table_name), *columns)
            for path in (baseline_dir, backfill_dir)
        ]

    targets = collect_outputs("customer_data_text")
    logs = collect_outputs("customer_data_upsert_log", "batch_date")
    assert targets[0] == targets[1] and len(targets[0]) == 7
    assert logs[0] == logs[1] == [(date(2024, 12, day),) for day in days]


def test_daily_upsert_and_logging_do_not_scan_other_id_partitions(
    spark, tables, output
):
    def upsert_and_list_files(day):
        settings = {"run_date": date(2024, 12, day), "output_dir": output}
        return set(customer_data_upsert(spark, tables.path, **settings).inputFiles())

    tables.add("customer_data", form_entry(1, on(10)), form_entry(1_000_000, on(15)))
    files_before = upsert_and_list_files(15)
    corrupt_parquet_files(f"{output}/tables/customer_data_text")
    assert files_before < upsert_and_list_files(16)
    log_df = read_table(spark, output, "customer_data_upsert_log")
    assert collect_sorted_rows(log_df, "inserted", "target_rows") == [(0, 1), (1, 2)]


def test_out_of_order_daily_appends_add_no_duplicates(spark, tables, output):
    def run_append(*days):
        run_dates = [date(2024, 12, day) for day in days]
        settings = {"table": "email_log", "run_dates": run_dates, "output_dir": output}
        return uploads_daily_append(spark, tables.path, **settings)

    tables.add(
        "email_log",
        *({"created_at": f"2024-12-{day} 00:00:00"} for day in range(10, 17)),
    )
    files_before = set(run_append(14).inputFiles())
    interrupt_at_write(1, lambda: run_append(16))
    target_df = run_append(16, 12, 15, 16)
    assert [
        created_at.day for (created_at,) in collect_sorted_rows(target_df, "created_at")
    ] == [10, 11, 12, 13, 14, 15]
    assert files_before < set(target_df.inputFiles())


def test_high_water_mark_is_read_from_target_table(spark, tables, output):
    def run_load():
        log_df = events_high_water_append(
            spark, tables.path, batch_starts=[], output_dir=output
        )
        return collect_sorted_rows(
            log_df, "received", "too_old", "appended", "target_rows"
        )

    tables.add("app_events", event(None, at=on(14)), event(None, at=on(14)))
    interrupt_at_write(2, run_load)
    assert run_load() == [(2, 2, 0, 1)]
    tables.add("app_events", event("late", at=on(14)), event("new", at=on(15)))
    assert run_load() == [(4, 3, 1, 2)]


def test_partition_dates_for_all_loads_are_found_in_one_scan_per_table(
    spark, tables, monkeypatch
):
    original_days_of = DailyTable.days_of
    scanned_tables = []

    def record_scan(table, *args):
        scanned_tables.append(table)
        return original_days_of(table, *args)

    monkeypatch.setattr(DailyTable, "days_of", record_scan)
    tables.add("app_events", event("d1", at=on(13)), event("d1", at=on(16)))
    assert_matches_sql(
        facts_by_day_load(spark, tables.path), facts_by_day_load, tables.path
    )
    assert len(scanned_tables) == len(FACT_TABLES)


def test_fact_load_skips_source_and_target_files_of_previous_loads(
    spark, tables, monkeypatch
):
    original_append = DailyTable.append
    source_files = []
    for day in (13, 14, 15, 16):
        source_files.append(tables.next_file("app_events"))
        tables.add("app_events", event("d1", at=on(13), received_at=on(day)))
        os.utime(source_files[-1], (day, day))

    def append_then_corrupt_source(table, df):
        assert "Exchange" not in get_physical_plan(df)
        original_append(table, df)
        # Deliberately corrupt the source file with dummy text so that any later read fails.
        source_files.pop(0).write_text("not parquet")

    monkeypatch.setattr(DailyTable, "append", append_then_corrupt_source)
    audit_df = facts_by_day_load(spark, tables.path)
    assert collect_sorted_rows(audit_df, "row_count", "late_rows", "last_load") == [
        (4, 3, 4)
    ]


@pytest.mark.parametrize("file_times", [(3, 1, 2), (1, 1, 1)])
def test_restarted_fact_load_preserves_duplicate_null_and_late_rows(
    spark, tables, output, file_times
):
    original_append = DailyTable.append

    def append_one_row_then_fail(table, df):
        original_append(table, df.filter("device_id IS NULL").limit(1))
        raise Stopped

    null_event = event(None, None, on(12))
    late_event = event("", "", on(12), received_at=on(16))
    rows_per_file = [
        [null_event, null_event, late_event],
        [event("d1", at=on(15)), null_event],
        [late_event, event(" ", at=on(13))],
    ]
    for rows, mtime in zip(rows_per_file, file_times):
        file = tables.next_file("app_events")
        tables.add("app_events", *rows, event("never arrived", received_at=None))
        os.utime(file, (mtime, mtime))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(DailyTable, "append", append_one_row_then_fail)
        facts_by_day_load(spark, tables.path, output_dir=output)
    facts_by_day_load(spark, tables.path, output_dir=output)

    source_df = (
        Warehouse(spark, tables.path).read("app_events").dropna(subset="received_at")
    )
    target_df = Warehouse(spark, f"{output}/warehouse").read("app_events")
    assert collect_sorted_rows(target_df, *source_df.columns) == collect_sorted_rows(
        source_df
    )
    loads = [
        (entry["arrived_from"], entry["days"])
        for entry in read_journal_entries(output, "loaded")
    ]
    assert loads == [(None, 2), ("2024-12-15", 1), ("2024-12-16", 1)]


def test_fact_load_preserves_user_defined_metadata_column(spark, tables, output):
    tables.add("app_events", event("d1"))
    source_df = (
        Warehouse(spark, tables.path)
        .read("app_events")
        .withColumn("_metadata", F.lit("own"))
    )
    source_df.write.parquet(f"{tables.path}/tagged.parquet")
    fact_tables = {"tagged": FACT_TABLES["app_events"]}
    facts_by_day_load(spark, tables.path, tables=fact_tables, target_dir=output)
    assert collect_sorted_rows(
        Warehouse(spark, output).read("tagged"), *source_df.columns
    ) == collect_sorted_rows(source_df)
