"""Sinks: table consistency after interrupted or repeated writes, and lossless export round trips."""

import random
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from daybook.files import Folder
from daybook.session import new_staging_path, scratch_tables
from daybook.sinks.csv_export import export_csv
from daybook.sinks.daily import DailyTable
from daybook.sinks.partitions import upsert
from daybook.sinks.tables import RowCountMismatch, Table
from tests.support import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    interrupt_at_write,
)


@pytest.fixture
def table(spark, output):
    return Table(spark, output)


def test_reading_missing_table_requires_schema(spark, output, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table(spark, output, "id bigint").read().dtypes == [("id", "bigint")]


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 7, F.raise_error("boom")).otherwise(1)
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df.toDF("id"))
    with pytest.raises(RowCountMismatch):
        table.replace(spark.range(5), expected_rows=4)
    interrupt_at_write(1, lambda: table.replace(spark.range(5)))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_snapshot_remains_readable_after_replace(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    [unused_dir] = table.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_put_overwrites_only_the_named_load(spark, table):
    table.put("monday", spark.range(0, 2))
    table.put("tuesday", spark.range(5, 6))
    table.put("monday", spark.range(1, 3))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (5,)]


def test_reloading_partition_without_rows_clears_it(spark, table):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    schema = "day date, n int"
    table.put_partitions(
        create_dataframe(spark, zip(days, (1, 2, 3)), schema), "day", days
    )
    table.put_partitions(
        create_dataframe(spark, [(days[2], 30)], schema), "day", days[1:]
    )
    assert collect_sorted_rows(table.read()) == [(1,), (30,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "new")]
    with pytest.raises(TypeError, match="note"):
        table.append(spark.range(1).withColumn("note", F.lit(1)))


@pytest.mark.parametrize("expired", ["*1.json", "*[123].json"])
def test_append_succeeds_after_old_version_files_expire(
    spark, tmp_path, output, table, expired
):
    for version in range(1, 5):
        table.replace(spark.range(version, version + 1))
    shutil.copytree(output, tmp_path / "pruned", ignore=shutil.ignore_patterns(expired))
    pruned_table = Table(spark, str(tmp_path / "pruned"))
    pruned_table.append(spark.range(9, 10))
    assert collect_sorted_rows(pruned_table.read()) == [(4,), (9,)]


def test_publish_text_does_not_overwrite_existing_file(spark, output):
    folder = Folder(spark, output)
    folder.publish_text("versions/1", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("versions/1", "second")
    assert folder.read_text("versions/1") == "first"


def test_upsert_matches_dict_update_semantics(spark, output):
    schema = "key int, value int"
    partition_expr = F.zeroifnull(F.floor(F.col("key") / 3))
    rng = random.Random(0)
    target_table = Table(spark, output, schema)
    expected = {}
    for batch_size in (4, 0, 1, 6, 3, 5):
        batch = {
            key: rng.choice([None, 1, 2])
            for key in rng.sample([None, *range(-2, 8)], batch_size)
        }
        assert (
            upsert(
                target_table,
                create_dataframe(spark, batch.items(), schema),
                ["key"],
                partition_expr,
            )
            == batch_size
        )
        expected |= batch
        assert collect_sorted_rows(target_table.read()) == sort_rows(expected.items())


def test_add_distinct_deduplicates_within_and_across_batches(spark, output):
    schema, (day1, day2) = "day date, n int", (date(2024, 3, 1), date(2024, 12, 1))
    table = DailyTable(spark, output, schema, "day")
    assert (
        table.add_distinct(create_dataframe(spark, [], schema)) == []
        and table.read().isEmpty()
    )
    assert table.add_distinct(
        create_dataframe(spark, [(day1, None), (day1, None)], schema)
    ) == [day1]
    assert table.add_distinct(
        create_dataframe(spark, [(day1, None), (day2, 2)], schema)
    ) == [day1, day2]
    assert collect_sorted_rows(table.read()) == [(day1, None), (day2, 2)]
    partition_dirs = [
        Path(file).parent.name for file in table.read([day2]).inputFiles()
    ]
    assert partition_dirs == [f"day__day={day2}"]


def test_days_of_returns_partition_dates_and_value_range_per_condition(spark, output):
    schema, (day1, day2) = "day date, n int", (date(2024, 3, 1), date(2024, 12, 1))
    df = create_dataframe(
        spark, [(day2, 0), (day2, 7), (day1, 3), (day1, None)], schema
    )
    value_col = F.col("n")
    conditions = [F.lit(True), value_col > 5, value_col.isNull(), value_col > 9]
    assert DailyTable(spark, output, schema, "day").days_of(df, conditions, "n") == [
        ([day1, day2], (0, 7)),
        ([day2], (7, 7)),
        ([day1], (None, None)),
        ([], (None, None)),
    ]


def test_csv_export_round_trips_arbitrary_strings(spark, output):
    rng = random.Random(0)
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\x00",
        "﻿",
        "🙂",
        "NULL",
        "\\N",
    ]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(5)))] * 9]
        )

    rows = [(generate_text(), generate_text()) for _ in range(4000)] + [
        (None, None),
        ("", ""),
        ("x" * 200_000, None),
    ]
    export = export_csv(
        create_dataframe(spark, rows, "a string, `b, c` string"), output
    )
    assert collect_sorted_rows(export.read(spark)) == sort_rows(rows)
    assert next(Path(output).glob("*.csv")).read_text().startswith('"a","b, c"\n')


def test_single_column_csv_export_preserves_blank_rows(spark, output):
    rows = [("",), (None,), (" ",), ("\n",), ("a",), ("#",)]
    assert collect_sorted_rows(
        export_csv(create_dataframe(spark, rows, "a string"), output).read(spark)
    ) == sort_rows(rows)


def test_csv_export_round_trips_non_string_types(spark, output):
    schema = (
        "at timestamp_ntz, day date, amount decimal(12,2), ratio double, flag boolean, "
        "raw binary, times array<timestamp_ntz>"
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (
            timestamp,
            date(1999, 12, 31),
            Decimal("-0.10"),
            0.1 + 0.2,
            True,
            b"\x00,\n",
            [timestamp, None],
        ),
        (datetime(2024, 1, 1), None, Decimal("0.00"), float("inf"), False, b"", []),
        (None,) * 7,
    ]
    restored_df = export_csv(create_dataframe(spark, rows, schema), output).read(spark)
    assert restored_df.dtypes == create_dataframe(spark, rows, schema).dtypes
    assert collect_sorted_rows(restored_df) == sort_rows(rows)


def test_staging_path_requires_shared_storage_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {
        "spark.checkpoint.dir": "hdfs:///shared/",
        "spark.sql.warehouse.dir": "s3a://w",
    }
    assert new_staging_path(mock_spark, "job").startswith("hdfs:///shared/daybook/job-")
    mock_spark.conf = {"spark.sql.warehouse.dir": "s3a://w"}
    assert new_staging_path(mock_spark, "job").startswith("s3a://w/daybook/job-")
    mock_spark.conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_staging_path(mock_spark, "job")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "trial") as materialize:
        scratch_df = materialize(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in scratch_df.inputFiles()]
        assert collect_sorted_rows(scratch_df) == [(0,), (1,), (2,)]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
