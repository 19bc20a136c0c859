"""Ingestion of the social post spreadsheet that marketing uploads manually."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import month_first_date
from daybook.functions.text import is_blank
from daybook.operators.columns import rename_columns, snake_case
from daybook.operators.latest import first_per_key
from daybook.plans.ingest.manifest import (
    MANIFEST_SCHEMA,
    get_latest_files_per_day,
    find_new_files,
)
from daybook.runs import job_run
from daybook.sources.csv_feeds import POST_SHEET
from daybook.sources.landing import deliveries

# Polls are exported without a title.
DEFAULT_POST_TITLE = "vote"
EMPTY_CELL_DEFAULT = "0"


def post_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append one sheet per account and run date to ``posts``, skipping those already loaded.

    ``run_dates`` defaults to every date on which a sheet landed. Files are recorded in
    ``post_sheet_manifest`` only after the load, so a failed load is retried. Returns the table.
    """
    with job_run(spark, "post_sheet_ingest", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, run_dates, POST_SHEET.name)
        sheets = files.filter(F.col("feed") == POST_SHEET.name)
        posts = run.table("posts")
        manifest = run.table("post_sheet_manifest", MANIFEST_SCHEMA)
        processed_files = manifest.read()

        new_files = find_new_files(select_daily_sheet(sheets), processed_files)
        pending_sheets = sheets.join(new_files, ["filename", "file_id"], "left_semi")
        new_posts = parse_sheet_rows(pending_sheets, keep=["account_id", "file_date"])
        # Name the load after the manifest's load count so a retry overwrites an unrecorded load.
        posts.put(f"after-{len(manifest.loads())}-listings", _fill_defaults(new_posts))

        new_entries = find_new_files(get_latest_files_per_day(sheets), processed_files)
        manifest.append(new_entries.withColumn("recorded_on", F.col("file_date")))
        return posts.read()


def select_daily_sheet(sheets: DataFrame) -> DataFrame:
    """Select one entry per account and date: the latest delivery of the first file by name."""
    entries = sheets.select("account_id", "file_date", "filename", "file_id")
    return first_per_key(
        entries, ["account_id", "file_date"], ["filename", -F.col("file_id")]
    )


def parse_sheet_rows(sheets: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse sheets with the expected header into string columns with snake_case names."""
    return rename_columns(POST_SHEET.rows(sheets, keep), snake_case)


def _fill_defaults(posts: DataFrame) -> DataFrame:
    title = F.col("post_title")
    return (
        posts.withColumnRenamed("file_date", "loaded_date")
        .withColumn(
            "post_title", F.when(is_blank(title), DEFAULT_POST_TITLE).otherwise(title)
        )
        .withColumn(
            "created_date", month_first_date(F.col("created_date")).cast("string")
        )
        .fillna(EMPTY_CELL_DEFAULT)
    )
