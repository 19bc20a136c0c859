"""Streaming ingestion of post sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import month_first_date, whole_number
from daybook.functions.text import is_blank
from daybook.plans.ingest.sheets import parse_sheet_rows
from daybook.runs import job_run
from daybook.session import cached
from daybook.sources.csv_feeds import POST_SHEET
from daybook.sources.warehouse import Warehouse
from daybook.streaming.micro_batches import FILES_PER_BATCH, process_micro_batches

SHEET_SUMMARY_SCHEMA = (
    "file_id bigint, account_id bigint, accepted boolean, posts bigint, untitled bigint, "
    "impressions bigint, first_post_date date, file_updated timestamp_ntz"
)
_FILE_COLUMNS = ["file_id", "account_id", "file_updated"]


def stream_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each sheet's posts to ``live_posts`` once, using the checkpoint as the file manifest.

    Returns ``live_sheets``, which summarizes every file, accepted or rejected. Both tables are
    partitioned by file arrival date. Each post retains its ``position`` in the file to distinguish
    duplicate lines within a sheet from rows replayed after a restart.
    """
    with job_run(spark, "stream_sheet_ingest", output_dir) as run:
        files_stream = Warehouse(spark, data_dir).stream(
            "landed_files", files_per_batch
        )
        posts_table = run.daily_table(
            "live_posts", _parse_posts(files_stream).schema, "file_updated"
        )
        summary_table = run.daily_table(
            "live_sheets", SHEET_SUMMARY_SCHEMA, "file_updated"
        )

        def ingest_batch(batch_df: DataFrame) -> None:
            with cached(_parse_posts(batch_df)) as posts_df, cached(
                summarize_sheets(batch_df, posts_df)
            ) as summary_df:
                posts_table.add_distinct(posts_df, arrival="file_updated")
                summary_table.add_distinct(summary_df, arrival="file_updated")

        process_micro_batches(
            run,
            files_stream.filter(F.col("feed") == POST_SHEET.name),
            ingest_batch,
            poll_interval,
        )
        return summary_table.read().drop("file_updated")


def summarize_sheets(sheets_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Return one row per sheet with its header validation result and aggregated post metrics."""
    totals_df = posts_df.groupBy("file_id").agg(
        F.count("*").alias("posts"),
        F.count_if(is_blank(F.col("post_title"))).alias("untitled"),
        F.try_sum(whole_number(F.col("impressions"))).alias("impressions"),
        F.min(month_first_date(F.col("created_date"))).alias("first_post_date"),
    )
    files_df = sheets_df.select(
        *_FILE_COLUMNS, POST_SHEET.has_header().alias("accepted")
    )
    return files_df.join(totals_df, "file_id", "left").fillna(0)


def _parse_posts(sheets_df: DataFrame) -> DataFrame:
    return parse_sheet_rows(sheets_df, keep=[*_FILE_COLUMNS, "position"])
