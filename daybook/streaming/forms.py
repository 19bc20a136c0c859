"""Streaming jobs for form entries: a live replica and the calling team's lead list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.plans.definitions.forms import (
    CALLBACK_CATEGORY,
    get_latest_versions,
    get_new_leads,
)
from daybook.plans.replication.upserts import upsert_entries
from daybook.runs import job_run
from daybook.session import cached
from daybook.sources.schemas import TABLE_SCHEMAS
from daybook.sources.warehouse import Warehouse
from daybook.streaming.micro_batches import FILES_PER_BATCH, process_micro_batches

_LEADS_SCHEMA = "lead_date date, request string, mobile string"


def stream_form_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each form entry's latest version into ``live_customer_data`` and return the table."""
    with job_run(spark, "stream_form_upsert", output_dir) as run:
        replica_table = run.table("live_customer_data", TABLE_SCHEMAS["customer_data"])

        def upsert_batch(batch_df: DataFrame) -> None:
            upsert_entries(replica_table, get_latest_versions(batch_df))

        versions_stream = Warehouse(spark, data_dir).stream(
            "customer_data", files_per_batch
        )
        process_micro_batches(run, versions_stream, upsert_batch, poll_interval)
        return replica_table.read()


def stream_callback_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new leads to ``live_leads``, deduplicated by date, form and mobile number.

    The customer master and the form lookup are reloaded for every micro-batch. Returns the table.
    """
    with job_run(spark, "stream_callback_leads", output_dir) as run:
        leads_table = run.daily_table("live_leads", _LEADS_SCHEMA, "lead_date")

        def append_leads(batch_df: DataFrame) -> None:
            warehouse = Warehouse(spark, data_dir)
            callback_forms = warehouse.lookup("callback_source", "request")
            matched_df = lookup_join(batch_df, callback_forms, "request", "left_semi")
            new_leads_df = get_new_leads(
                matched_df, warehouse.read("customer_master")
            ).select(F.to_date("created_at").alias("lead_date"), "request", "mobile")
            with cached(new_leads_df):
                leads_table.add_distinct(new_leads_df)

        requests_stream = (
            Warehouse(spark, data_dir)
            .stream("customer_data", files_per_batch)
            .filter(F.col("category_id") == CALLBACK_CATEGORY)
            .select("customer_code", "category_id", "request", "response", "created_at")
        )
        process_micro_batches(run, requests_stream, append_leads, poll_interval)
        return leads_table.read()
