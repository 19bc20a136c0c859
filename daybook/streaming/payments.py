"""Streaming aggregation of payment totals from gateway records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.frames import null_safe_anti_join
from daybook.plans.definitions.payments import TOTAL_AMOUNT_TYPE, payments
from daybook.runs import job_run
from daybook.session import cached
from daybook.sinks.partitions import read_partitions, replace_partitions
from daybook.sources.warehouse import Warehouse
from daybook.streaming.micro_batches import FILES_PER_BATCH, process_micro_batches

_GROUP_COLUMNS = ["payment_date", "band", "current_cycle"]
_GROUP_SCHEMA = "payment_date date, band string, current_cycle int"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, payments bigint, revenue {TOTAL_AMOUNT_TYPE}"
_DEDUP_STATE_SCHEMA = (
    f"transaction_id string, payment_id bigint, {_GROUP_SCHEMA}, amount decimal(12,2)"
)


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain payment counts and revenue per business day, band and cycle.

    Retries are deduplicated by keeping the record with the lowest payment ID per transaction.
    Spark's streaming state tracks that record and the dates on which the transaction may already
    have been counted. Only those date partitions of ``counted_payments`` and
    ``live_payment_totals`` are overwritten. Returns the totals.
    """
    with job_run(spark, "stream_payment_totals", output_dir) as run:
        state_table = run.table("counted_payments", _DEDUP_STATE_SCHEMA)
        totals_table = run.table("live_payment_totals", _TOTALS_SCHEMA)
        payment_date = F.col("payment_date")

        def update_totals(batch_df: DataFrame) -> None:
            with cached(batch_df):
                affected_dates = [
                    row[0]
                    for row in batch_df.select(F.explode("days")).distinct().collect()
                ]
                updates_df = batch_df.select("transaction_id", "winner.*")
                unchanged_df = null_safe_anti_join(
                    read_partitions(state_table, affected_dates),
                    updates_df,
                    ["transaction_id"],
                )
                replace_partitions(
                    state_table,
                    unchanged_df.unionByName(updates_df),
                    payment_date,
                    affected_dates,
                )
            aggregations = F.count("*").alias("payments"), F.sum("amount").cast(
                TOTAL_AMOUNT_TYPE
            ).alias("revenue")
            totals_df = (
                read_partitions(state_table, affected_dates)
                .groupBy(*_GROUP_COLUMNS)
                .agg(*aggregations)
            )
            replace_partitions(totals_table, totals_df, payment_date, affected_dates)

        payments_stream = payments(
            Warehouse(spark, data_dir).stream("payment_transactions", files_per_batch)
        )
        transactions_stream = payments_stream.groupBy("transaction_id").agg(
            F.min(F.struct("payment_id", *_GROUP_COLUMNS, "amount")).alias("winner"),
            F.collect_set(payment_date).alias("days"),
        )
        process_micro_batches(run, transactions_stream, update_totals, poll_interval)
        return totals_table.read()
