"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.runs import Run

FILES_PER_BATCH = 1_000


def process_micro_batches(
    run: Run,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    poll_interval: str | None,
) -> None:
    """Call ``batch_handler`` on each micro-batch and block until the query terminates.

    In update mode, aggregations emit only the groups that changed. The last batch may be replayed
    after a restart, so exactly-once results require the handler's writes to be idempotent.
    """
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch_df, _: batch_handler(batch_df))
        .outputMode("update")
        .option("checkpointLocation", run.output.child(f"progress/{run.job}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
