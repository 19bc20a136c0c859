"""Validation of every landed API response before ingestion."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.runs import job_run
from daybook.session import cached
from daybook.sinks.partitions import replace_partitions
from daybook.sources.json_feeds import JSON_FEEDS, OK, JsonFeed, verdict
from daybook.sources.landing import deliveries

_DELIVERY_KEY = ["feed", "filename", "digest"]


def landed_file_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each JSON file, count its records and flag duplicate deliveries.

    Each landing date (all by default) overwrites its partition in three tables: ``file_verdicts``,
    which is returned, ``quarantine``, which holds the bodies of invalid files, and
    ``file_digests``, which later runs use to detect redeliveries.
    """
    with job_run(spark, "landed_file_validation", output_dir) as run:

        def write_table(name: str, df: DataFrame) -> DataFrame:
            table = run.table(name)
            replace_partitions(table, df, F.col("file_date"), landing_dates or ())
            return table.read().drop("file_date")

        files = deliveries(spark, data_dir, landing_dir, landing_dates)
        is_valid = F.col("verdict") == OK
        with cached(validate_files(files)) as results:
            write_table(
                "quarantine", results.filter(~is_valid).drop("records", "digest")
            )
            digests = results.filter(is_valid).select(
                "file_date", "file_id", *_DELIVERY_KEY
            )
            return write_table(
                "file_verdicts",
                flag_duplicate_deliveries(
                    results, write_table("file_digests", digests)
                ),
            )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each JSON feed file with its status (``verdict``) and record count (``records``).

    A valid file keeps only a ``digest`` of its body, to avoid shuffling file contents.
    """
    body = F.col("body")
    document = F.col("document")
    record_count = F.col("records")

    def dispatch_by_feed(expr_fn: Callable[[JsonFeed], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("feed") == feed.name, expr_fn(feed)) for feed in JSON_FEEDS)
        )

    def count_records(feed: JsonFeed) -> Column:
        # Only the array length matters, so the records are cast to the cheapest type.
        return F.array_size(
            F.try_variant_get(document, feed.records_path, "array<boolean>")
        )

    return (
        files.filter(F.col("feed").isin([feed.name for feed in JSON_FEEDS]))
        .withColumn("document", dispatch_by_feed(lambda feed: feed.document("string")))
        .withColumn("records", dispatch_by_feed(count_records).cast("bigint"))
        .select(
            "file_id",
            "account_id",
            "feed",
            "filename",
            "file_updated",
            "file_date",
            verdict(body, document, record_count).alias("verdict"),
            record_count,
            F.when(record_count.isNotNull(), F.sha2(body, 256)).alias("digest"),
            F.when(record_count.isNull(), body).alias("body"),
        )
    )


def flag_duplicate_deliveries(
    validated_files: DataFrame, digests: DataFrame
) -> DataFrame:
    """Flag valid files whose feed, filename and digest match an earlier entry in ``digests``."""
    originals = digests.groupBy(*_DELIVERY_KEY).agg(F.min("file_id").alias("original"))
    is_redelivery = F.coalesce(F.col("original") < F.col("file_id"), F.lit(False))
    return validated_files.join(originals, _DELIVERY_KEY, "left").select(
        "file_date",
        "file_id",
        "feed",
        "verdict",
        "records",
        is_redelivery.alias("redelivery"),
    )
