"""The manifest of files already seen in the landing bucket."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import timestamp_literal
from daybook.operators.latest import first_per_key, latest_per_key
from daybook.runs import job_run
from daybook.sources.landing import deliveries

LISTING_COLUMNS = ("filename", "account_id", "feed", "file_size", "file_date")
MANIFEST_KEY = ("filename", "file_date")
MANIFEST_SCHEMA = (
    "filename string, account_id bigint, feed string, file_size bigint, file_date date, "
    "recorded_on date"
)

# Files that landed before the manifest was introduced had already been processed.
MANIFEST_START = datetime(2024, 12, 15, 3, 30)


def unseen_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    manifest_start: datetime = MANIFEST_START,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find landed files missing from ``landing_manifest``, record them and return them.

    ``is_newest`` flags the latest file per account and feed. If the manifest does not exist, it is
    seeded with the files from before ``manifest_start``. File contents are never read.
    """
    with job_run(spark, "unseen_files", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, bodies=False)
        manifest = run.table("landing_manifest", MANIFEST_SCHEMA)
        if not manifest.exists():
            seed_files = files.filter(
                F.col("file_updated") < timestamp_literal(manifest_start)
            )
            start_date = F.lit(manifest_start.date())
            manifest.append(
                get_latest_files_per_day(seed_files).withColumn(
                    "recorded_on", start_date
                )
            )

        new_files = find_new_files(get_latest_files(files), manifest.read())
        load_name = manifest.append(
            new_files.withColumn("recorded_on", F.lit(run_date))
        )
        return manifest.read([load_name]).drop("recorded_on")


def get_latest_files_per_day(files: DataFrame) -> DataFrame:
    """Return the latest delivery per filename and date, which is the grain of a manifest."""
    entries = files.select("file_id", *LISTING_COLUMNS)
    return latest_per_key(entries, MANIFEST_KEY, ["file_id"]).drop("file_id")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest delivery per filename, flagging the newest file per account and feed."""
    listing = latest_per_key(
        files.select("file_id", *LISTING_COLUMNS), ["filename"], ["file_id"]
    )
    newest = first_per_key(
        listing, ["account_id", "feed"], [-F.unix_date("file_date"), "filename"]
    )
    flags = newest.select("filename", F.lit(True).alias("is_newest"))
    return (
        listing.drop("file_id")
        .join(flags, "filename", "left")
        .fillna({"is_newest": False})
    )


def find_new_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return files not in the manifest. The same filename on a different date counts as new."""
    return files.join(manifest, list(MANIFEST_KEY), "left_anti").select(*files.columns)
