"""Statistics of the company pages on the social network: followers, visitors and who follows."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.parsing import from_epoch_millis, parse_integer
from daybook.operators.frames import union_by_name
from daybook.operators.high_water import filter_above_high_water_mark
from daybook.operators.joins import lookup_join
from daybook.operators.latest import latest_per_key
from daybook.plans.ingest.pulls import readable_pulls
from daybook.runs import Run, job_run
from daybook.session import run_in_parallel, materialize
from daybook.sources.json_feeds import (
    FOLLOWER_DIMENSIONS,
    FOLLOWER_DIMS,
    FOLLOWERS,
    PAGE_STATS,
    PAGE_VIEW_KEYS,
    JsonFeed,
)
from daybook.sources.landing import deliveries
from daybook.sources.warehouse import Warehouse

# How far before its delivery a pull is trusted.
LOOKBACK_WINDOW = timedelta(days=400)

# The network's name for each measure, and the one that it does not report usefully.
VISIT_MEASURES = {"page_views": "pageViews", "unique_visitors": "uniquePageViews"}
UNREPORTED_MEASURE = ("life", "unique_visitors")


def company_page_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the follower, visitor and breakdown loads, and report what each table now holds."""
    with job_run(spark, "company_page_loads", output_dir) as run:

        def load(job: Callable[..., DataFrame]) -> DataFrame:
            stored = job(
                spark,
                data_dir,
                landing_dates=landing_dates,
                landing_dir=landing_dir,
                output_dir=run.output.path,
            )
            return stored.agg(
                F.lit(job.__name__).alias("load"),
                F.count_distinct("account_id").alias("pages"),
                F.count("*").alias("stored_rows"),
            )

        jobs = (follower_gains_ingest, page_visitors_ingest, follower_breakdown_refresh)
        return union_by_name(run_in_parallel(spark, load, jobs))


def follower_gains_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each page's new days of follower gains to ``follower_gains`` and return the table."""
    with job_run(spark, "follower_gains_ingest", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, landing_dates)
        return _append_new_days(run, "follower_gains", files, FOLLOWERS, follower_gains)


def page_visitors_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each page's new days of view statistics to ``page_visitors`` and return the table."""
    with job_run(spark, "page_visitors_ingest", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, landing_dates)
        return _append_new_days(run, "page_visitors", files, PAGE_STATS, page_visitors)


def follower_breakdown_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace the five ``followers_by_<dimension>`` tables from each page's last pull.

    A page without a readable pull on the given ``landing_dates`` keeps the rows it has. Returns
    the five tables together.
    """
    with job_run(spark, "follower_breakdown_refresh", output_dir) as run:
        warehouse = Warehouse(spark, data_dir)
        files = deliveries(spark, data_dir, landing_dir, landing_dates)
        with readable_pulls(run, files, FOLLOWER_DIMS) as pulls:
            breakdowns = materialize(get_latest_breakdowns(pulls), "breakdowns")

        def refresh(dimension: str) -> DataFrame:
            name = f"followers_by_{dimension}"
            table = run.table(name)
            groups = rank_follower_groups(
                breakdowns, dimension, warehouse.lookup(dimension)
            )
            if landing_dates is not None and table.exists():
                groups = groups.union(
                    table.read().join(breakdowns, "account_id", "left_anti")
                )
            table.replace(groups)
            stored = table.read()
            run.record(
                "replaced", table=name, rows=stored.count(), columns=len(stored.columns)
            )
            return stored

        return union_by_name(run_in_parallel(spark, refresh, FOLLOWER_DIMENSIONS))


def follower_gains(pulls: DataFrame) -> DataFrame:
    """One row of gains for every reported day of every pull."""
    organic = _parse_count(F.col("record.followerGains.organicFollowerGain"))
    sponsored = _parse_count(F.col("record.followerGains.paidFollowerGain"))
    return _get_records_in_lookback(pulls).select(
        "file_id",
        "account_id",
        F.to_date("ends_at").alias("created_at"),
        organic.alias("organic_followers"),
        sponsored.alias("sponsored_followers"),
        F.lit(0).cast("bigint").alias("auto_invited_followers"),
        F.try_add(organic, sponsored).alias("total_followers"),
    )


def page_visitors(pulls: DataFrame) -> DataFrame:
    """One row of ``<section>_<measure>_<device>`` counts for every reported day of every pull."""

    def measured(section: str, measure: str, key: str) -> Column:
        if (section, measure) == UNREPORTED_MEASURE:
            return F.lit(None).cast("bigint")
        return _parse_count(
            F.col(f"record.totalPageStatistics.views.{key}.{VISIT_MEASURES[measure]}")
        )

    measures = [
        measured(section, measure, key).alias(f"{section}_{measure}_{device}")
        for section, keys in PAGE_VIEW_KEYS.items()
        for measure in VISIT_MEASURES
        for device, key in keys.items()
    ]
    days = _get_records_in_lookback(pulls).withColumnRenamed("ends_at", "created_at")
    return days.select("file_id", "account_id", "created_at", *measures)


def get_latest_breakdowns(pulls: DataFrame) -> DataFrame:
    """Each page's ``breakdown``: the first record of its last pull that has any."""
    filled = pulls.filter(F.size("records") > 0)
    firsts = filled.select(
        "account_id", "file_id", F.get("records", 0).alias("breakdown")
    )
    return latest_per_key(firsts, ["account_id"], ["file_id"])


def rank_follower_groups(
    breakdowns: DataFrame, dimension: str, captions: DataFrame
) -> DataFrame:
    """One dimension's follower groups, labelled and numbered from the largest within each page."""
    array, code = FOLLOWER_DIMENSIONS[dimension]
    groups = breakdowns.withColumn("entry", F.explode(f"breakdown.{array}")).select(
        "account_id",
        F.col(f"entry.{code}").alias("code"),
        parse_integer(F.col("entry.followerCounts.organicFollowerCount")).alias(
            "total_followers"
        ),
    )
    # A page's groups all come from one file, which bounds the window.
    largest_first = Window.partitionBy("account_id").orderBy(
        F.desc_nulls_last("total_followers"), F.asc_nulls_last("display_name")
    )
    return (
        lookup_join(groups, captions, "code", "left")
        .withColumn("display_name", F.coalesce("caption", "code"))
        .select(
            "account_id",
            F.lit(dimension).alias("dimension"),
            F.row_number().over(largest_first).alias("place"),
            "display_name",
            "total_followers",
        )
    )


def _append_new_days(
    run: Run,
    name: str,
    files: DataFrame,
    feed: JsonFeed,
    flatten: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with readable_pulls(run, files, feed) as pulls:
        candidates = flatten(pulls)
        table = run.table(name, candidates.drop("file_id").schema)
        new_days = filter_above_high_water_mark(
            candidates,
            table.read(),
            series="account_id",
            time="created_at",
            batch="file_id",
        )
        load = table.append(new_days)
    stored = table.read()
    run.record(
        "appended",
        table=name,
        rows=table.read([load]).count(),
        total_rows=stored.count(),
    )
    return stored


def _get_records_in_lookback(pulls: DataFrame) -> DataFrame:
    """Each ``record`` that ``ends_at`` a time within its pull's look-back."""
    return (
        pulls.withColumn("record", F.explode("records"))
        .withColumn(
            "ends_at", from_epoch_millis(parse_integer(F.col("record.timeRange.end")))
        )
        .filter(F.col("ends_at") >= F.col("file_updated") - F.lit(LOOKBACK_WINDOW))
    )


def _parse_count(text: Column) -> Column:
    return F.zeroifnull(parse_integer(text))
