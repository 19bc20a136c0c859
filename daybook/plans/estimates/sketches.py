"""Cheap approximate aggregations using fixed-size sketches. Shuffles sketches, not raw rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.periods import Period
from daybook.operators.time_range import filter_by_period
from daybook.plans.analytics.portfolio import finite_or_null
from daybook.plans.definitions.customers import (
    filter_open_accounts,
    filter_with_device_id,
)
from daybook.runs import job_run
from daybook.sinks.partitions import upsert
from daybook.sources.warehouse import Warehouse

# 2**14 registers: at most 16 KB a day, and a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Tracking this many devices bounds the count error at 0.1% of the events. The threshold lies
# safely between the 1% share that must be reported and the 0.5% share that must not.
TRACKED_DEVICES = 2_000
HEAVY_HITTER_THRESHOLD = 0.0075
MERGE_BUCKETS = 64


def approx_active_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate daily, rolling three-day and month-to-date active devices for each day.

    One HyperLogLog sketch per day is stored in ``device_sketches``, and longer periods are unions
    of those. With ``since``, only events on or after that date are reprocessed.
    """
    with job_run(spark, "approx_active_devices", output_dir) as run:
        events = filter_by_period(
            Warehouse(spark, data_dir).read("app_events"), "event_time", Period(since)
        )
        daily_sketches = (
            filter_with_device_id(events).groupBy(F.to_date("event_time").alias("day"))
            # Hash the ID first, because the sketch ignores empty strings.
            .agg(
                F.hll_sketch_agg(F.xxhash64("device_id"), HLL_PRECISION).alias("sketch")
            )
        )
        sketch_table = run.table("device_sketches", daily_sketches.schema)
        upsert(sketch_table, daily_sketches, ["day"], F.trunc("day", "month"))
        return estimate_active_devices(sketch_table.read())


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, three-day and month-to-date device counts for each day with a sketch."""
    day = F.col("day")
    event_date = F.col("event_date")

    def estimate_distinct(in_period: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(in_period, F.col("sketch")))
        )

    report_dates = F.sequence(day, F.greatest(F.last_day(day), day + 2))
    return (
        sketches.withColumn("event_date", F.explode(report_dates))
        .groupBy("event_date")
        .agg(
            F.bool_or(day == event_date).alias("has_events"),
            estimate_distinct(day == event_date).alias("day_devices"),
            estimate_distinct(day >= event_date - 2).alias("three_day_devices"),
            estimate_distinct(day >= F.trunc(event_date, "month")).alias(
                "month_devices"
            ),
        )
        .filter("has_events")
        .drop("has_events")
    )


def approx_wealth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of assets, income and age for open accounts per media source."""
    metrics = [
        finite_or_null(name).alias(name)
        for name in ("assets_advised", "income_lac", "age")
    ]
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_open_accounts(Warehouse(spark, data_dir).read("customer_master"))
        .unpivot("media_source", metrics, "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("media_source", "metric")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and misbehaving devices that send about 1% or more of a month's events."""
    return find_heavy_hitter_devices(Warehouse(spark, data_dir).read("app_events"))


def find_heavy_hitter_devices(events: DataFrame) -> DataFrame:
    """Find each month's heavy-hitter devices and estimate their event counts in a single pass.

    Per-task frequent-item sketches are merged in buckets, so no single task has to merge a whole
    month. The bucket counts are then summed, and their error bounds add up too.
    """
    month = F.trunc(F.to_date("event_time"), "month").alias("month_start")
    top_k = F.expr(f"approx_top_k(device_id, {TRACKED_DEVICES}, {TRACKED_DEVICES})")
    # Each bucket's exact total is appended to its counts as a sentinel entry with a null device.
    bucket_total = F.struct(
        F.lit(None).cast("string").alias("item"), F.count("*").alias("count")
    )
    device = F.col("device_id")
    count = F.col("events")
    month_total = F.max(F.when(device.isNull(), count)).over(
        Window.partitionBy("month_start")
    )
    return (
        filter_with_device_id(events)
        .select(
            month, "device_id", (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")
        )
        .groupBy("month_start", "lane")
        .agg(F.array_append(top_k, bucket_total).alias("counts"))
        .select("month_start", F.inline("counts"))
        .groupBy("month_start", F.col("item").alias("device_id"))
        .agg(F.sum("count").alias("events"))
        .withColumn("month_events", month_total)
        .filter(
            device.isNotNull()
            & (count >= HEAVY_HITTER_THRESHOLD * F.col("month_events"))
        )
    )
