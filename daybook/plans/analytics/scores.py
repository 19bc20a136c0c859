"""Completed scores from the scoring system's export, matched to customers by phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import iso_timestamp
from daybook.functions.periods import ALL_TIME, Period
from daybook.operators.counting import merge_aggregates
from daybook.operators.joins import lookup_join
from daybook.plans.definitions.customers import (
    cleaned_mobile,
    filter_open_customer_accounts,
)
from daybook.session import materialize
from daybook.sources.csv_feeds import SCORE_MASTER
from daybook.sources.warehouse import Warehouse


def scores_by_cleaned_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily score rows, their matches with open customer accounts, and unmatched rows."""
    warehouse = Warehouse(spark, data_dir)
    counts = merge_aggregates(
        [count_score_matches(warehouse), _count_scored_customers(warehouse)],
        ["score_date"],
    )
    return counts.select(
        "score_date", "score_lines", "scores", "customers", "unmatched"
    )


def count_score_matches(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Count score rows, customer master matches and unmatched rows per ``score_date``.

    Multiplies the row counts per phone number to avoid materializing the many-to-many join.
    """
    daily_counts = _count_daily_score_rows(warehouse)
    customers = _get_customer_mobiles(warehouse)
    if period != ALL_TIME:
        # A short period has few phone numbers, so filter customers to those before aggregating.
        daily_counts = materialize(
            daily_counts.filter(period.holds_date("score_date")), "scores"
        )
        customers = lookup_join(
            customers, daily_counts.select("mobile"), "mobile", "left_semi"
        )
    rows_per_mobile = customers.groupBy("mobile").agg(F.count("*").alias("rows"))
    score_count = F.col("lines")
    match_count = F.coalesce("rows", F.lit(0))
    return (
        daily_counts.join(rows_per_mobile, "mobile", "left")
        .groupBy("score_date")
        .agg(
            F.sum(score_count).alias("score_lines"),
            F.sum(score_count * match_count).alias("scores"),
            F.sum(F.when(match_count == 0, score_count).otherwise(0)).alias(
                "unmatched"
            ),
        )
    )


def _count_scored_customers(warehouse: Warehouse) -> DataFrame:
    """Count distinct matched customers per day.

    Score dates are encoded as one bitmask per phone number and month to limit join fan-out: a
    number shared by many customers is joined once per month instead of once per day.
    """
    day_bit = F.expr("shiftleft(1, day(score_date) - 1)")
    monthly_bitmasks = (
        _count_daily_score_rows(warehouse)
        .groupBy("mobile", F.trunc("score_date", "month").alias("month"))
        .agg(F.bit_or(day_bit).alias("days"))
    )
    return (
        lookup_join(_get_customer_mobiles(warehouse), monthly_bitmasks, "mobile")
        .groupBy("customer_id", "month")
        .agg(F.bit_or("days").alias("days"))
        .withColumn("score_date", F.explode(F.sequence("month", F.last_day("month"))))
        .filter(F.col("days").bitwiseAND(day_bit) != 0)
        .groupBy("score_date")
        .agg(F.count("*").alias("customers"))
    )


def _count_daily_score_rows(warehouse: Warehouse) -> DataFrame:
    """Count export rows per phone number and date. Headers have no timestamp and are dropped."""
    raw_df = SCORE_MASTER.lines(warehouse.read("landed_files")).toDF(
        "mobile", "time", "band"
    )
    return (
        raw_df.select(
            "mobile", F.to_date(iso_timestamp(F.col("time"))).alias("score_date")
        )
        .filter(F.col("score_date").isNotNull())
        .groupBy("mobile", "score_date")
        .agg(F.count("*").alias("lines"))
    )


def _get_customer_mobiles(warehouse: Warehouse) -> DataFrame:
    customers = filter_open_customer_accounts(warehouse.read("customer_master"))
    return customers.select("customer_id", cleaned_mobile().alias("mobile"))
