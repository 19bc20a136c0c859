"""Ingestion of daily campaign metrics from the social network and the app store's search ads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import (
    MONEY_TYPE,
    date_from_parts,
    first_digits,
    parse_integer,
    number,
)
from daybook.functions.ratios import divide_half_even
from daybook.plans.ingest.pulls import readable_pulls
from daybook.runs import job_run
from daybook.sources.json_feeds import (
    AD_ANALYTICS,
    AD_CAMPAIGNS,
    AD_REPORT,
    get_latest_daily_records,
)
from daybook.sources.landing import deliveries


def social_campaign_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load social ad metrics, enrich them with campaign details, and compute CTR, CPC and CPM.

    Each landing date (all by default) is written as one partition of ``social_campaigns``, and
    reloading a date overwrites it. Returns the table.
    """
    with job_run(spark, "social_campaign_ingest", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, landing_dates)
        table = run.table("social_campaigns")
        with (
            readable_pulls(run, files, AD_ANALYTICS) as analytics,
            readable_pulls(run, files, AD_CAMPAIGNS) as campaigns,
        ):
            metrics = compute_social_metrics(
                join_social_campaigns(analytics, campaigns)
            )
            metrics = metrics.sortWithinPartitions("file_date", "report_date")
            table.put_partitions(metrics, "file_date", landing_dates or ())
        return table.read()


def search_ads_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dates: Sequence[date] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten the nested daily search ad reports into one row per campaign and day.

    Each landing date (all by default) is written as one partition of ``search_ads``, and
    reloading a date overwrites it. Returns the table.
    """
    with job_run(spark, "search_ads_ingest", output_dir) as run:
        files = deliveries(spark, data_dir, landing_dir, landing_dates, AD_REPORT.name)
        table = run.table("search_ads")
        with readable_pulls(run, files, AD_REPORT) as reports:
            metrics = compute_search_metrics(extract_active_search_days(reports))
            table.put_partitions(metrics, "file_date", landing_dates or ())
        return table.read()


def join_social_campaigns(analytics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join each ``figures`` record to its ``campaign`` for the same account and file date."""
    join_keys = ["account_id", "file_date", "campaign_id"]
    return extract_social_analytics(analytics).join(
        extract_campaigns(campaigns), join_keys
    )


def extract_social_analytics(analytics: DataFrame) -> DataFrame:
    """Extract the latest daily analytics records as ``figures`` and add ``campaign_id``."""
    records = get_latest_daily_records(analytics).withColumnRenamed("record", "figures")
    return records.withColumn(
        "campaign_id", first_digits(F.get("figures.pivotValues", 0))
    )


def extract_campaigns(campaigns: DataFrame) -> DataFrame:
    """Extract the latest daily campaign records as ``campaign`` and add ``campaign_id``."""
    records = get_latest_daily_records(campaigns).withColumnRenamed(
        "record", "campaign"
    )
    return records.withColumn("campaign_id", F.col("campaign.id"))


def compute_social_metrics(records: DataFrame) -> DataFrame:
    """Parse joined social ad records into typed columns and compute CTR, CPC and CPM."""
    impressions = F.col("impressions")
    clicks = F.col("clicks")
    cost = F.col("cost")

    def ratio(exact_value: Column, approx_value: Column, count: Column) -> Column:
        # Fall back to floating point on decimal overflow; hundredths are immaterial at that size.
        return F.coalesce(
            divide_half_even(exact_value, count),
            F.bround(F.try_divide(approx_value, count), 2),
        )

    parsed = records.withColumns(
        {
            "impressions": parse_integer(F.col("figures.impressions")),
            "clicks": parse_integer(F.col("figures.clicks")),
            "cost": number(F.col("figures.costInLocalCurrency"), MONEY_TYPE),
            "total_cost": number(F.col("figures.costInLocalCurrency")),
        }
    )
    return parsed.select(
        "file_date",
        "account_id",
        date_from_parts(F.col("figures.dateRange.start")).alias("report_date"),
        "campaign_id",
        F.col("campaign.name").alias("campaign_name"),
        F.col("campaign.costType").alias("cost_type"),
        F.col("campaign.status").alias("status"),
        number(F.col("campaign.unitCost.amount")).alias("unit_cost"),
        first_digits(F.get("figures.pivotValues", 1)).alias("company_id"),
        impressions,
        clicks,
        parse_integer(F.col("figures.companyPageClicks")).alias("company_page_clicks"),
        "total_cost",
        number(F.col("figures.conversionValueInLocalCurrency")).alias(
            "conversion_value"
        ),
        ratio(clicks.try_cast(MONEY_TYPE) * 100, clicks * 100.0, impressions).alias(
            "ctr"
        ),
        ratio(cost, F.col("total_cost"), clicks).alias("cpc"),
        ratio(cost * 1000, F.col("total_cost") * 1000, impressions).alias("cpm"),
    )


def extract_active_search_days(reports: DataFrame) -> DataFrame:
    """Explode non-paused campaigns into one row per ``day``, with ``metadata`` and ``total``."""
    is_paused = F.col("record.metadata.campaignStatus").eqNullSafe("PAUSED")
    return (
        get_latest_daily_records(reports)
        .filter(~is_paused)
        .withColumn("day", F.explode("record.granularity"))
        .select("account_id", "file_date", "record.metadata", "record.total", "day")
    )


def compute_search_metrics(daily_records: DataFrame) -> DataFrame:
    """Parse daily search ad metrics, falling back to campaign totals if impressions are null."""

    def get_label(path: str) -> Column:
        return F.coalesce(path, F.lit("N/A"))

    def parse_count(name: str) -> Column:
        return F.zeroifnull(parse_integer(F.col(f"figures.{name}")))

    def parse_metric(path: str) -> Column:
        return F.zeroifnull(number(F.col(f"figures.{path}")))

    metrics = F.when(F.col("day.impressions").isNotNull(), F.col("day")).otherwise(
        F.col("total")
    )
    return (
        daily_records.withColumn("figures", metrics)
        .filter(F.col("figures").isNotNull())
        .select(
            "file_date",
            "account_id",
            get_label("day.date").alias("report_date"),
            get_label("metadata.campaignId").alias("campaign_id"),
            get_label("metadata.campaignName").alias("campaign_name"),
            parse_count("impressions").alias("impressions"),
            parse_count("taps").alias("clicks"),
            parse_count("installs").alias("installs"),
            parse_metric("localSpend.amount").alias("total_spend"),
            parse_metric("avgCPA.amount").alias("cpa"),
            parse_metric("avgCPT.amount").alias("cpc"),
            parse_metric("avgCPM.amount").alias("cpm"),
            parse_metric("ttr").alias("ctr"),
            parse_metric("conversionRate").alias("conversion_rate"),
            parse_count("newDownloads").alias("new_downloads"),
            parse_count("redownloads").alias("re_downloads"),
        )
    )
