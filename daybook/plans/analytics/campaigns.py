"""Marketing campaign funnels, acquisition costs and ad spend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import (
    parse_amount_parts,
    date_from_parts,
    iso_date,
    number,
)
from daybook.operators.counting import distinct_counts, merge_aggregates
from daybook.operators.frames import literal_frame, union_by_name
from daybook.operators.latest import latest_per_key
from daybook.plans.definitions.customers import (
    filter_open_accounts,
    exclude_test_accounts,
)
from daybook.plans.definitions.meetings import COMPLETED
from daybook.plans.ingest.ads import (
    extract_campaigns,
    join_social_campaigns,
    extract_active_search_days,
    extract_social_analytics,
)
from daybook.plans.ingest.pulls import materialize_pulls
from daybook.sources.json_feeds import AD_ANALYTICS, AD_CAMPAIGNS, AD_REPORT
from daybook.sources.landing import deliveries
from daybook.sources.warehouse import Warehouse


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time funnel by media source and campaign, with subtotals and a grand total.

    Totals sum the campaign counts, so an ID attributed to two campaigns is counted twice.
    """
    warehouse = Warehouse(spark, data_dir)

    def count_by_campaign(
        df: DataFrame, key: str, conditions: dict[str, Column]
    ) -> DataFrame:
        group_keys = ["media_source", "campaign"]
        return distinct_counts(df, key, conditions, group_keys, keep_empty_groups=True)

    steps = {
        "registrations": F.col("registration_date").isNotNull(),
        "scores": F.col("score_completed_at").isNotNull(),
        "booked": F.col("discovery_booking_date").isNotNull(),
        "attended": F.col("discovery_meeting_status") == COMPLETED,
        "agreements": F.col("agreement_signed_date").isNotNull(),
    }
    counts = [
        count_by_campaign(
            warehouse.read("app_installs"), "device_id", {"installs": F.lit(True)}
        ),
        count_by_campaign(
            filter_open_accounts(warehouse.read("customer_master")),
            "customer_id",
            steps,
        ),
        count_by_campaign(
            warehouse.read("app_uninstalls"), "device_id", {"uninstalls": F.lit(True)}
        ),
    ]
    grain = F.col("grain")
    counts_by_grain = (
        union_by_name(counts)
        .withColumn("grain", F.explode(F.lit(["campaign", "source", "total"])))
        .withColumn("media_source", F.when(grain != "total", F.col("media_source")))
        .withColumn("campaign", F.when(grain == "campaign", F.col("campaign")))
    )
    # Unlike a rollup, this produces a grand total row even when the tables are empty.
    total_row = literal_frame(spark, [{"grain": "total"}], "grain string")
    return merge_aggregates(
        [counts_by_grain, total_row], by=["grain", "media_source", "campaign"]
    )


def campaign_cost_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid campaign's daily spend and cost per attributed install and registration.

    Spend stays in the ad network's currency. For each account, only the latest pull containing a
    given day is used.
    """
    warehouse = Warehouse(spark, data_dir)
    group_keys = ["campaign", "report_date"]

    def count_attributed(
        df: DataFrame, date_column: str, key: str, metric: str
    ) -> DataFrame:
        renamed = df.withColumnRenamed(date_column, "report_date")
        return distinct_counts(renamed, key, {metric: F.lit(True)}, group_keys)

    installs = count_attributed(
        warehouse.read("app_installs"), "install_date", "device_id", "installs"
    )
    customers = exclude_test_accounts(warehouse.read("customer_master"))
    registrations = count_attributed(
        customers, "registration_date", "customer_id", "registrations"
    )
    files = deliveries(spark, data_dir)
    account_keys = ["network", *group_keys, "account_id"]
    social = join_social_campaigns(
        materialize_pulls(files, AD_ANALYTICS), materialize_pulls(files, AD_CAMPAIGNS)
    )
    exact, excess = parse_amount_parts(F.col("cost"))
    spend_by_pull = (
        reported_costs(
            extract_active_search_days(materialize_pulls(files, AD_REPORT)), social
        )
        .filter(F.col("campaign").isNotNull())
        .groupBy(*account_keys, "file_date")
        .agg(F.sum(exact).alias("exact"), F.sum(excess).alias("excess"))
    )
    return (
        latest_per_key(spend_by_pull, account_keys, ["file_date"])
        .groupBy("network", *group_keys)
        .agg((F.sum("exact") + F.sum("excess")).alias("spend"))
        .join(installs, group_keys, "left")
        .join(registrations, group_keys, "left")
        .fillna(0, subset=["installs", "registrations"])
        .select(
            "network",
            *group_keys,
            "spend",
            "installs",
            "registrations",
            F.try_divide("spend", "installs").alias("cost_per_install"),
            F.try_divide("spend", "registrations").alias("cost_per_registration"),
        )
    )


def settled_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's latest reported daily spend and the amount it was restated by.

    Pulls overlap, so each day is reported several times; use this latest value for accounting.
    Duplicates of a campaign and day within a pull resolve to the highest cost. Social campaigns
    take their name from the latest parseable campaign list that includes them, or null if none do.
    """
    files = deliveries(spark, data_dir)
    campaign_keys = ["account_id", "campaign_id"]
    campaigns = extract_campaigns(materialize_pulls(files, AD_CAMPAIGNS)).filter(
        "campaign.name IS NOT NULL"
    )
    latest_names = latest_per_key(
        campaigns, campaign_keys, ["file_date", "campaign.name"]
    ).drop("file_date")
    social = extract_social_analytics(materialize_pulls(files, AD_ANALYTICS)).join(
        latest_names, campaign_keys, "left"
    )

    group_keys = ["network", *campaign_keys, "report_date"]
    record = F.struct(
        "file_date", number(F.col("cost")).alias("amount"), "campaign", "cost"
    )
    (last_exact, last_excess), (first_exact, first_excess) = (
        parse_amount_parts(F.col(f"{pull}.cost")) for pull in ("last", "first")
    )
    return (
        reported_costs(
            extract_active_search_days(materialize_pulls(files, AD_REPORT)), social
        )
        .filter(F.col("campaign_id").isNotNull())
        .groupBy(*group_keys, "file_date")
        .agg(F.max(record).alias("record"))
        .groupBy(*group_keys)
        .agg(
            F.min("record").alias("first"),
            F.max("record").alias("last"),
            F.count("*").alias("pulls"),
        )
        .select(
            *group_keys,
            "last.campaign",
            (last_exact + last_excess).alias("spend"),
            ((last_exact - first_exact) + (last_excess - first_excess)).alias(
                "restated_by"
            ),
            "pulls",
            F.col("last.file_date").alias("last_pulled_on"),
        )
    )


def reported_costs(search_days: DataFrame, social_records: DataFrame) -> DataFrame:
    """Union raw ``cost`` values from both ad networks, keeping numeric ones with a valid date."""
    search = search_days.select(
        F.lit("search").alias("network"),
        *("account_id", "file_date"),
        F.col("metadata.campaignId").alias("campaign_id"),
        F.col("metadata.campaignName").alias("campaign"),
        iso_date(F.col("day.date")).alias("report_date"),
        F.col("day.localSpend.amount").alias("cost"),
    )
    social = social_records.select(
        F.lit("social").alias("network"),
        *("account_id", "file_date", "campaign_id"),
        F.col("campaign.name").alias("campaign"),
        date_from_parts(F.col("figures.dateRange.start")).alias("report_date"),
        F.col("figures.costInLocalCurrency").alias("cost"),
    )
    is_valid = F.col("report_date").isNotNull() & number(F.col("cost")).isNotNull()
    return search.unionByName(social).filter(is_valid)
