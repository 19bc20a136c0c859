"""Last-touch attribution of revenue to app installs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import timestamp_literal
from daybook.operators.as_of import running_min_as_of
from daybook.operators.latest import first_per_key
from daybook.plans.definitions.customers import PLACEHOLDER_DEVICE, is_non_test_account
from daybook.plans.definitions.payments import (
    TOTAL_AMOUNT_TYPE,
    is_refund,
    get_settled_transactions,
)
from daybook.session import materialize
from daybook.sources.warehouse import Warehouse


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and refunds by the source, campaign and month of the attributed install.

    Each payer is attributed to the latest install on any of their devices as of their first
    settled transaction. Retried payments are deduplicated, test accounts are excluded, and payers
    with no matching install are grouped into one unattributed row.
    """
    warehouse = Warehouse(spark, data_dir)
    master = warehouse.read("customer_master").withColumnRenamed(
        "customer_id", "user_code"
    )
    test_accounts = master.filter(~is_non_test_account()).select("user_code").distinct()
    payers = _aggregate_payers(warehouse.read("payment_transactions")).join(
        test_accounts, "user_code", "left_anti"
    )
    payers = materialize(payers, "payers")
    attributed_installs = _last_touch_installs(
        payers, master, warehouse.read("app_installs")
    )
    totals = {"paid": F.sum("paid"), "refunded": F.sum("refunded")}
    totals["net"] = totals["paid"] - totals["refunded"]
    return (
        payers.join(attributed_installs, "user_code", "left")
        .groupBy(
            F.col("install").isNotNull().alias("attributed"),
            F.col("install.media_source").alias("media_source"),
            F.col("install.campaign").alias("campaign"),
            F.col("install.month").alias("install_month"),
        )
        .agg(
            F.count("user_code").alias("customers"),
            *(
                total.cast(TOTAL_AMOUNT_TYPE).alias(name)
                for name, total in totals.items()
            ),
        )
    )


def _aggregate_payers(transactions: DataFrame) -> DataFrame:
    """Return ``paid``, ``refunded`` and the first transaction time ``at`` per ``user_code``."""
    settled = get_settled_transactions(transactions).select(
        "user_code",
        "transaction_id",
        "payment_id",
        "transaction_type",
        "amount",
        "created_at",
    )
    first_attempts = first_per_key(
        settled.filter(~is_refund()), ["transaction_id"], ["payment_id"]
    )
    return (
        first_attempts.unionByName(settled.filter(is_refund()))
        .groupBy("user_code")
        .agg(
            F.sum(F.when(is_refund(), 0).otherwise(F.col("amount"))).alias("paid"),
            F.sum(F.when(is_refund(), F.col("amount")).otherwise(0)).alias("refunded"),
            F.min("created_at").alias("at"),
        )
    )


def _last_touch_installs(
    payers: DataFrame, master: DataFrame, installs: DataFrame
) -> DataFrame:
    has_device_id = F.col("device_id") != PLACEHOLDER_DEVICE
    devices = master.filter(has_device_id).select("user_code", "device_id").distinct()
    payer_devices = payers.select("user_code", "at").join(devices, "user_code")
    # Sort the latest install first, breaking ties by source and campaign ascending, nulls last.
    sort_key = F.struct(
        (timestamp_literal(datetime.max) - F.col("at")).alias("age"),
        F.isnull("media_source").alias("no_source"),
        "media_source",
        F.isnull("campaign").alias("no_campaign"),
        "campaign",
        F.trunc("at", "month").alias("month"),
    )
    events = installs.filter(has_device_id).withColumnRenamed("install_time", "at")
    candidates = running_min_as_of(payer_devices, events, "device_id", "at", sort_key)
    return candidates.groupBy("user_code").agg(F.min("least").alias("install"))
