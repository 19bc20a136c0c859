"""Payment definitions: settlement, business dates, price bands and refund matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.periods import ALL_TIME, Period
from daybook.operators.time_range import filter_by_period

# Business dates use India Standard Time, which has no daylight saving time.
BUSINESS_OFFSET = timedelta(hours=5, minutes=30)

# Payments above this amount are for priority advice; those below it are for standard advice.
PRIORITY_THRESHOLD = 6000

TOTAL_AMOUNT_TYPE = "decimal(22,2)"


def is_refund() -> Column:
    """Check whether a settled transaction is a refund."""
    return F.col("transaction_type") == "Debit"


def get_settled_transactions(transactions: DataFrame) -> DataFrame:
    """Return settled payments and refunds, with their business date as ``payment_date``."""
    is_settled = (
        F.col("is_active")
        & F.col("is_success")
        & (F.col("payment_status") == "COMPLETED")
        & F.col("transaction_id").isNotNull()
        & (F.col("amount") > 0)
        & F.col("transaction_type").isin("Credit", "Debit")
    )
    business_date = F.to_date(F.col("created_at") + F.lit(BUSINESS_OFFSET))
    return transactions.filter(is_settled).withColumn("payment_date", business_date)


def payments(transactions: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the period's settled payments with a price ``band`` (``neither`` at the threshold)."""
    amount = F.col("amount")
    band = (
        F.when(amount > PRIORITY_THRESHOLD, "priority")
        .when(amount < PRIORITY_THRESHOLD, "standard")
        .otherwise("neither")
    )
    period_df = filter_by_period(transactions, "created_at", period, BUSINESS_OFFSET)
    return (
        get_settled_transactions(period_df)
        .filter(~is_refund())
        .withColumn("band", band)
    )


def is_paid_in_period(period: Period) -> Column:
    """Check whether a transaction's business date falls within the period."""
    return period.holds_time("created_at", BUSINESS_OFFSET)


def ledger_key() -> Column:
    """Return the key that matches a payment to its refunds.

    Most gateways reuse the transaction ID. Wallets use the merchant transaction ID, with a prefix
    and a hyphen prepended for refunds.
    """
    merchant_txn_id = F.col("merchant_transaction_id")
    is_wallet = F.col("gateway").contains("Wallet")
    return (
        F.when(is_wallet & ~is_refund(), merchant_txn_id)
        .when(
            is_wallet & merchant_txn_id.contains("REF"),
            F.get(F.split(merchant_txn_id, "-", 2), 1),
        )
        .otherwise(F.col("transaction_id"))
    )


def summarize_billing_cycles(payments_df: DataFrame, *group_keys: str) -> DataFrame:
    """Return ``payments``, ``revenue`` and a ``summary`` like ``7 ( C0 - 4 , C2 - 3 )`` per group.

    Payments without a billing cycle are counted but omitted from the breakdown. The summary is
    null if no payment in the group has a billing cycle.
    """
    cycle_totals = payments_df.groupBy(*group_keys, "current_cycle").agg(
        F.count("*").alias("in_cycle"), F.sum("amount").alias("amount")
    )
    breakdown = F.expr(
        "listagg('C' || current_cycle || ' - ' || in_cycle, ' , ')"
        " WITHIN GROUP (ORDER BY current_cycle)"
    )
    return cycle_totals.groupBy(*group_keys).agg(
        F.sum("in_cycle").alias("payments"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("revenue"),
        F.concat(F.sum("in_cycle"), F.lit(" ( "), breakdown, F.lit(" )")).alias(
            "summary"
        ),
    )
