"""Payment ledger, daily revenue and refund reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import ALL_TIME, Period, before
from daybook.operators.joins import lookup_join
from daybook.plans.definitions.customers import exclude_test_accounts
from daybook.plans.definitions.payments import (
    TOTAL_AMOUNT_TYPE,
    summarize_billing_cycles,
    is_refund,
    ledger_key,
    payments,
    get_settled_transactions,
)
from daybook.sources.warehouse import Warehouse

# A member can be billed again this many days after their plan was sent.
RENEWAL_DAYS = 85


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled payments and refunds with business date, ledger key and renewal date."""
    warehouse = Warehouse(spark, data_dir)
    transactions = get_settled_transactions(warehouse.read("payment_transactions"))
    renewals = get_renewal_dates(warehouse.read("customer_master"))
    return lookup_join(transactions, renewals, "user_code", "left").select(
        "payment_id",
        "payment_date",
        ledger_key().alias("ledger_key"),
        "user_code",
        "amount",
        F.when(is_refund(), "Yes").alias("is_refund"),
        "eligible_date",
    )


def paying_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payments, payers and revenue, excluding test, demo and staff accounts."""
    return aggregate_member_payments(Warehouse(spark, data_dir))


def payment_cycle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by business date and price band, with cycle summaries and running totals."""
    payments_df = payments(Warehouse(spark, data_dir).read("payment_transactions"))
    total = F.sum("payments")
    month_window = Window.partitionBy("band", F.trunc("payment_date", "month"))
    # The window functions run on aggregated data, with one row per date and band.
    return summarize_billing_cycles(payments_df, "payment_date", "band").select(
        "payment_date",
        "band",
        "payments",
        "revenue",
        total.over(Window.partitionBy("payment_date")).alias("day_total"),
        F.coalesce("summary", F.lit("0")).alias("summary"),
        total.over(month_window.orderBy("payment_date")).alias("month_to_date"),
        total.over(Window.partitionBy("band").orderBy("payment_date")).alias("to_date"),
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds with payments and classify them as partial, full, excess or orphan."""

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast(
            TOTAL_AMOUNT_TYPE
        )

    outcome = (
        F.when(F.col("credits") == 0, "orphan")
        .when(F.col("net") > 0, "partial")
        .when(F.col("net") == 0, "full")
        .otherwise("excess")
    )
    return (
        get_settled_transactions(
            Warehouse(spark, data_dir).read("payment_transactions")
        )
        .groupBy(ledger_key().alias("ledger_key"))
        .agg(
            F.count_if(~is_refund()).alias("credits"),
            F.count_if(is_refund()).alias("debits"),
            sum_amount_if(~is_refund()).alias("paid"),
            sum_amount_if(is_refund()).alias("refunded"),
        )
        .filter(F.col("ledger_key").isNotNull() & (F.col("debits") > 0))
        .withColumn("net", (F.col("paid") - F.col("refunded")).cast(TOTAL_AMOUNT_TYPE))
        .withColumn("outcome", outcome)
    )


def renewals_due(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return valid members who are due for renewal and have not paid since their renewal date."""
    warehouse = Warehouse(spark, data_dir)
    last_payments = (
        payments(warehouse.read("payment_transactions"), before(run_date))
        .groupBy("user_code")
        .agg(
            F.max("payment_date").alias("last_paid_on"),
            F.max("current_cycle").alias("last_cycle"),
        )
    )
    due_on = F.col("eligible_date")
    last_paid_on = F.col("last_paid_on")
    return (
        get_renewal_dates(warehouse.read("customer_master"))
        .filter(due_on <= run_date)
        .join(get_valid_members(warehouse), "user_code", "left_semi")
        .join(last_payments, "user_code", "left")
        .filter(last_paid_on.isNull() | (last_paid_on < due_on))
        .withColumn("days_overdue", F.datediff(F.lit(run_date), due_on))
    )


def get_renewal_dates(master: DataFrame) -> DataFrame:
    """Return the ``eligible_date`` for each ``user_code`` that has been sent a plan."""
    return (
        master.filter(F.col("plan_sent_date").isNotNull())
        .groupBy(F.col("customer_id").alias("user_code"))
        .agg(F.date_add(F.max("plan_sent_date"), RENEWAL_DAYS).alias("eligible_date"))
    )


def aggregate_member_payments(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate valid members' payments by business date within the period."""
    payer_totals = (
        payments(warehouse.read("payment_transactions"), period)
        .groupBy("payment_date", "user_code")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    )
    return (
        payer_totals.join(get_valid_members(warehouse), "user_code", "left_semi")
        .groupBy("payment_date")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("customers"),
            F.sum("revenue").cast(TOTAL_AMOUNT_TYPE).alias("revenue"),
        )
    )


def get_valid_members(warehouse: Warehouse) -> DataFrame:
    """Return distinct ``user_code`` values after dropping test, demo and staff phone rows."""
    members = exclude_test_accounts(warehouse.read("customer_master"))
    for column, lookup_name in (
        ("member_id", "excluded_member"),
        ("mobile_number", "test_contact"),
    ):
        non_null = members.filter(F.col(column).isNotNull())
        members = lookup_join(
            non_null, warehouse.lookup(lookup_name, column), column, "left_anti"
        )
    return members.select(F.col("customer_id").alias("user_code")).distinct()
