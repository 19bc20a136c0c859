"""Assets under advice, and the income and age of the customer base."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.definitions.customers import filter_open_accounts
from daybook.sources.warehouse import Warehouse


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assets for open accounts with a plan, and income and age for all open accounts."""
    return summarize_portfolio(Warehouse(spark, data_dir).read("customer_master"))


def summarize_portfolio(master: DataFrame) -> DataFrame:
    """Return one row of total assets and average assets, income and age, as whole numbers."""
    assets = F.when(
        F.col("plan_ready_date").isNotNull(), finite_or_null("assets_advised")
    )
    return filter_open_accounts(master).agg(
        F.round(F.sum(assets)).alias("total_assets"),
        F.round(F.avg(assets)).alias("avg_assets"),
        F.round(F.avg(finite_or_null("income_lac"))).alias("avg_income_lac"),
        F.round(F.avg("age")).alias("avg_age"),
    )


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = F.col(column).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < float("inf"), value)
