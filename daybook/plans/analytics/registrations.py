"""Daily install-to-registration rates and registrations by onboarding flow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import ALL_TIME, Period
from daybook.functions.ratios import percent_text
from daybook.operators.counting import row_counts, merge_aggregates
from daybook.operators.joins import lookup_join
from daybook.operators.time_range import filter_by_period
from daybook.plans.definitions.customers import (
    filter_open_accounts,
    exclude_test_accounts,
    filter_with_device_id,
)
from daybook.plans.definitions.forms import ONBOARDING_CATEGORY
from daybook.sources.warehouse import Warehouse

# The ``params`` value of an onboarding entry for a customer in flow B.
FLOW_B_PARAMS = "3"


def registration_rates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily install row counts, registration counts and registration rates."""
    warehouse = Warehouse(spark, data_dir)
    return compute_registration_rates(
        warehouse.read("app_installs"), warehouse.read("customer_master")
    )


def registration_flow_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered customers by date and onboarding flow.

    Each device with events and each flow B form entry assigns its customer to a flow. Unassigned
    customers default to flow A, and customers assigned to both flows are counted in both.
    """
    warehouse = Warehouse(spark, data_dir)
    customers = exclude_test_accounts(warehouse.read("customer_master")).filter(
        F.col("customer_id").isNotNull()
    )
    device_flows = lookup_join(
        customers, _get_device_flows(warehouse.read("app_events")), "device_id"
    )
    flow_b_entries = warehouse.read("customer_data").filter(
        (F.col("category_id") == ONBOARDING_CATEGORY)
        & (F.col("params") == FLOW_B_PARAMS)
    )
    flows = (
        device_flows.select("customer_id", "is_b")
        .union(flow_b_entries.select("customer_code", F.lit(True)))
        .groupBy("customer_id")
        .agg(F.bool_or("is_b").alias("in_b"), F.bool_or(~F.col("is_b")).alias("in_a"))
    )
    registrations = (
        customers.filter(F.col("registration_date").isNotNull())
        .select("customer_id", "registration_date")
        .distinct()
        .join(flows, "customer_id", "left")
    )
    conditions = {
        "registrations": F.lit(True),
        "flow_a": F.coalesce("in_a", F.lit(True)),
        "flow_b": F.col("in_b"),
    }
    return row_counts(registrations, conditions, by=["registration_date"])


def compute_registration_rates(
    installs: DataFrame, master: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Compute installs, registrations and rates for each date in the period with activity."""
    group_keys = ["report_date"]
    install_counts = (
        filter_with_device_id(filter_by_period(installs, "install_time", period))
        .groupBy(F.to_date("install_time").alias("report_date"))
        .agg(F.count("*").alias("installs"))
    )
    is_customer = F.col("customer_id").isNotNull()
    is_same_day = F.col("device_id").isNotNull() & (
        F.col("install_date") == F.col("report_date")
    )
    registered = (
        filter_open_accounts(master)
        .withColumnRenamed("registration_date", "report_date")
        .filter(period.holds_date("report_date") & (is_customer | is_same_day))
    )
    registration_counts = row_counts(
        registered, {"registrations": is_customer, "same_day": is_same_day}, group_keys
    )

    def percent_of_installs(count_column: str) -> Column:
        return F.coalesce(percent_text(count_column, "installs"), F.lit("0%"))

    return merge_aggregates(
        [install_counts, registration_counts], group_keys
    ).withColumns(
        {
            "same_day_rate": percent_of_installs("same_day"),
            "registration_rate": percent_of_installs("registrations"),
        }
    )


def _get_device_flows(events: DataFrame) -> DataFrame:
    """Flag devices whose maximum flow is B. Two booleans avoid the sort a string max requires."""
    flow = F.coalesce("flow", F.lit(""))
    is_b = F.bool_or(flow == "B") & ~F.bool_or(flow > "B")
    return filter_with_device_id(events).groupBy("device_id").agg(is_b.alias("is_b"))
