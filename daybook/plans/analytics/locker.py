"""Document locker usage per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.counting import row_counts
from daybook.operators.joins import KeyFrequencies, lookup_join
from daybook.plans.definitions.customers import filter_open_customer_accounts
from daybook.plans.definitions.locker import locker_events, upload_role_conditions
from daybook.sources.warehouse import Warehouse


def locker_usage_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locker events across devices, and uploads by role, for each open customer account."""
    warehouse = Warehouse(spark, data_dir)
    agg_exprs = [
        F.sum("events").alias("events"),
        F.min("first_used_at").alias("first_used_at"),
    ]
    # Pre-aggregate to one row per device and locker event to limit join fan-out on shared devices.
    device_usage = (
        locker_events(warehouse)
        .distinct()
        .groupBy("device_id", "event_name")
        .agg(F.count("*").alias("events"), F.min("event_time").alias("first_used_at"))
    )
    customers = filter_open_customer_accounts(warehouse.read("customer_master"))
    devices = customers.select("customer_id", "device_id").distinct()
    customer_usage = (
        lookup_join(
            devices, device_usage, "device_id", "left", sizes=KeyFrequencies(customers)
        )
        .groupBy("customer_id", "event_name")
        .agg(*agg_exprs)
        .groupBy("customer_id")
        .agg(*agg_exprs, F.count("event_name").alias("features"))
        .select(
            "customer_id",
            F.col("events").alias("locker_events"),
            "features",
            "first_used_at",
        )
    )
    upload_counts = row_counts(
        warehouse.read("document_uploads").withColumnRenamed(
            "user_code", "customer_id"
        ),
        upload_role_conditions("uploads"),
        by=["customer_id"],
    )
    return customer_usage.join(upload_counts, "customer_id", "left").fillna(0)
