"""Detection of duplicate keys in the customer master and of accounts linked by shared keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.plans.definitions.customers import (
    PLACEHOLDER_DEVICE,
    cleaned_mobile,
    is_non_test_account,
)
from daybook.sources.warehouse import Warehouse


def master_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs, device IDs and phone numbers that appear in multiple master rows.

    A join on such a key fans out. ``mixed`` flags keys with both test-tagged and untagged rows,
    for which reports can also disagree on whether the key belongs to a test account.
    """
    master_rows = F.col("master_rows")
    tagged_rows = F.col("tagged_rows")
    keys = _unpivot_keys(
        customer_id=F.col("customer_id"),
        device_id=F.col("device_id"),
        mobile_number=cleaned_mobile(),
    )
    return (
        Warehouse(spark, data_dir)
        .read("customer_master")
        .select("customer_id", "internal_test_tagging", keys)
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(
            F.count("*").alias("master_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.count("internal_test_tagging").alias("tagged_rows"),
        )
        .filter(master_rows > 1)
        .withColumn("mixed", (tagged_rows > 0) & (tagged_rows < master_rows))
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who are transitively linked by a shared device or phone number.

    A multi-account group is probably one person. An untagged customer in a test-tagged group is
    probably a test account too.
    """
    return build_account_groups(Warehouse(spark, data_dir).read("customer_master"))


def build_account_groups(master: DataFrame) -> DataFrame:
    """Return one row per customer, with their group's minimum customer ID as ``group_id``."""
    accounts = master.filter(F.col("customer_id").isNotNull())
    labels = connected_components(_build_edges(accounts)).withColumnRenamed(
        "node", "customer_id"
    )
    customers = accounts.groupBy("customer_id").agg(
        F.bool_or(~is_non_test_account()).alias("tagged")
    )
    groups = (
        labels.join(customers, "customer_id")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.bool_or("tagged").alias("group_tagged"),
        )
    )
    return customers.join(
        lookup_join(labels, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "tagged",
        F.coalesce("group_tagged", "tagged").alias("group_tagged"),
    )


def _build_edges(accounts: DataFrame) -> DataFrame:
    """Link customers sharing a key to its minimum customer ID (a star graph, not all pairs)."""
    known_device = F.nullif("device_id", F.lit(PLACEHOLDER_DEVICE))
    keys = _unpivot_keys(device=known_device, mobile=cleaned_mobile())
    customer_keys = (
        accounts.select(F.col("customer_id").alias("a"), keys)
        .filter(F.col("key_value") != "")
        .select("a", F.concat_ws(":", "key_name", "key_value").alias("key"))
    )
    shared_keys = (
        customer_keys.groupBy("key")
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter(F.col("b") != F.col("greatest"))
    )
    return lookup_join(customer_keys, shared_keys.select("key", "b"), "key").select(
        "a", "b"
    )


def _unpivot_keys(**keys: Column) -> Column:
    """Return a generator column that emits one (``key_name``, ``key_value``) row per key."""
    pairs = [
        F.struct(F.lit(name).alias("key_name"), value.alias("key_value"))
        for name, value in keys.items()
    ]
    return F.inline(F.array(*pairs))
