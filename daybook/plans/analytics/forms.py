"""Customer form analytics: latest entries, calculator inputs and lead conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.json_text import parse_dict_fields, is_dict_text
from daybook.functions.parsing import date_from_parts, plain_decimal
from daybook.functions.ratios import percent
from daybook.operators.counting import row_counts
from daybook.operators.latest import first_per_key
from daybook.plans.definitions.customers import cleaned_mobile, exclude_test_accounts
from daybook.plans.definitions.forms import (
    CALCULATOR_CATEGORY,
    get_callback_requests,
    get_latest_versions,
)
from daybook.sources.warehouse import Warehouse

CALCULATOR_FIELDS = (
    "amount string, start struct<year: string, month: string, day: string>"
)


def latest_entry_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest active entry per category, such as their current agreement."""
    entries = get_latest_versions(
        Warehouse(spark, data_dir).read("customer_data").drop("response")
    )
    output_fields = F.struct("id", "created_at", "request", "params")
    return (
        entries.filter("is_active")
        .dropna(subset=["customer_code", "category_id"])
        .groupBy("customer_code", "category_id")
        .agg(
            F.max_by(output_fields, F.struct("created_at", "id")).alias("newest"),
            F.count("*").alias("entries"),
            F.min("created_at").alias("first_created_at"),
        )
        .select(
            "customer_code", "category_id", "newest.*", "entries", "first_created_at"
        )
    )


def dict_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount and start date from calculator responses stored as stringified dicts."""
    is_calculator = F.col("category_id") == CALCULATOR_CATEGORY
    # Any version could be an entry's latest, but only calculator responses need to be shuffled.
    response = F.when(is_calculator, F.col("response")).alias("text")
    entries = Warehouse(spark, data_dir).read("customer_data")
    versions = entries.select("id", "last_updated_at", "category_id", response)
    text = F.col("text")
    return (
        get_latest_versions(versions)
        .filter(is_calculator)
        .withColumn("readable", is_dict_text(text))
        .withColumn(
            "fields",
            F.when(F.col("readable"), parse_dict_fields(text, CALCULATOR_FIELDS)),
        )
        .select(
            "id",
            "readable",
            plain_decimal(F.col("fields.amount")).alias("amount"),
            date_from_parts(F.col("fields.start")).alias("start_date"),
        )
        .withColumn("start_text", F.date_format("start_date", "dd-MM-yyyy"))
    )


def lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count callback leads per web form and how many went on to register and sign.

    Leads are deduplicated by phone number and attributed to the first form they appeared on.
    """
    warehouse = Warehouse(spark, data_dir)
    requests = (
        get_callback_requests(warehouse.read("customer_data"))
        .filter(F.col("request").isNotNull() & (F.col("mobile") != ""))
        .drop("customer_code")
    )
    accounts = (
        exclude_test_accounts(warehouse.read("customer_master"))
        .filter(F.col("registration_date").isNotNull())
        .groupBy(cleaned_mobile().alias("mobile"))
        .agg(
            F.min("registration_date").alias("registered_on"),
            F.bool_or(F.col("agreement_signed_date").isNotNull()).alias("has_signed"),
        )
    )
    leads = first_per_key(requests, ["mobile"], ["created_at", "request"])
    is_converted = F.col("registered_on") >= F.to_date("created_at")
    outcomes = {
        "leads": F.lit(True),
        "already_registered": ~is_converted,
        "converted": is_converted,
        "signed": is_converted & F.col("has_signed"),
    }
    counts = row_counts(
        leads.join(accounts, "mobile", "left"), outcomes, by=["request"]
    )
    return counts.withColumn("conversion_pct", percent("converted", "leads"))
