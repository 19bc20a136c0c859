"""Form entry versions and categories, and rules for identifying leads from callback requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import contains_any
from daybook.operators.joins import lookup_join
from daybook.operators.latest import latest_per_key
from daybook.plans.definitions.customers import is_non_test_account

# Category IDs used by the form system.
AGREEMENT_CATEGORIES = (57, 59)
MEMBER_ID_CATEGORY = 64
CALCULATOR_CATEGORY = 88
ONBOARDING_CATEGORY = 134
CALLBACK_CATEGORY = 151

# A caller name containing any of these indicates a test submission.
TEST_NAME_SUBSTRINGS = ("test", "TEST", "Test", "dvvfd", "website")


def get_latest_versions(entries: DataFrame) -> DataFrame:
    """Return the latest version of each form entry."""
    return latest_per_key(entries, ["id"], ["last_updated_at"])


def get_callback_requests(entries: DataFrame) -> DataFrame:
    """Return all versions of callback requests with a non-test name, plus the caller's ``mobile``.

    The form stores its response as ``mobile,name``.
    """
    fields = F.split("response", ",", 3)
    has_valid_name = ~contains_any(F.get(fields, 1), TEST_NAME_SUBSTRINGS)
    requests = entries.filter(
        (F.col("category_id") == CALLBACK_CATEGORY) & has_valid_name
    )
    return requests.select(
        "customer_code", "request", "created_at", fields[0].alias("mobile")
    )


def get_new_leads(entries: DataFrame, master: DataFrame) -> DataFrame:
    """Return callback requests from people who are not customers yet.

    A non-test account with a null customer name still counts as a lead.
    """
    is_lead = F.bool_or(F.col("customer_name").isNull() & is_non_test_account())
    accounts = master.groupBy(F.col("customer_id").alias("customer_code"))
    existing_customers = (
        accounts.agg(is_lead.alias("lead")).filter(~F.col("lead")).drop("lead")
    )
    return lookup_join(
        get_callback_requests(entries), existing_customers, "customer_code", "left_anti"
    )
