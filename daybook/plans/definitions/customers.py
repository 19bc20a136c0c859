"""Customer filters. The master table has customer-device grain, no primary key, and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join

PLATFORMS = ("ios", "android")

# The ID that the attribution provider reports for every device it cannot identify.
PLACEHOLDER_DEVICE = "0000000000-000000000"

# Media sources that represent the company's own website.
WEB_SOURCES = ("Website-to-App", "Website", "Landing_Page")

# Added as a prefix or suffix to the phone number of a closed account.
DELETION_MARKER = "Deleted"


def is_non_test_account() -> Column:
    """Check whether the test tag is null. Any string, even an empty one, marks a test account."""
    return F.col("internal_test_tagging").isNull()


def is_website_source() -> Column:
    """Check whether a row is attributed to the website."""
    return F.col("media_source").isin(*WEB_SOURCES)


def cleaned_mobile() -> Column:
    """Return the phone number with the deletion marker removed."""
    return F.replace("mobile_number", F.lit(DELETION_MARKER))


def exclude_test_accounts(master: DataFrame) -> DataFrame:
    """Filter out test accounts from the customer master."""
    return master.filter(is_non_test_account())


def filter_open_accounts(master: DataFrame) -> DataFrame:
    """Return rows for open, non-test accounts."""
    return exclude_test_accounts(master).filter(F.col("system_status") == "Live")


def filter_open_customer_accounts(master: DataFrame) -> DataFrame:
    """Return rows for open, non-test accounts with a non-null ``customer_id``."""
    return filter_open_accounts(master).filter(F.col("customer_id").isNotNull())


def active_rows(master: DataFrame, uninstalls: DataFrame) -> DataFrame:
    """Return open customer account rows with a known device that never uninstalled the app."""
    customer_devices = filter_with_device_id(filter_open_customer_accounts(master))
    uninstalled_devices = (
        filter_with_device_id(uninstalls).select("device_id").distinct()
    )
    return lookup_join(customer_devices, uninstalled_devices, "device_id", "left_anti")


def filter_with_device_id(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``device_id``."""
    return df.filter(F.col("device_id").isNotNull())


def get_test_devices(master: DataFrame) -> DataFrame:
    """Return the distinct ``device_id`` values used by test accounts."""
    return (
        filter_with_device_id(master)
        .filter(~is_non_test_account())
        .select("device_id")
        .distinct()
    )


def flag_shared_test_devices(master: DataFrame) -> DataFrame:
    """Return test devices, with ``shared_with_real`` set if a non-test account also uses them."""
    test_device_rows = lookup_join(
        filter_with_device_id(master),
        get_test_devices(master),
        "device_id",
        "left_semi",
    )
    return test_device_rows.groupBy("device_id").agg(
        F.bool_or(is_non_test_account()).alias("shared_with_real")
    )
