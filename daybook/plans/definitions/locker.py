"""Definitions of document locker usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import contains_ignoring_case
from daybook.plans.definitions.customers import filter_with_device_id
from daybook.sources.warehouse import Warehouse


def locker_events(warehouse: Warehouse) -> DataFrame:
    """Return locker events with a non-null ``device_id``."""
    return filter_with_device_id(warehouse.read("app_events")).filter(
        is_locker_event(warehouse)
    )


def is_locker_event(warehouse: Warehouse) -> Column:
    """Check whether the event name is in the ``locker_event`` code list."""
    return F.col("event_name").isin(warehouse.codes("locker_event"))


def upload_role_conditions(total_column: str) -> dict[str, Column]:
    """Return conditions that classify uploads by role. The free-text role may match several."""
    role = F.col("uploader_role")
    is_user_upload = contains_ignoring_case(role, "user")
    return {
        total_column: role.isNotNull(),
        "system_uploads": contains_ignoring_case(role, "system"),
        "adviser_uploads": contains_ignoring_case(role, "fc"),
        "user_uploads": is_user_upload,
        "shared_uploads": is_user_upload & F.col("is_shared"),
    }
