"""No-show and early-uninstall prediction models, trained on historical data only."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import Period, before
from daybook.operators.classification import predict_probability
from daybook.operators.joins import lookup_join
from daybook.operators.latest import first_per_key
from daybook.plans.analytics.portfolio import finite_or_null
from daybook.plans.definitions.customers import (
    exclude_test_accounts,
    filter_with_device_id,
)
from daybook.plans.definitions.meetings import COMPLETED, NO_SHOW_STATUSES
from daybook.session import materialize
from daybook.sources.warehouse import Warehouse

# Longer gaps between two dates are usually data entry errors, so they are capped at this value.
MAX_GAP_DAYS = 30

FIRST_USE_WINDOW = timedelta(hours=1)
EARLY_UNINSTALL_WINDOW = timedelta(hours=72)
EVENT_GROUPS = 8


def no_show_model(
    spark: SparkSession, data_dir: str, *, predict_from: date = date(2024, 12, 8)
) -> DataFrame:
    """Predict the no-show probability of each discovery appointment on or after ``predict_from``.

    The model is trained on earlier appointments with a known outcome.
    """
    features = build_appointment_features(
        Warehouse(spark, data_dir).read("customer_master")
    )
    is_past = F.col("appointment_date") < predict_from
    predictions = predict_probability(
        features.filter(is_past & F.col("no_show").isNotNull()),
        features.filter(~is_past),
        "no_show",
        categories=["media_source", "platform"],
        numbers=["days_ahead", "days_to_book", "age", "log_income"],
    )
    return predictions.select(
        "customer_id", "appointment_date", "no_show", "probability"
    )


def early_uninstall_model(
    spark: SparkSession, data_dir: str, *, predict_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict each device's 72-hour uninstall probability for installs since ``predict_from``.

    The model is trained on devices whose 72-hour window ended before that date.
    """
    features = materialize(
        build_install_features(Warehouse(spark, data_dir)), "installs"
    )
    predictions = predict_probability(
        features.filter(
            before(predict_from - EARLY_UNINSTALL_WINDOW).holds_time("installed_at")
        ),
        features.filter(Period(predict_from).holds_time("installed_at")),
        "uninstalled",
        categories=["media_source", "platform"],
        numbers=["opened", "tried"],
    )
    return predictions.select("device_id", "installed_at", "uninstalled", "probability")


def build_appointment_features(master: DataFrame) -> DataFrame:
    """Build pre-appointment features and the no-show label per customer and appointment date."""

    def clamped_datediff(end: str, start: str) -> Column:
        return _clamp(F.datediff(end, start), 0, MAX_GAP_DAYS)

    status = F.col("discovery_meeting_status")
    column_exprs = {
        "no_show": F.when(status.isin(*NO_SHOW_STATUSES), 1).when(
            status == COMPLETED, 0
        ),
        "media_source": F.col("media_source"),
        "platform": F.col("platform"),
        "days_ahead": clamped_datediff(
            "discovery_appointment_date", "discovery_booking_date"
        ),
        "days_to_book": clamped_datediff("discovery_booking_date", "registration_date"),
        "age": _clamp(F.col("age"), 18, 90),
        "log_income": F.round(F.log1p(finite_or_null("income_lac")), 1),
    }
    return (
        exclude_test_accounts(master)
        .dropna(subset=["customer_id", "discovery_appointment_date"])
        .groupBy(
            "customer_id", F.col("discovery_appointment_date").alias("appointment_date")
        )
        .agg(*(F.max(value).alias(name) for name, value in column_exprs.items()))
    )


def build_install_features(warehouse: Warehouse) -> DataFrame:
    """Build one row per device with its first install, first-hour usage and uninstall label."""
    installs = filter_with_device_id(warehouse.read("app_installs")).select(
        "device_id",
        F.col("install_time").alias("installed_at"),
        "media_source",
        "platform",
    )
    first_installs = first_per_key(
        installs, ["device_id"], ["installed_at", "media_source", "platform"]
    )
    installed_at = F.col("installed_at")

    # The earliest timestamp per event group measures how much of the app was used in the first
    # hour, and pre-aggregates the largest table to one row per device before the shuffle.
    group = F.pmod(F.hash("event_name"), EVENT_GROUPS)
    first_times = [
        F.min(F.when(group == n, F.col("event_time"))) for n in range(EVENT_GROUPS)
    ]
    first_uses = (
        warehouse.read("app_events")
        .groupBy("device_id")
        .agg(F.array(*first_times).alias("times"))
    )
    in_first_hour = F.filter(
        "times", lambda time: time <= installed_at + F.lit(FIRST_USE_WINDOW)
    )
    used_group_count = F.zeroifnull(F.array_size(in_first_hour))

    uninstalls = warehouse.read("app_uninstalls").select("device_id", "event_time")
    early_uninstalls = (
        lookup_join(uninstalls, first_installs, "device_id")
        .filter(
            F.col("event_time").between(
                installed_at, installed_at + F.lit(EARLY_UNINSTALL_WINDOW)
            )
        )
        .select("device_id")
        .distinct()
        .withColumn("uninstalled", F.lit(1))
    )
    return (
        first_installs.join(first_uses, "device_id", "left")
        .join(early_uninstalls, "device_id", "left")
        .withColumn("tried", used_group_count)
        .select(
            *first_installs.columns,
            "tried",
            F.sign("tried").alias("opened"),
            F.zeroifnull("uninstalled").alias("uninstalled"),
        )
    )


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
