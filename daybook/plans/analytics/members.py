"""Member compliance register and welcome email delivery status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import contains_any
from daybook.operators.joins import KeyFrequencies, lookup_join, many_to_many_join
from daybook.operators.latest import latest_per_key
from daybook.plans.definitions.forms import AGREEMENT_CATEGORIES, MEMBER_ID_CATEGORY
from daybook.runs import job_run
from daybook.sources.warehouse import Warehouse

# All welcome email subjects contain the first string; emails to a proxy address use the second.
WELCOME_SUBJECT_PART = "Important: Welcome"
PROXY_EMAIL_SUBJECT = "Important: Welcome aboard!"

MAILING_ADDRESS_TYPES = ("correspondence", "correspondence - KRA")

# Undated identity documents, mapped to the substrings that identify them in free text.
UNDATED_ADDRESS_PROOFS = {
    "Aadhaar": ("Aadhaar", "AADHAAR", "E-KYC"),
    "Voter ID": ("VOTER IDENTITY", "Voters Identity"),
}

REGISTER_COLUMNS = """
    user_code member_id member_since pan_name status mobile_number email dob pan_no agreement_link
    address_line_1 address_line_2 address_line_3 address_proof address_proof_ref address_proof_date
    city pincode state_name resident_status nationality booking_date meeting_date alert_count
    welcome_mail invoice_doc_link
""".split()


def member_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``member_register`` table, which holds each member's compliance data.

    A member has one row for every combination of birth date, mailing address, residency,
    screening and invoice on record. Each file is sorted by ``member_since``. The previous
    register stays readable until the new one is complete.
    """
    with job_run(spark, "member_extract", output_dir) as run:
        table = run.table("member_register")
        register_df = member_register(Warehouse(spark, data_dir))
        table.replace(register_df.sortWithinPartitions("member_since"))
        return table.read()


def welcome_email_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest welcome email status for each address: ``Sent`` or ``bounced``."""
    return get_latest_welcome_emails(Warehouse(spark, data_dir))


def get_latest_welcome_emails(warehouse: Warehouse) -> DataFrame:
    """Return the latest status per address. Proxy emails also count for the member's address."""
    status = F.col("delivery_status")
    subject = F.col("subject")
    responses = warehouse.read("email_log").filter(
        (F.col("log_type") == "Response")
        & F.col("email").isNotNull()
        & subject.contains(WELCOME_SUBJECT_PART)
        & status.isin("sent", "opened", "bounced")
    )
    member_email = F.when(
        (subject == PROXY_EMAIL_SUBJECT) & (status == "sent"), F.col("caption")
    )
    last_logged_at = F.max("created_at")
    last_delivered_at = F.max(F.when(status != "bounced", F.col("created_at")))
    latest_status = F.when(last_delivered_at == last_logged_at, "Sent").otherwise(
        "bounced"
    )
    return (
        lookup_join(
            responses, warehouse.lookup("email_remap", "email"), "email", "left"
        )
        .withColumn("email", F.explode(F.array("email", member_email)))
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(latest_status.alias("welcome_mail"), last_logged_at.alias("logged_at"))
    )


def member_register(warehouse: Warehouse) -> DataFrame:
    """Build the register. Arrays are exploded last so the joins shuffle one row per profile."""
    array_columns = _profile_array_columns()
    profiles = warehouse.read("customer_profile").filter(F.col("member_id") != "")
    members = profiles.withColumns(array_columns)
    lookups = [
        ("mobile_number", warehouse.lookup("test_contact", "mobile_number")),
        ("email", get_latest_welcome_emails(warehouse)),
        (
            "user_code",
            _get_latest_agreements(warehouse).join(
                _get_latest_plan_bookings(warehouse), "user_code", "full"
            ),
        ),
    ]
    key_frequencies = KeyFrequencies(profiles)
    invoices = _get_invoice_links(warehouse)
    for join_key, lookup in lookups:
        members = lookup_join(members, lookup, join_key, "left", sizes=key_frequencies)
    members = many_to_many_join(
        members,
        invoices.distinct(),
        ["user_code"],
        "left",
        left_sizes=key_frequencies,
        right_sizes=KeyFrequencies(invoices),
    )
    for name in array_columns:
        members = members.withColumn(name, F.explode_outer(name))

    status = F.when(F.col("mobile_number").contains("D"), "Deleted").otherwise("Active")
    return (
        _normalize_address_proofs(members.select("*", "address.*"))
        .select("*", "residency.resident_status", "residency.nationality")
        .withColumn(
            "status", F.concat_ws(" ", F.coalesce("caption", F.lit("Member")), status)
        )
        .fillna({"welcome_mail": "Not Sent"})
        .select(*REGISTER_COLUMNS)
        .distinct()
    )


def _get_latest_agreements(warehouse: Warehouse) -> DataFrame:
    """Return each customer's latest agreement link and membership start date."""
    is_agreement = F.col("category_id").isin(*AGREEMENT_CATEGORIES) & F.col("is_active")
    is_id_entry = F.col("category_id") == MEMBER_ID_CATEGORY
    sort_key = F.when(is_agreement, F.struct("created_at", "id", "last_updated_at"))

    def max_date_if(condition: Column) -> Column:
        return F.to_date(F.max(F.when(condition, F.col("created_at"))))

    return (
        warehouse.read("customer_data")
        .filter(is_agreement | is_id_entry)
        .groupBy(F.col("customer_code").alias("user_code"))
        .agg(
            F.max_by("params", sort_key).alias("agreement_link"),
            F.coalesce(max_date_if(is_id_entry), max_date_if(is_agreement)).alias(
                "member_since"
            ),
        )
    )


def _get_latest_plan_bookings(warehouse: Warehouse) -> DataFrame:
    """Return each customer's latest plan booking that was not cancelled or rescheduled."""
    active = warehouse.read("calendar_bookings").filter(
        "NOT is_cancelled AND NOT is_rescheduled"
    )
    meeting_names = warehouse.lookup("plan_meeting", "meeting_name")
    bookings = lookup_join(active, meeting_names, "meeting_name", "left_semi").select(
        F.col("meeting_scheduled_by").alias("user_code"),
        "booking_id",
        "created_at",
        "start_time",
    )
    return latest_per_key(bookings, ["user_code"], ["created_at", "booking_id"]).select(
        "user_code",
        F.to_date("created_at").alias("booking_date"),
        F.to_date("start_time").alias("meeting_date"),
    )


def _get_invoice_links(warehouse: Warehouse) -> DataFrame:
    active = warehouse.read("payment_transactions").filter("is_active")
    return active.select("user_code", "invoice_doc_link").dropna()


def _profile_array_columns() -> dict[str, Column]:
    """Return expressions that filter and deduplicate a profile's arrays for the register."""
    verified = F.filter("verified_details", lambda entry: entry["is_active"])
    residencies = F.filter(
        "verified_details", lambda entry: entry["resident_status"].isNotNull()
    )
    mailing_addresses = F.filter(
        "addresses",
        lambda entry: entry["is_active"]
        & entry["address_type"].isin(*MAILING_ADDRESS_TYPES),
    )
    return {
        "dob": F.array_distinct(verified["dob"]),
        "address": F.when(F.size(verified) > 0, F.array_distinct(mailing_addresses)),
        "residency": F.array_distinct(residencies),
        "alert_count": F.array_distinct("alert_counts"),
    }


def _normalize_address_proofs(addresses: DataFrame) -> DataFrame:
    """Standardize the names of undated address proofs and set their dates to null."""
    proof = F.col("address_proof")
    matches = [
        F.when(contains_any(proof, aliases), name)
        for name, aliases in UNDATED_ADDRESS_PROOFS.items()
    ]
    proof_date = F.when(proof.isin(*UNDATED_ADDRESS_PROOFS), None).otherwise(
        F.col("address_proof_date")
    )
    normalized = addresses.withColumn("address_proof", F.coalesce(*matches, proof))
    return normalized.withColumn("address_proof_date", proof_date)
