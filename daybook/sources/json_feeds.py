"""Record schemas, JSON paths and parsing for landed API responses.

Every leaf field is declared as a string and cast later. An invalid value, such as ``n/a`` in a
numeric field, then affects only that field rather than the whole record or file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import parse_json_object

OK = "ok"


@dataclass(frozen=True)
class JsonFeed:
    """A feed of JSON documents, each containing an array of records."""

    name: str
    record_schema: str
    records_path: str = "$.elements"

    def document(self, record_type: str) -> Column:
        """Parse a file's ``body`` as a variant, yielding null unless it is a single JSON object."""
        schema = f"array<{record_type}>"
        for key in reversed(self.records_path.split(".")[1:]):
            schema = f"struct<{key}: {schema}>"
        return parse_json_object(F.col("body"), schema)


AD_CAMPAIGNS = JsonFeed(
    "ad_campaigns",
    "id: string, name: string, costType: string, status: string, unitCost: struct<amount: string>",
)

AD_ANALYTICS = JsonFeed(
    "ad_analytics",
    """pivotValues: array<string>,
    dateRange: struct<start: struct<year: string, month: string, day: string>>,
    impressions: string, clicks: string, companyPageClicks: string,
    costInLocalCurrency: string, conversionValueInLocalCurrency: string""",
)

_AD_FIGURES = """struct<
    date: string, impressions: string, taps: string, installs: string, newDownloads: string,
    redownloads: string, ttr: string, conversionRate: string, localSpend: struct<amount: string>,
    avgCPA: struct<amount: string>, avgCPT: struct<amount: string>,
    avgCPM: struct<amount: string>>"""

AD_REPORT = JsonFeed(
    "ad_report",
    f"""metadata: struct<campaignId: string, campaignName: string, campaignStatus: string>,
    granularity: array<{_AD_FIGURES}>, total: {_AD_FIGURES}""",
    records_path="$.data.reportingDataResponse.row",
)

FOLLOWERS = JsonFeed(
    "followers",
    """followerGains: struct<organicFollowerGain: string, paidFollowerGain: string>,
    timeRange: struct<end: string>""",
)

# The social network API's page view field names, by page section and device.
PAGE_VIEW_KEYS = {
    "overview": {
        "total": "overviewPageViews",
        "desktop": "desktopOverviewPageViews",
        "mobile": "mobileOverviewPageViews",
    },
    "life": {
        "total": "lifeAtPageViews",
        "desktop": "desktopLifeAtPageViews",
        "mobile": "mobileLifeAtPageViews",
    },
    "jobs": {
        "total": "jobsPageViews",
        "desktop": "desktopJobsPageViews",
        "mobile": "mobileJobsPageViews",
    },
    "total": {
        "total": "allPageViews",
        "desktop": "allDesktopPageViews",
        "mobile": "allMobilePageViews",
    },
}

_VIEWS = ", ".join(
    f"{key}: struct<pageViews: string, uniquePageViews: string>"
    for keys in PAGE_VIEW_KEYS.values()
    for key in keys.values()
)

PAGE_STATS = JsonFeed(
    "page_stats",
    f"totalPageStatistics: struct<views: struct<{_VIEWS}>>, timeRange: struct<end: string>",
)

# Maps each follower dimension to its array field in the API and the code field of each element.
FOLLOWER_DIMENSIONS = {
    "seniority": ("followerCountsBySeniority", "seniority"),
    "industry": ("followerCountsByIndustry", "industry"),
    "job_function": ("followerCountsByFunction", "function"),
    "geo": ("followerCountsByGeo", "geo"),
    "company_size": ("followerCountsByStaffCountRange", "staffCountRange"),
}

FOLLOWER_DIMS = JsonFeed(
    "follower_dims",
    ", ".join(
        f"{array_field}: array<struct<{code_field}: string,"
        " followerCounts: struct<organicFollowerCount: string>>>"
        for array_field, code_field in FOLLOWER_DIMENSIONS.values()
    ),
)

JSON_FEEDS = (
    AD_CAMPAIGNS,
    AD_ANALYTICS,
    AD_REPORT,
    FOLLOWERS,
    PAGE_STATS,
    FOLLOWER_DIMS,
)


def verdict(body: Column, document: Column, records: Column) -> Column:
    """Return a file's parse status: ``ok``, ``empty``, ``malformed`` or ``no_payload``."""
    return (
        F.when(records.isNotNull(), OK)
        .when(document.isNotNull(), "no_payload")
        .when(body.rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("empty")
    )


def read_pulls(files_df: DataFrame, feed: JsonFeed) -> DataFrame:
    """Parse the feed's files, replacing ``body`` with ``records`` and ``verdict`` columns.

    ``verdict`` holds the parse status. ``records`` is null unless the status is ``ok``.
    """
    body, document = F.col("body"), F.col("document")
    record_type = f"struct<{feed.record_schema}>"
    records = F.try_variant_get(document, feed.records_path, f"array<{record_type}>")
    return (
        files_df.filter(F.col("feed") == feed.name)
        .withColumn("document", feed.document(record_type))
        .withColumn("records", records)
        .withColumn("verdict", verdict(body, document, F.col("records")))
        .drop("body", "document")
    )


def get_latest_daily_records(responses_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` in the latest API response for each account and day.

    ``responses_df`` should contain only valid responses and be cached or stored. The latest are
    selected by file id alone, which avoids sorting the record payloads.
    """
    group_keys = ["account_id", "file_date"]
    latest_ids_df = responses_df.groupBy(*group_keys).agg(
        F.max("file_id").alias("file_id")
    )
    latest_df = responses_df.join(latest_ids_df, [*group_keys, "file_id"], "left_semi")
    return latest_df.select(*group_keys, F.explode("records").alias("record"))
