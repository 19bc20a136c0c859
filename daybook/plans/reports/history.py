"""The short daily report, rendered for each day in a date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_DAY, LAST_DAY
from daybook.functions.periods import Period
from daybook.operators.frames import calendar, union_by_name
from daybook.plans.definitions.customers import is_non_test_account
from daybook.plans.reports.publishing import NULL_PLACEHOLDER, SEPARATOR_LINE
from daybook.runs import job_run
from daybook.sinks.partitions import upsert
from daybook.sources.warehouse import Warehouse


def report_lines_with_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Render each day's report as numbered lines, with NA where a source has no row for the day.

    NA distinguishes missing data from a true zero. The lines are upserted into ``report_lines``
    and written to a text file, and every NA is listed in a separate warnings file.
    """
    with job_run(spark, "report_lines_with_gaps", output_dir) as run:
        period = Period(first_day, last_day)
        lines_df = report_lines(Warehouse(spark, data_dir), period)
        table = run.table("report_lines", lines_df.schema)
        upsert(table, lines_df, ["report_date", "line_no"], F.year("report_date"))
        stored_df = table.read().filter(period.holds_date("report_date"))

        # Safe to collect: six short lines per day, regardless of the source table sizes.
        sorted_rows = sorted(
            stored_df.collect(), key=lambda row: (row.report_date, row.line_no)
        )
        warnings = [
            f"{row.report_date}: no data for {row.line.partition(' = ')[0]}\n"
            for row in sorted_rows
            if row.warning
        ]
        run.write_report(
            f"{first_day}_{last_day}", "".join(f"{row.line}\n" for row in sorted_rows)
        )
        run.write_report(f"{first_day}_{last_day}_warnings", "".join(warnings))
        return stored_df


def report_lines(warehouse: Warehouse, period: Period) -> DataFrame:
    """Build the report lines for each day in the period: date, separator and one per metric."""
    device_id = F.col("device_id")
    customer_id = F.when(is_non_test_account(), F.col("customer_id"))
    metrics = {
        "Installs": ("app_installs", "install_date", device_id),
        "Uninstalls": ("app_uninstalls", "event_date", device_id),
        "Plans sent": ("customer_master", "plan_sent_date", customer_id),
        "Quarterly meetings": (
            "customer_master",
            "quarterly_meeting_date",
            customer_id,
        ),
    }
    source_df = union_by_name(
        warehouse.read(table)
        .filter(period.holds_date(date_column))
        .select(
            F.lit(label).alias("metric"),
            F.col(date_column).alias("report_date"),
            id_expr.alias("id"),
        )
        for label, (table, date_column, id_expr) in metrics.items()
    )
    counts_df = (
        source_df.groupBy("report_date", "metric")
        .agg(F.count_distinct("id").alias("ids"))
        .groupBy("report_date")
        .agg(
            *(
                F.max(F.when(F.col("metric") == m, F.col("ids"))).alias(m)
                for m in metrics
            )
        )
    )

    def build_metric_line(label: str) -> tuple[Column, Column]:
        display_value = F.coalesce(F.col(label).cast("string"), F.lit(NULL_PLACEHOLDER))
        return F.concat(F.lit(f"{label} = "), display_value), F.col(label).isNull()

    heading = [
        (F.col("report_date").cast("string"), F.lit(False)),
        (F.lit(SEPARATOR_LINE), F.lit(False)),
    ]
    line_structs = [
        F.struct(
            F.lit(line_no).alias("line_no"),
            text.alias("line"),
            warning.alias("warning"),
        )
        for line_no, (text, warning) in enumerate(
            [*heading, *map(build_metric_line, metrics)], start=1
        )
    ]
    calendar_df = calendar(warehouse.spark, period.first, period.last, "report_date")
    return calendar_df.join(counts_df, "report_date", "left").select(
        "report_date", F.inline(F.array(*line_structs))
    )
