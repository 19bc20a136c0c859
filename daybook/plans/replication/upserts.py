"""Incremental upserts and drift detection for the warehouse replica of the form entries.

The daily upsert and the post-outage backfill share one replica, ``customer_data_text``, and one
log of completed days, ``customer_data_upsert_log``.
"""

import json
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import LAST_DAY, RUN_DATE
from daybook.functions.periods import ONE_DAY, Period, before
from daybook.operators.columns import stringify_columns
from daybook.operators.counting import row_counts
from daybook.operators.frames import literal_frame
from daybook.operators.joins import lookup_join
from daybook.operators.profiling import differing_fields
from daybook.operators.time_range import filter_by_period
from daybook.plans.definitions.forms import get_latest_versions
from daybook.runs import Run, job_run
from daybook.session import cached
from daybook.sinks.partitions import (
    read_partitions,
    replace_partitions,
    count_rows_by_partition,
    upsert,
)
from daybook.sinks.tables import Table
from daybook.sources.catalog import open_source
from daybook.sources.jdbc import Database

# IDs increase over time and old entries rarely change, so a daily batch touches few ID ranges.
IDS_PER_RANGE = 250_000

UPSERT_LOG_SCHEMA = (
    "batch_date date, inserted bigint, updated bigint, deactivated bigint, target_rows bigint, "
    "active_rows bigint"
)
_PROGRESS_TABLE = "progress/customer_data_upsert"


def customer_data_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    source: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge yesterday's changed form entries by id into ``customer_data_text``, all as text.

    A copy that does not exist is first filled with the entries as they stood before yesterday.
    An older version never replaces a newer one, so any date can be run again. Returns the copy.
    """
    with job_run(spark, "customer_data_upsert", output_dir) as run:
        entries_df = open_source(spark, data_dir, source).read("customer_data")
        replica = _TextReplica(run)
        batch_date = run_date - ONE_DAY
        replica.fill_if_missing(entries_df, batch_date)
        replica.apply(entries_df, batch_date)
        return replica.table.read()


def upsert_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = LAST_DAY,
    first_missed_day: date = date(2024, 12, 11),
    source: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply to ``customer_data_text``, in order, the days through ``last_day`` that it missed.

    Those are the days after the log's first that it does not have, whether or not the daily job
    has run again since. Without a copy, the job starts from the entries as they stood before
    ``first_missed_day``. Returns the log.
    """
    with job_run(spark, "upsert_catch_up", output_dir) as run:
        entries_df = open_source(spark, data_dir, source).read("customer_data")
        replica = _TextReplica(run)
        replica.fill_if_missing(entries_df, first_missed_day)
        completed_days = set(map(date.fromisoformat, replica.log.loads()))
        first_day = min(completed_days, default=first_missed_day)
        days = (
            first_day + offset * ONE_DAY
            for offset in range((last_day - first_day).days + 1)
        )
        if missed_days := [day for day in days if day not in completed_days]:
            backfill_period = Period(missed_days[0], missed_days[-1])
            with cached(
                filter_by_period(entries_df, "last_updated_at", backfill_period)
            ) as changes_df:
                for day in missed_days:
                    replica.apply(changes_df, day)
        return replica.log.read()


def replica_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    copied_on: date = date(2024, 12, 14),
    source: Database | None = None,
) -> DataFrame:
    """Return form entries that differ between a start-of-day snapshot and the current source."""
    entries_df = open_source(spark, data_dir, source).read("customer_data")
    # Only entries updated since the snapshot can differ, so limit the history lookup to their IDs.
    current_df = _get_latest_versions_in_period(entries_df, Period(first=copied_on))
    history_df = filter_by_period(entries_df, "last_updated_at", before(copied_on))
    snapshot_df = get_latest_versions(
        lookup_join(history_df, current_df.select("id"), "id", "left_semi")
    )

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id", F.struct("*").alias(alias))

    compare_columns = [
        name for name in current_df.columns if name not in ("id", "last_updated_at")
    ]
    changed_fields = differing_fields(F.col("copy"), F.col("source"), compare_columns)
    drift_type = (
        F.when(F.col("copy").isNull(), "missing")
        .when(F.size(changed_fields) > 0, "changed")
        .otherwise("touched")
    )
    changed_columns = F.when(
        F.col("drift") == "changed", F.array_join(changed_fields, ",")
    )
    return (
        pack_as_struct(current_df, "source")
        .join(pack_as_struct(snapshot_df, "copy"), "id", "left")
        .withColumn("drift", drift_type)
        .select(
            "id",
            "drift",
            changed_columns.alias("changed_columns"),
            F.col("copy.last_updated_at").alias("copy_updated_at"),
            F.col("source.last_updated_at").alias("source_updated_at"),
        )
    )


def upsert_entries(target_table: Table, entries_df: DataFrame) -> int:
    """Upsert entries that are new or newer than the stored version, and return their count.

    Batches can therefore be applied in any order and replayed safely. Only the ID range
    partitions that the entries fall into are read, and only changed partitions are rewritten.
    """
    with cached(entries_df):
        existing_df = _read_affected_partitions(target_table, entries_df).select(
            "id", F.col("last_updated_at").alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (
            F.col("last_updated_at") > F.col("_stored")
        )
        updates_df = (
            entries_df.join(existing_df, "id", "left").filter(is_newer).drop("_stored")
        )
        return upsert(target_table, updates_df, ["id"], _id_range())


class _TextReplica:
    """String-typed replica of the form entries, with its log of completed days."""

    def __init__(self, run: Run):
        self._run = run
        self.table = run.table("customer_data_text")
        self.log = run.table("customer_data_upsert_log", UPSERT_LOG_SCHEMA)

    def fill_if_missing(self, entries_df: DataFrame, first_day: date) -> None:
        """Initialize a missing replica from a snapshot as of the start of ``first_day``."""
        if not self.table.exists():
            snapshot_df = stringify_columns(
                _get_latest_versions_in_period(entries_df, before(first_day))
            )
            replace_partitions(self.table, snapshot_df, _id_range())

    def apply(self, entries_df: DataFrame, batch_date: date) -> None:
        """Upsert one day's changes and log the day, unless it is already logged."""
        with cached(
            _get_latest_versions_in_period(entries_df, Period(batch_date, batch_date))
        ) as latest_df:
            batch_df = stringify_columns(latest_df)
            change_counts = (
                None
                if str(batch_date) in self.log.loads()
                else self._effects(batch_df, batch_date)
            )
            rows_written = upsert_entries(self.table, batch_df)
        self._run.record(
            "merged", table="customer_data_text", day=batch_date, rows=rows_written
        )
        if change_counts:
            log_entry = {"batch_date": batch_date, **change_counts, **self._totals()}
            self.log.put(
                str(batch_date),
                literal_frame(self._run.spark, [log_entry], UPSERT_LOG_SCHEMA),
            )

    def _effects(self, batch_df: DataFrame, batch_date: date) -> dict[str, int]:
        """Return the number of rows that a batch inserts, updates and deactivates.

        The counts are checkpointed before the upsert, because a run that fails after it could
        not recompute them on retry.
        """
        output = self._run.output
        checkpoint_path = f"{_PROGRESS_TABLE}/{batch_date}.json"
        if not output.exists(checkpoint_path):
            counts_df = _count_upsert_changes(
                _read_affected_partitions(self.table, batch_df), batch_df
            )
            output.publish_text(checkpoint_path, json.dumps(counts_df.first().asDict()))
        return json.loads(output.read_text(checkpoint_path))

    def _totals(self) -> dict[str, int]:
        """Return total and active row counts, recounting only newly rewritten partitions."""
        output, cache_path, counts_by_folder = (
            self._run.output,
            f"{_PROGRESS_TABLE}/range-sizes.json",
            {},
        )
        if output.exists(cache_path):
            with suppress(json.JSONDecodeError):
                counts_by_folder = json.loads(output.read_text(cache_path))
        folders = {name: load.folder for name, load in self.table.loads().items()}
        rewritten_df = self.table.read(
            name for name in folders if folders[name] not in counts_by_folder
        )
        conditions = {"target_rows": F.lit(True), "active_rows": _is_active()}
        counts_df = row_counts(
            rewritten_df.withColumn("range", _id_range()), conditions, ["range"]
        )
        counts_by_folder |= {
            folders[str(row.range)]: row.asDict() for row in counts_df.collect()
        }
        current_counts = {
            folder: counts_by_folder[folder] for folder in folders.values()
        }
        output.write_text(cache_path, json.dumps(current_counts))
        return {
            name: sum(counts[name] for counts in current_counts.values())
            for name in conditions
        }


def _count_upsert_changes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    was_active = F.col("was_active")
    joined_df = batch_df.join(
        existing_df.select("id", _is_active().alias("was_active")), "id", "left"
    )
    conditions = {
        "inserted": was_active.isNull(),
        "updated": was_active.isNotNull(),
        "deactivated": was_active & ~_is_active(),
    }
    return row_counts(joined_df, conditions)


def _is_active() -> Column:
    return F.col("is_active").eqNullSafe("True")


def _id_range() -> Column:
    return F.call_function("div", F.col("id").cast("bigint"), F.lit(IDS_PER_RANGE))


def _read_affected_partitions(target_table: Table, entries_df: DataFrame) -> DataFrame:
    return read_partitions(
        target_table, count_rows_by_partition(entries_df, _id_range())
    )


def _get_latest_versions_in_period(entries_df: DataFrame, period: Period) -> DataFrame:
    return get_latest_versions(filter_by_period(entries_df, "last_updated_at", period))
