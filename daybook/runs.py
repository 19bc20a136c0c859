"""Output locations and logging for a job run.

All jobs can share one output directory::

    <output>/tables/<table>/          output tables
    <output>/reports/<job>/           text reports
    <output>/progress/<job>/          streaming checkpoints
    <output>/journal/<job>-<run>.json run log, one JSON object per line
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.files import Folder
from daybook.operators.time_range import PARTITION_SUFFIX
from daybook.session import new_staging_path
from daybook.sinks.daily import DailyTable
from daybook.sinks.tables import Table

Result = TypeVar("Result")

RUN_LOG_SCHEMA = (
    "job string, run_id string, logged_at timestamp, alert boolean, event string, "
    "facts map<string,string>"
)

log = logging.getLogger("daybook")


class Run:
    """The outputs of one job run. Uses a new staging directory if no output directory is given."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None):
        self.spark = spark
        self.job = job
        self.id = uuid.uuid4().hex
        self.output = Folder(spark, output_dir or new_staging_path(spark, job))
        self.tables_dir = self.output.child("tables")
        self._entries: list[str] = []
        self._saving = threading.Lock()

    def table(self, name: str, schema: str | StructType | None = None) -> Table:
        """Return a table in the output directory."""
        return Table(self.spark, f"{self.tables_dir}/{name}", schema)

    def daily_table(
        self, name: str, schema: str | StructType, time_column: str
    ) -> DailyTable:
        """Return an append-only table in the output directory, partitioned by day."""
        return DailyTable(self.spark, f"{self.tables_dir}/{name}", schema, time_column)

    def write_report(self, report_key: object, text: str) -> None:
        """Write a text report, overwriting any earlier report for this job with the same key."""
        self.output.write_text(f"reports/{self.job}/{report_key}.txt", text)

    def record(self, event: str, **details: object) -> None:
        """Log an informational event, such as the number of rows written."""
        log.info("%s: %s %s", self.job, event, details)
        self._note(event, details, alert=False)

    def alert(self, event: str, **details: object) -> None:
        """Log an event that needs human attention and flush the run log immediately."""
        log.warning("%s: %s %s", self.job, event, details)
        self._note(event, details, alert=True)
        self.save_journal()

    def attempt(
        self, step: str, action: Callable[[], Result], *, alert: bool = True
    ) -> Result | None:
        """Run an optional step. If it fails, log the error and return None."""
        try:
            return action()
        except Exception as error:
            log_event = self.alert if alert else self.record
            log_event("step failed", step=step, error=format_error(error))
            return None

    def save_journal(self) -> None:
        """Write all entries logged so far to the run log file."""
        with self._saving:
            self.output.write_text(
                f"journal/{self.job}-{self.id}.json", "".join(self._entries)
            )

    def _note(self, event: str, details: dict, *, alert: bool) -> None:
        entry = {
            "job": self.job,
            "run_id": self.id,
            "logged_at": datetime.now(timezone.utc).isoformat(),
            "alert": alert,
            "event": event,
            "facts": details,
        }
        self._entries.append(json.dumps(entry, default=str) + "\n")


@contextmanager
def job_run(spark: SparkSession, job: str, output_dir: str | None) -> Iterator[Run]:
    """Yield a ``Run`` and log its outcome. Exceptions are logged as alerts and re-raised."""
    run = Run(spark, job, output_dir)
    try:
        yield run
    except Exception as error:
        run.alert("job failed", error=format_error(error))
        raise
    run.record("job succeeded")
    run.save_journal()


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current rows of a table in an output directory."""
    folder = Folder(spark, f"{output_dir}/tables/{name}")
    if not any(f"{PARTITION_SUFFIX}=" in entry for entry in folder.names()):
        return Table(spark, folder.path).read()
    df = spark.read.parquet(folder.path)
    return df.drop(
        *(column for column in df.columns if column.endswith(PARTITION_SUFFIX))
    )


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log entries of all runs that used an output directory."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(f"{output_dir}/journal")


def format_error(error: Exception) -> str:
    """Return the exception type and message without the trailing Java stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"
