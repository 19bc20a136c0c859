"""The first step of every JSON ingestion job: parse the feed once and report unreadable files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.runs import Run
from daybook.session import cached, materialize
from daybook.sources.json_feeds import OK, JsonFeed, read_pulls


@contextmanager
def readable_pulls(run: Run, files: DataFrame, feed: JsonFeed) -> Iterator[DataFrame]:
    """Parse the feed's files and yield the readable ones.

    Unreadable files do not fail the job. They trigger an alert and are listed in the table
    ``unreadable/<feed>``, which is overwritten on every run.
    """
    with cached(read_pulls(files, feed)) as pulls:
        is_valid = F.col("verdict") == OK
        unreadable_table = run.table(f"unreadable/{feed.name}")
        unreadable_table.replace(pulls.filter(~is_valid).drop("records"))
        if unreadable_count := pulls.filter(~is_valid).count():
            run.alert("unreadable files", feed=feed.name, files=unreadable_count)
        yield pulls.filter(is_valid)


def materialize_pulls(files: DataFrame, feed: JsonFeed) -> DataFrame:
    """Parse the feed once, materialize it to shared storage and return the readable files."""
    pulls = read_pulls(files, feed).select(
        "account_id", "file_date", "file_id", "verdict", "records"
    )
    return materialize(pulls, feed.name).filter(F.col("verdict") == OK)
