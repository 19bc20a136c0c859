"""Readers for landed CSV files: manually uploaded spreadsheets and sharded table exports."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.columns import quoted

# Spark CSV options for quotes escaped by doubling. Without charToEscapeQuoteEscaping, the parser
# treats a NUL character next to a quote as an escape and drops it.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class CsvFeed:
    """A feed of CSV files with one record per line and embedded quotes escaped by doubling."""

    name: str
    header: str
    banner_lines: int = 0

    @property
    def columns(self) -> list[str]:
        """The column names parsed from the header."""
        return next(csv.reader([self.header]))

    def has_header(self) -> Column:
        """Check whether a file's ``body`` has the expected header after its banner lines."""
        pattern = rf"\A(?:[^\n]*\n){{{self.banner_lines}}}\Q{self.header}\E\r?(?:\n|\z)"
        return F.col("body").isNotNull() & F.col("body").rlike(pattern)

    def rows(
        self, files: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the feed's data rows, skipping files without the expected header."""
        return self.lines(
            files.filter(self.has_header()),
            passthrough_columns,
            skip=self.banner_lines + 1,
        )

    def lines(
        self, files: DataFrame, passthrough_columns: Sequence[str] = (), skip: int = 0
    ) -> DataFrame:
        """Parse the non-empty lines of the feed's files into string columns.

        Empty and missing fields are null, extra fields are ignored, and whitespace is preserved.
        ``passthrough_columns`` come first in the output. They may include any column of ``files``
        as well as ``position``, the zero-based line number within the file.
        """
        schema = ", ".join(f"{quoted(name)} string" for name in self.columns)
        parsed_row = F.from_csv("line", schema, DOUBLED_QUOTES)
        return (
            files.filter(F.col("feed") == self.name)
            .select(
                "*", F.posexplode(F.split("body", r"\r?\n")).alias("position", "line")
            )
            .filter((F.col("position") >= skip) & (F.col("line") != ""))
            # The generator blocks predicate pushdown, so later filters do not each reparse the line.
            .select(*passthrough_columns, F.inline(F.array(parsed_row)))
        )


# The expected header of each feed, as documented.
POST_SHEET = CsvFeed(
    "post_sheet",
    "Post title,Post link,Post type,Created date,Impressions,Views (video),Likes,"
    "Engagement rate (pct)",
    banner_lines=1,
)
SCORE_MASTER = CsvFeed(
    "score_master", 'Mobile No.,Score: Completed-At,"Risk/Return, Band"'
)
POLICY_EVALUATION = CsvFeed(
    "policy_evaluation", "Policy Id,User Code,Plan Name,Cover in Lakh,Start Date"
)
TERM_PLANS = CsvFeed("term_plans", "Plan Id,Plan Name,Max Entry Age")

EXPORT_HEADERS = {
    feed.name: feed.header for feed in (SCORE_MASTER, POLICY_EVALUATION, TERM_PLANS)
}


class LandedExports:
    """Exposes landing bucket feeds as tables. Only feeds listed in ``headers`` can be read."""

    def __init__(self, files: DataFrame, headers: Mapping[str, str] = EXPORT_HEADERS):
        self._files = files
        self._headers = headers

    def table_names(self) -> list[str]:
        """List the feeds with at least one landed file, without reading file contents."""
        return sorted(
            row.feed for row in self._files.select("feed").distinct().collect()
        )

    def read(self, name: str) -> DataFrame:
        """Read all shards of an export that have the expected header."""
        if name not in self._headers:
            raise LookupError(f"No header is documented for {name}.")
        feed = CsvFeed(name, self._headers[name])
        if self._files.filter((F.col("feed") == name) & feed.has_header()).isEmpty():
            raise FileNotFoundError(f"No file of {name} has the documented header.")
        return feed.rows(self._files)
