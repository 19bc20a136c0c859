"""Reporting periods and timezone-naive time arithmetic.

Timestamps are stored as ``timestamp_ntz`` values in UTC. Nothing here depends on the session
time zone, so results are the same on every cluster.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
UTC_OFFSET = timedelta(0)


def timestamp_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )

    def holds_date(self, column: str) -> Column:
        """Check whether a date column falls within the period."""
        date_col = F.col(column)
        condition = date_col.isNotNull()
        if self.first:
            condition &= date_col >= self.first
        if self.last:
            condition &= date_col <= self.last
        return condition

    def holds_time(self, column: str, utc_offset: timedelta = UTC_OFFSET) -> Column:
        """Check whether a timestamp column falls within the period, in UTC plus ``utc_offset``.

        The offset is applied to the bounds rather than the column to allow predicate pushdown.
        """

        def get_day_start(day: date) -> Column:
            return timestamp_literal(datetime.combine(day, time()) - utc_offset)

        timestamp_col = F.col(column)
        condition = timestamp_col.isNotNull()
        if self.first:
            condition &= timestamp_col >= get_day_start(self.first)
        if self.last:
            condition &= timestamp_col < get_day_start(self.last + ONE_DAY)
        return condition

    def utc_days(self, utc_offset: timedelta) -> "Period":
        """Return the UTC dates that overlap this period, interpreted in UTC plus ``utc_offset``."""
        pad_start = ONE_DAY * (utc_offset > UTC_OFFSET)
        pad_end = ONE_DAY * (utc_offset < UTC_OFFSET)
        return Period(
            self.first and self.first - pad_start, self.last and self.last + pad_end
        )


ALL_TIME = Period()


def before(day: date) -> Period:
    """Return the period covering all dates strictly before ``day``."""
    return Period(last=day - ONE_DAY)


def last_n_days(run_date: date, days: int) -> Period:
    """Return the last ``days`` complete days before the run date."""
    return Period(run_date - days * ONE_DAY, run_date - ONE_DAY)


def yesterday(run_date: date) -> Period:
    """Return the period covering the day before the run date."""
    return last_n_days(run_date, 1)


def month_to_date(run_date: date) -> Period:
    """Return the month-to-date period, excluding the run date; empty on the first of a month."""
    return Period(run_date.replace(day=1), run_date - ONE_DAY)


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def calendar_month(day: date, months_back: int = 0) -> Period:
    """Return the full calendar month ``months_back`` months before ``day``."""
    return Period(
        month_start(day, months_back), month_start(day, months_back - 1) - ONE_DAY
    )
