"""Meeting outcomes, monthly targets and the working calendar."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED = "Completed"

# Status values that advisers use to record a customer no-show.
NO_SHOW_STATUSES = ("Not Attended", "Not attended", "No Show")


@dataclass(frozen=True)
class MeetingType:
    """A meeting type's customer master columns and the statuses that mean it was held."""

    date_column: str
    status_column: str
    held_statuses: tuple[str, ...]

    def was_held(self) -> Column:
        """Check whether a customer master row's meeting of this type was held."""
        return F.col(self.status_column).isin(*self.held_statuses)


TARGETED_MEETINGS = {
    "discovery": MeetingType(
        "discovery_appointment_date", "discovery_meeting_status", (COMPLETED,)
    ),
    "consultation": MeetingType(
        "plan_appointment_date",
        "plan_meeting_status",
        (COMPLETED, "completed", "Not Interested", "Future Prospect"),
    ),
}

# Target number of meetings held per month.
MONTHLY_TARGETS = {"discovery": 1048, "consultation": 801}

# Days without meetings. Weekends are working days.
HOLIDAYS = tuple(date.fromisoformat(day) for day in """
        2024-03-08 2024-03-25 2024-03-29 2024-04-10 2024-04-14 2024-04-17 2024-04-21 2024-05-01
        2024-06-17 2024-07-17 2024-08-15 2024-08-19 2024-09-07 2024-10-02 2024-10-13 2024-11-01
        2024-11-02 2024-11-15 2024-12-25
    """.split())


def with_required_run_rate(
    progress: DataFrame, run_date: Column, holidays: Sequence[date]
) -> DataFrame:
    """Add the month's working days left and the daily rate to reach ``target`` from ``done``."""
    remaining_dates = F.sequence(run_date, F.last_day(run_date))
    working_days = F.filter(remaining_dates, lambda day: ~day.isin(list(holidays)))
    return progress.withColumns(
        {
            "days_left": F.size(working_days).cast("bigint"),
            "remaining": F.col("target") - F.col("done"),
        }
    ).withColumn("asking_rate", F.ceil(F.try_divide("remaining", "days_left")))
