"""Default dates for job settings.

Jobs never use the system clock to decide what to compute, so any past run is reproducible. The
CLI does not fall back to the run date below: scheduled runs must pass one explicitly.
"""

from datetime import date, timedelta

RUN_DATE = date(2024, 12, 16)
LAST_DAY = RUN_DATE - timedelta(days=1)

# Earliest date in the app's data.
FIRST_DAY = date(2024, 3, 1)
