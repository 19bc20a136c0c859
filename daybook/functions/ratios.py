"""Percentages and ratios with the rounding modes used in reports. Division by zero returns null.

Counts are scaled before division so that ties are exactly representable as doubles. The rounding
mode, rather than floating-point error, then determines how they round.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str, whole: str) -> Column:
    """Compute ``100 * part / whole`` without rounding."""
    return F.try_divide(F.col(part) * 100, F.col(whole))


def whole_percent(part: str, whole: str) -> Column:
    """Compute the percentage as an integer, using half-even rounding."""
    return F.bround(percent(part, whole)).cast("bigint")


def percent_text(part: str, whole: str) -> Column:
    """Format the percentage as a string such as ``47%``, using half-up rounding."""
    return F.concat(F.round(percent(part, whole)).cast("bigint"), F.lit("%"))


def two_decimal_percent(part: str, whole: str) -> Column:
    """Compute the percentage to two decimal places, using half-up rounding."""
    return F.round(F.try_divide(F.col(part) * 10_000, F.col(whole))) / 100


def divide_half_even(amount: Column, count: Column) -> Column:
    """Divide a decimal ``amount`` by an integer ``count``, rounding half-even to two places.

    Spark rounds the result of decimal division, which can turn a near-tie into a tie. To avoid
    double rounding, use integer division in units of 0.005 and adjust for a nonzero remainder.
    """
    scaled_amount = amount * 200
    divisor = F.nullif(count, F.lit(0))
    adjustment = F.signum(scaled_amount % divisor) * F.signum(divisor) / 2
    return (
        F.bround((F.call_function("div", scaled_amount, divisor) + adjustment) / 2)
        / 100
    )
