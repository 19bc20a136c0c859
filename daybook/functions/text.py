"""String predicates and formatting helpers for reports."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings (case- and whitespace-sensitive)."""
    return any_of(text.contains(substring) for substring in substrings)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case for ASCII letters only."""
    return text.rlike(rf"(?i)\Q{substring}\E")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def format_total_with_delta(total_col: str, delta_col: str) -> Column:
    """Format a total and its increase as a string such as ``120 (+4)``."""
    return F.concat(F.col(total_col), F.lit(" (+"), F.col(delta_col), F.lit(")"))
