"""Parsers for raw string columns. Malformed values become null instead of failing the job."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.periods import timestamp_literal

# Fits the high-precision amounts that ad networks send, with headroom for exact scaling. Amounts
# that overflow this type must be represented as doubles, as in ``parse_amount_parts``.
MONEY_TYPE = "decimal(28,15)"

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return _cast_if_matches(text, "[+-]?[0-9]+", "bigint")


def plain_decimal(text: Column) -> Column:
    """Parse a number with no exponent or thousands separators as a double."""
    return _cast_if_matches(text, _DECIMAL, "double")


def number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with an optional exponent, rejecting literals such as ``NaN``."""
    return _cast_if_matches(text, f"{_DECIMAL}(?:[eE][+-]?[0-9]{{1,3}})?", data_type)


def parse_integer(text: Column) -> Column:
    """Parse an integer in any decimal notation, such as ``7.0`` or ``1e3``, as a bigint."""
    value = number(text, "decimal(38,19)")
    return F.coalesce(
        whole_number(text), F.when(value % 1 == 0, value.try_cast("bigint"))
    )


def parse_amount_parts(text: Column) -> tuple[Column, Column]:
    """Parse an amount into two addends: (``MONEY_TYPE`` value, 0), or (0, double) on overflow."""
    exact = number(text, MONEY_TYPE)
    return F.zeroifnull(exact), F.when(exact.isNotNull(), 0.0).otherwise(number(text))


def first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits, such as the id in ``urn:net:campaign:42``."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def iso_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _ISO_DATE, "date")


def iso_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(
        text, _ISO_DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "timestamp_ntz"
    )


def month_first_date(text: Column) -> Column:
    """Parse a valid date in ``MM/dd/yyyy`` format."""
    pattern = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def date_from_parts(parts: Column) -> Column:
    """Build a date from a struct of ``year``, ``month`` and ``day`` strings; null if invalid."""
    year, month, day = (
        parts[name].try_cast("int") for name in ("year", "month", "day")
    )
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(
        year.between(datetime.min.year, datetime.max.year), midnight.cast("date")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp; null outside the years 1 to 9999."""
    min_ms, max_ms = (
        (bound - _EPOCH) // _MILLISECOND for bound in (datetime.min, datetime.max)
    )
    timestamp = timestamp_literal(_EPOCH) + F.lit(_MILLISECOND) * millis
    return F.when(millis.between(min_ms, max_ms), timestamp)
