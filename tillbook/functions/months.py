"""Date and time column functions. All are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_from_unix_date,
    find_in_set,
    floor,
    get,
    lit,
    lower,
    make_date,
    octet_length,
    pmod,
    regexp_extract,
    split,
    unix_micros,
    when,
)

from tillbook.functions.text import trimmed

# Month names as they appear in sheet headers and CSV files.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Limit dates to the full years that fit in a nanosecond timestamp, so any consumer can read them.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def strict_year(text: Column) -> Column:
    """Parse a year such as ``2024`` or ``2024.0``, returning null if it is malformed or out of range."""
    digits = regexp_extract(text, r"(?U)\A\s*+([0-9]{4})(?:\.0*+)?\s*+\z", 1)
    # Fast path: four bytes that cast to an in-range number must be four digits, so most values skip the regex.
    year = when(octet_length(text) == 4, text).otherwise(digits).try_cast("smallint")
    return when(year.between(FIRST_YEAR, LAST_YEAR), year)


def month_number(text: Column) -> Column:
    """Parse a three-letter month name to 1-12, ignoring case and padding. Return null if it is invalid."""
    month = find_in_set(lower(trimmed(text)), lit(",".join(MONTH_NAMES).lower()))
    return when(month > 0, month).cast("tinyint")


def month_name(month: Column) -> Column:
    """Convert a month number (1-12) to its abbreviation (``Jan`` to ``Dec``)."""
    return get(split(lit(",".join(MONTH_NAMES)), ","), month - 1)


def month_start(year: Column | str, month: Column | str | int = 1) -> Column:
    """Return the first day of the given month, which defaults to January."""
    return make_date(year, lit(month) if isinstance(month, int) else month, lit(1))


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so month differences are a simple subtraction."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return month_start(floor(index / 12).cast("int"), pmod(index, 12).cast("int") + 1)


def month_mask(month: Column) -> Column:
    """Aggregate month numbers into a bitmask in which bit ``m`` is set if month ``m`` is present."""
    return coalesce(bit_or(call_function("shiftleft", lit(1), month)), lit(0))


def count_distinct_months(month: Column) -> Column:
    """Count the distinct month numbers in a group without the extra shuffle of ``count_distinct``."""
    return bit_count(month_mask(month))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used for time comparisons."""
    return duration // timedelta(microseconds=1)


def period_number(microseconds: Column, period: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``period`` using exact integer arithmetic."""
    period_micros = lit(to_micros(period))
    return call_function(
        "div", microseconds - pmod(microseconds, period_micros), period_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_number(unix_micros(timestamp), timedelta(days=1)).cast("int")
    )
