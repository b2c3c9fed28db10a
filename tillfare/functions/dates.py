"""Date parsing and calendar expressions. Dates are never converted to timestamps."""

from datetime import UTC, datetime

from tillfare.functions.sql import quote_literals
from tillfare.functions.text import full_match

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

_YEAR = "(?!0000)[0-9]{4}"
_PADDED_NAME_WIDTH = 9


def has_day_first_shape(text: str) -> str:
    """Check that a string has the exact ``dd-MM-yyyy`` format, without validating the date."""
    return full_match(text, "[0-9]{2}-[0-9]{2}-[0-9]{4}")


def parse_day_first(text: str) -> str:
    """Parse a date like ``23-06-2023`` or ``1-3-2023``. Return null for other formats and invalid dates."""
    day = f"substring_index({text}, '-', 1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    iso_date = f"concat(right({text}, 4), '-', {month}, '-', {day})"
    return f"CASE WHEN {full_match(text, '[0-9]{1,2}-[0-9]{1,2}-' + _YEAR)} THEN try_cast({iso_date} AS date) END"


def parse_year_month(text: str) -> str:
    """Parse a month like ``2024-03`` or ``2024-3`` to its first day. Return null for invalid input."""
    return f"CASE WHEN {full_match(text, _YEAR + '-(?:0?[1-9]|1[0-2])')} THEN try_cast({text} AS date) END"


def year_month(date: str) -> str:
    """Format a date as ``yyyy-MM``, such as ``2023-03``."""
    return f"concat(lpad(year({date}), 4, '0'), '-', lpad(month({date}), 2, '0'))"


def month_index(date: str) -> str:
    """Return a sequential month index that increases by one per calendar month."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_name(date: str) -> str:
    """Return the full English name of a date's month."""
    return f"elt(month({date}), {quote_literals(MONTH_NAMES)})"


def day_name(date: str) -> str:
    """Return the full English name of a date's weekday."""
    return f"elt(dayofweek({date}), {quote_literals(DAY_NAMES)})"


def pad_name(name: str) -> str:
    """Right-pad a month or day name with spaces to the length of the longest name."""
    return f"rpad({name}, {_PADDED_NAME_WIDTH}, ' ')"


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def load_timestamp(loaded_at: datetime | None = None) -> str:
    """Return a UTC timestamp literal (default: now), so all rows in a load get the same timestamp."""
    timestamp = loaded_at or datetime.now(UTC)
    return f"TIMESTAMP_NTZ'{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%d %H:%M:%S.%f}'"
