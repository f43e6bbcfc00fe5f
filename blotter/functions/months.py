"""Calendar arithmetic on dates and ``timestamp_ntz``, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)
_LABEL_PATTERN = "MM-yyyy"


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``MM-yyyy``. Labels do not sort chronologically."""
    return F.date_format(date_col, _LABEL_PATTERN)


def month_of_label(label: Column | str) -> Column:
    """Parse a ``month_label`` into the first day of that month."""
    return F.try_to_date(label, _LABEL_PATTERN)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def month_number(date_col: Column | str) -> Column:
    """Return calendar months since January 1970, for month differences and window frames."""
    return (F.year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return (day.year - _EPOCH.year) * 12 + day.month - 1


def month_of_number(number: Column | str) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return F.add_months(F.lit(_EPOCH), number)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; 0 on the same day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def utc_seconds(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to whole epoch seconds."""
    return (timestamp_ntz - F.lit(_EPOCH).cast("timestamp_ntz")).cast("long")


def utc_wall_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.unix_seconds(timestamp).cast(
        "interval second"
    )
