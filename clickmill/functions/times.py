"""Derive UTC calendar fields from epoch milliseconds.

These functions use epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    replace,
    timestamp_millis,
    trunc,
    when,
)

from clickmill.functions.text import ColumnOrName, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Inclusive hour range of each daypart; all other hours count as night.
WORK_HOURS = (9, 17)
EVENING_HOURS = (18, 23)

# Years 1 to 9999, the range that a yyyyMMdd key can represent.
CALENDAR_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
# The range of a Spark timestamp, with headroom for window arithmetic.
TIMESTAMP_RANGE_MS = (-9 * 10**15, 9 * 10**15)


def time_bucket(ms: ColumnOrName, width_ms: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``width_ms`` that contains the timestamp."""
    return floor(as_column(ms) / width_ms)


def event_time(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp for windows and watermarks."""
    ms = as_column(ms)
    return timestamp_millis(when(ms.between(*TIMESTAMP_RANGE_MS), ms))


def utc_day(ms: ColumnOrName) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    ms = as_column(ms)
    return date_from_unix_date(
        time_bucket(when(ms.between(*CALENDAR_RANGE_MS), ms), DAY_MS).cast("int")
    )


def day_key(ms: ColumnOrName) -> Column:
    """The date as ``yyyyMMdd``, the form that names archive and snapshot folders."""
    return replace(utc_day(ms).cast("string"), lit("-"))


def utc_week(ms: ColumnOrName) -> Column:
    """Return the start date (Monday) of the week."""
    return trunc(utc_day(ms), "week")


def utc_hour(ms: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return pmod(time_bucket(ms, HOUR_MS), lit(24)).cast("int")


def weekday_number(ms: ColumnOrName) -> Column:
    """Return the weekday, from 0 (Monday) to 6 (Sunday). The Unix epoch fell on a Thursday."""
    return pmod(time_bucket(ms, DAY_MS) + WEEKDAYS.index("thu"), lit(7)).cast("int")


def weekday_name(ms: ColumnOrName) -> Column:
    """Return the abbreviated weekday name, ``mon`` to ``sun``."""
    return get(lit(list(WEEKDAYS)), weekday_number(ms))


def daypart(ms: ColumnOrName) -> Column:
    """Classify a timestamp as ``work``, ``evening`` or ``night``. A null timestamp counts as night."""
    hour = utc_hour(ms)
    return (
        when(hour.between(*WORK_HOURS), "work")
        .when(hour.between(*EVENING_HOURS), "evening")
        .otherwise("night")
    )


def parse_day_key(key: str) -> date | None:
    """Parse a directory's ``yyyyMMdd`` key, returning None if it is not a valid date."""
    try:
        return date.fromisoformat(key) if len(key) == 8 and key.isdigit() else None
    except ValueError:
        return None
