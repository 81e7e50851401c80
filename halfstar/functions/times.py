"""Extract UTC date and time fields from epoch seconds.

Fields are computed directly from the numeric value, independent of the session time zone.
Timestamps outside the years 1 to 9999 (usually milliseconds logged as seconds) return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_time(ts: str = "ts") -> Column:
    """Check whether the timestamp is non-null and in the supported range. Never returns null."""
    return F.col(ts).isNotNull() & F.col(ts).between(
        MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )


def period_number(period_seconds: int, ts: str = "ts") -> Column:
    """Return the number of periods of the given length since the epoch, rounded down."""
    return F.when(is_valid_time(ts), F.floor(F.col(ts) / period_seconds))


def utc_date(ts: str = "ts") -> Column:
    """Return the date in the proleptic Gregorian calendar."""
    return F.date_from_unix_date(period_number(SECONDS_PER_DAY, ts).cast("int"))


def utc_datetime(ts: str = "ts") -> Column:
    """Return the UTC date and time as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.when(is_valid_time(ts), F.col(ts)), epoch)


def utc_year(ts: str = "ts") -> Column:
    """Return the calendar year."""
    return F.year(utc_date(ts))


def utc_hour(ts: str = "ts") -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.pmod(period_number(SECONDS_PER_HOUR, ts), F.lit(24)).cast("int")


def utc_weekday(ts: str = "ts") -> Column:
    """Return the day of the week, 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(ts))


CALENDAR_UNITS = {"year": utc_year, "hour": utc_hour, "weekday": utc_weekday}


def calendar_columns(*units: str, ts: str = "ts") -> list[Column]:
    """Return a column for each given unit (``year``, ``hour``, ``weekday``), named after it."""
    return [CALENDAR_UNITS[unit](ts).alias(unit) for unit in units]
