"""Parsing of creation timestamps and derivation of local date keys.

All functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8

# Example created_at value: "Mon Feb 29 16:05:09 +0000 2016".
_CREATED_AT_PATTERN = (
    r"^[A-Za-z]{3} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d"
    r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800) (?!0000)\d{4}\z"
)
_FORMAT_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(created_at: Column) -> Column:
    """Parse ``created_at`` into a timestamp, or null if invalid. The weekday is not validated."""
    parsed = F.try_to_timestamp(
        F.substr(created_at, F.lit(5)), F.lit(_FORMAT_AFTER_WEEKDAY)
    )
    return F.when(created_at.rlike(_CREATED_AT_PATTERN), parsed)


def to_local_time(timestamp: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Convert ``timestamp`` to a local ``TIMESTAMP_NTZ`` at a fixed UTC offset."""
    local_epoch = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL {offset_hours:d} HOURS"
    )
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), local_epoch)


def month_key(local_time: Column) -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return F.year(local_time) * 100 + F.month(local_time)


def date_key(local_time: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return month_key(local_time) * 100 + F.dayofmonth(local_time)


def epoch_day(local_time: Column) -> Column:
    """Return days since the Unix epoch. Unlike date keys, these can be subtracted across months."""
    return F.unix_date(F.to_date(local_time))
