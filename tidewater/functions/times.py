"""Time parsing that is strict, total and independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant as the event feed sends it: date, 'T', time with optional
# fraction, and a mandatory zone, either 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# The weather feed's hour stamp: yyyy-MM-ddTHH:mm, no seconds and no zone; the
# service is asked for UTC, so the stamp is read as UTC.
WEATHER_HOUR_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 instant with zone to a timestamp; anything else (no zone,
    impossible dates, free text, empty, null) to null."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_weather_hour(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` read as UTC; seconds, text or null give null."""
    c = _col(c)
    return F.when(c.rlike(WEATHER_HOUR_PATTERN), F.concat(c, F.lit(":00Z")).try_cast("timestamp"))


HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def floor_hour(c: Column | str) -> Column:
    """Floor a timestamp to its UTC hour (10:59 becomes 10:00), whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / HOUR_MICROS) * HOUR_MICROS)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in hours, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(HOUR_MICROS))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / DAY_MICROS).cast("int"))


def day_start(c: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(_col(c)).cast("long") * DAY_MICROS)
