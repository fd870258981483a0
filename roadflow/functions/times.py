"""UTC time parts computed from epoch microseconds.

These do not depend on the session time zone, so a job gives the same days,
hours and buckets whatever zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as '2 minutes', '15 seconds' or '1 day'."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * scale


def _floor_micros(c, step: int) -> Column:
    """Epoch microseconds rounded down to a multiple of ``step``, in exact integer arithmetic."""
    micros = F.unix_micros(_col(c))
    return micros - F.pmod(micros, F.lit(step))


def utc_floor(c, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the time."""
    return F.timestamp_micros(_floor_micros(c, seconds * MICROS_PER_SECOND))


def utc_hour_start(c) -> Column:
    return utc_floor(c, 3600)


def utc_day_start(c) -> Column:
    return utc_floor(c, 86400)


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date((_floor_micros(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day, 0-23."""
    in_day = F.pmod(F.unix_micros(_col(c)), F.lit(MICROS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(c) -> Column:
    """ISO weekday of the UTC date, Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    days = (_floor_micros(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("long")
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(earlier, later) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


# An ISO 8601 time that names its zone: a trailing zone letter or id (Z, UTC,
# Europe/Paris) or a numeric offset after the time of day.
_ZONED = r"([A-Za-z]\s*$)|([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?\s*[+-][0-9]{2}(:?[0-9]{2})?\s*$)"


_DATED = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def seconds_to_utc(seconds) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999."""
    s = _col(seconds)
    return F.when(s.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(s))


def iso_to_utc(text) -> Column:
    """Parse an ISO 8601 string to a timestamp; a time without a zone is UTC.

    Strings naming a zone or offset convert to UTC from it. Zone-less strings
    are read as wall-clock time and rebuilt in UTC from their fields, so the
    result never depends on the session time zone. Unparseable text gives null.
    """
    s = _col(text)
    local = s.try_cast("timestamp_ntz")
    as_utc = F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.date_part(F.lit("SECOND"), local),
        F.lit("UTC"),
    )
    # A time of day alone would be read as today's.
    return F.when(s.rlike(_DATED), F.when(s.rlike(_ZONED), s.try_cast("timestamp")).otherwise(as_utc))
