"""Time columns.

Plant time is wall-clock text with no zone.  It is kept as TIMESTAMP_NTZ so that
results never depend on the session time zone; arithmetic goes through
microseconds since the NTZ epoch, which is zone-free as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less "yyyy-MM-dd HH:mm:ss" with an optional fraction, after the 'T'
# separator has been replaced by a space and the text cut to 23 characters.
PLANT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Offset of the plant clock from UTC, in hours (the plant runs on UTC+09:00).
PLANT_UTC_OFFSET_HOURS = 9

MICROS_PER_SECOND = 1_000_000


def ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_plant_time(text: Column) -> Column:
    """Plant time text -> TIMESTAMP_NTZ with millisecond precision.

    Every 'T' becomes a space and only the first 23 characters are read, so a
    microsecond fraction is truncated (never rounded) and a trailing zone suffix
    after a fraction is dropped.  Anything that is not a full
    ``yyyy-MM-dd HH:mm:ss[.fff]`` text gives NULL instead of failing the job.
    """
    cut = F.substring(F.replace(text, F.lit("T"), F.lit(" ")), 1, 23)
    return F.when(cut.rlike(PLANT_TIME_PATTERN), cut.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from the NTZ epoch; independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz_epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, ntz_epoch())


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Elapsed whole seconds, truncated toward zero (00.900 -> 05.100 is 4)."""
    return F.timestamp_diff("SECOND", start, end)


def millis_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", start, end)


def truncate_to_hour(ts: Column) -> Column:
    """Hour start of an NTZ timestamp, staying NTZ (date_trunc would add a zone)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def plant_time_to_instant_micros(ts: Column) -> Column:
    """Epoch microseconds (UTC) of a plant wall-clock time read as UTC+09:00."""
    return epoch_micros(ts) - F.lit(PLANT_UTC_OFFSET_HOURS * 3600 * MICROS_PER_SECOND)


def instant_micros(ts: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP (instant) column."""
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """The start of the UTC day containing an instant, as a TIMESTAMP; zone-independent."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(86400)) * F.lit(86400))


def utc_hour(ts: Column) -> Column:
    """The UTC hour containing an instant, as a TIMESTAMP; zone-independent."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
