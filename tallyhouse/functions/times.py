"""Helpers for load timestamps and date parts.

All timestamps are UTC wall-clock values of type ``timestamp_ntz``. ``date_format``, ``date_trunc``
and ``timestamp_seconds`` are avoided because their results depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
LOAD_INTERVAL = 2 * HOUR

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), _from_epoch_seconds(seconds)
    )


def to_epoch(time: Column) -> Column:
    """Convert ``time`` to epoch seconds, rounding down."""
    truncated = F.unix_timestamp(time)
    # Truncation rounds fractional timestamps before 1970 up to the next second; correct for that.
    return truncated - (_from_epoch_seconds(truncated) > time).cast("bigint")


def parse_stamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string as a date; null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_timestamp(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_stamp_millis(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    fraction = F.split_part(time.cast("string"), F.lit("."), F.lit(2))
    return F.concat(format_timestamp(time), F.lit("."), F.rpad(fraction, 3, "0"))


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``time``."""
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed duration from ``start`` to ``end`` in seconds, to six decimals."""
    return (end - start).cast("decimal(18,6)")


def period_start(time: Column, length: int = LOAD_INTERVAL) -> Column:
    """Floor ``time`` to the start of its epoch-aligned interval of ``length`` seconds."""
    epoch_seconds = to_epoch(time)
    return _from_epoch_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(length)))


def calendar_parts(time: Column) -> dict[str, Column]:
    """Extract date dimension attributes, using the ISO weekday and week but the calendar year."""
    parts = {
        "hour": F.hour(time),
        "day_of_month": F.dayofmonth(time),
        "day_of_week": F.weekday(time) + 1,
        "week": F.weekofyear(time),
        "month": F.month(time),
        "quarter": F.quarter(time),
        "year": F.year(time),
    }
    return {name: part.cast("bigint").alias(name) for name, part in parts.items()}


def _from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), seconds)
