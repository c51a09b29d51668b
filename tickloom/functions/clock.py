"""UTC timestamp helpers for dates, time buckets, ISO 8601 strings and market hours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    next_day,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60

# Exchange time zone and regular trading hours.
MARKET_ZONE = "America/New_York"
MARKET_OPENS = "09:30:00"
MARKET_CLOSES = "16:00:00"


def time_bucket(ts: Column | str, minutes: float) -> Column:
    """Return the index of the UTC-aligned bucket of width ``minutes`` that contains the timestamp."""
    return floor(unix_seconds(ts) / (minutes * 60))


def time_bucket_start(ts: Column | str, minutes: int) -> Column:
    """Return the start of the UTC-aligned bucket of width ``minutes`` that contains the timestamp."""
    return timestamp_seconds(time_bucket(ts, minutes) * (minutes * 60))


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, MINUTES_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def minutes_before(ts: Column, minutes: int) -> Column:
    """Subtract elapsed minutes from a timestamp. Interval arithmetic would depend on DST in the session time zone."""
    return timestamp_micros(unix_micros(ts) - minutes * MICROS_PER_MINUTE)


def to_local_timestamp(ts: Column | str, time_zone: str | None = None) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone`` (UTC by default), as a ``TIMESTAMP_NTZ``."""
    utc_ts = timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ts) if time_zone else utc_ts


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, with six fractional digits unless they are all zero."""
    text = replace(to_local_timestamp(ts).cast("string"), lit(" "), lit("T"))
    is_whole_second = unix_micros(ts) % MICROS_PER_SECOND == 0
    return when(is_whole_second, text).otherwise(
        rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    )


def parse_utc(text: Column, separators: str = "T") -> Column:
    """Parse a UTC timestamp with up to six fractional digits; return null for invalid input.

    ``separators`` lists the characters allowed between the date and the time.
    """
    pattern = (
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    )
    return when(text.rlike(pattern), concat(text, lit("Z")).try_cast("timestamp"))


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def trading_day(day: Column) -> Column:
    """Roll weekend dates forward to Monday, leaving weekdays unchanged."""
    return when(is_weekend(day), next_day(day, "Mon")).otherwise(day)


def is_market_open(local_ts: Column) -> Column:
    """Return whether an exchange-local timestamp is within regular trading hours, bounds inclusive."""
    time_of_day = substring_index(local_ts.cast("string"), " ", -1)
    return ~is_weekend(local_ts.cast("date")) & time_of_day.between(
        MARKET_OPENS, MARKET_CLOSES
    )
