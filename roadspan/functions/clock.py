"""Date and time helpers for epoch milliseconds.

Dates, hours and formatted strings are always in UTC, regardless of the Spark session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Maximum skew between event time and arrival time before a radar's clock is considered faulty.
CLOCK_TOLERANCE_MS = 48 * HOUR_MS


def epoch_ms(utc_time: str) -> int:
    """Convert a UTC time string such as ``2025-03-24 08:00:00`` to epoch milliseconds."""
    return round(
        datetime.fromisoformat(utc_time).replace(tzinfo=UTC).timestamp() * SECOND_MS
    )


_VALID_RANGE_MS = (epoch_ms("1900-01-01"), epoch_ms("9999-01-01"))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values return null instead of raising."""
    return F.when(_to_column(ms).between(*_VALID_RANGE_MS), F.timestamp_millis(ms))


def slot_index(ms: Column | str, width_ms: int) -> Column:
    """Return the index of the epoch-aligned slot of ``width_ms`` that contains the time."""
    return F.floor(_to_column(ms) / width_ms)


def slot_start_ms(ms: Column | str, width_ms: int) -> Column:
    """Floor epoch milliseconds to the start of their epoch-aligned slot of ``width_ms``."""
    return slot_index(ms, width_ms) * width_ms


def hour_start(ms: Column | str) -> Column:
    """Return the time truncated to the hour, as a timestamp."""
    return F.timestamp_millis(slot_start_ms(ms, HOUR_MS))


def hour_of_day(ms: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(slot_index(ms, HOUR_MS), F.lit(24)).cast("int")


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(slot_index(ms, DAY_MS).cast("int"))


def iso_weekday(ms: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(ms)) + 1


def is_weekend(ms: Column | str) -> Column:
    """Check whether the time falls on a Saturday or Sunday."""
    return iso_weekday(ms) > 5


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def format_utc(ms: Column | str) -> Column:
    """Format the time as ``yyyy-MM-dd HH:mm:ss``, plus any fractional seconds without trailing zeros."""
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.001' SECOND"
    ) * _to_column(ms)
    return timestamp_ntz.cast("string")


def is_within_clock_tolerance(ms: Column | str, arrival_ts: Column | str) -> Column:
    """Check whether a radar's event time is within ``CLOCK_TOLERANCE_MS`` of the arrival timestamp."""
    arrival_ms = F.unix_millis(arrival_ts)
    return _to_column(ms).between(
        arrival_ms - CLOCK_TOLERANCE_MS, arrival_ms + CLOCK_TOLERANCE_MS
    )


def format_duration(ms: int) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{ms} milliseconds"
