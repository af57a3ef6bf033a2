"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole time buckets between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing `timestamp`."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def time_bucket_end(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned time bucket containing `timestamp`."""
    return timestamp_seconds(
        (time_bucket_index(timestamp, bucket_seconds) + 1) * bucket_seconds
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add an exact number of seconds to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of `day` in UTC."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as `HHmmss`."""
    return translate(substring(format_utc_timestamp(timestamp), -8, 8), ":", "")


def parse_date(text: Column | str) -> Column:
    """Parse a date formatted exactly as `dd/MM/yyyy` or `yyyy-MM-dd`; null if invalid."""
    iso_text = regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return when(
        iso_text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), iso_text.try_cast("date")
    )
