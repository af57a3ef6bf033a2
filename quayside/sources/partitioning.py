"""Table partitioning schemes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc

from quayside.functions.times import HOUR, time_bucket_index, utc_date


class Partitioning(NamedTuple):
    """A partition column and the expression that derives its value from each row."""

    name: str
    sql_type: str
    value: Column


def by_day(name: str, timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of `timestamp_col`."""
    return Partitioning(name, "date", utc_date(timestamp_col))


def by_hour(name: str, timestamp_col: str) -> Partitioning:
    """Partition by the hour of `timestamp_col`, expressed as hours since the epoch."""
    return Partitioning(name, "bigint", time_bucket_index(timestamp_col, HOUR))


def by_window_date() -> Partitioning:
    """Partition by the date of `window_end`, a `yyyy-MM-dd HH:mm:ss` string column."""
    return Partitioning("window_date", "date", col("window_end").cast("date"))


def by_week(timestamp_col: str) -> Partitioning:
    """Partition by the UTC week of `timestamp_col`, using Monday's date as the partition value."""
    return Partitioning("week", "date", trunc(utc_date(timestamp_col), "week"))


def by_order_month() -> Partitioning:
    """Partition by the month of `order_date`, with a separate partition for null dates."""
    return Partitioning("order_month", "date", trunc("order_date", "month"))
