"""UTC date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def start_day() -> Column:
    """Return the turn's UTC start date, aliased as ``day``."""
    return utc_day("timestamp_start").alias("day")


def trailing_days_window(
    partition_cols: Sequence[str],
    date_col: str,
    start_days_ago: int,
    end_days_ago: int = 0,
) -> WindowSpec:
    """Build a window from ``start_days_ago`` to ``end_days_ago`` calendar days before each row.

    Intended for daily aggregates, where the number of days bounds the size of each partition.
    """
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )
