"""Date and time expressions in UTC.

Spark's built-in datetime functions use the session time zone. These work from epoch seconds, so
report results do not depend on the session configuration.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or Sunday."""
    return weekday(date(timestamp)) >= 5


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    date_str = date_col.cast("string")
    return left(date_str, length(date_str) - len("-dd"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)
