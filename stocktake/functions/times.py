"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc

SECONDS_PER_MINUTE = 60
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window of length `seconds` that contains `timestamp`."""
    elapsed = timestamp - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("long") / seconds)


def period_start_date(timestamp: Column, unit: str) -> Column:
    """Truncate `timestamp` to the first day of its month, quarter or year."""
    return trunc(timestamp.cast("date"), unit)
