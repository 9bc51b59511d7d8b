"""Time expressions that don't depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    timestamp_add,
    unix_micros,
)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration for use with `unix_micros`. A SQL interval would be affected by DST."""
    return duration // timedelta(microseconds=1)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time, as a timestamp without time zone."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH))


def to_local_date(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Return the timestamp's calendar date in `time_zone`."""
    return convert_timezone(lit("UTC"), lit(time_zone), to_utc_ntz(timestamp)).cast(
        "date"
    )
