"""UTC date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

# Envelope timestamps use the format yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days from 1970-01-01 to a timestamp."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def parse_wall_time(text: Column) -> Column:
    """Parse an envelope timestamp as UTC, returning null if it is malformed or not a valid time."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
