"""Helpers for wall-clock (TIMESTAMP_NTZ) timestamps.

`date_format`, `date_trunc` and `timestampdiff` convert a TIMESTAMP_NTZ through the session time
zone, which shifts values in a daylight-saving gap. This module never applies them to that type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    overlay,
    substring,
    unix_seconds,
    when,
    year,
)

from tripmill.functions.numbers import sanitize_decimal_text
from tripmill.functions.records import NUMBER_MARKER, is_quoted, unquote

MICROS_PER_SECOND = 1_000_000

# Epoch microseconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.999999.
_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)
_QUOTED_EPOCH_PATTERN = rf'\A"(?:\d+|{NUMBER_MARKER}[-+.\deE]+)"\z'
_QUOTED_TIME_PATTERN = r'\A"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"\z'


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert an integer Unix epoch to a timestamp, inferring the unit from its magnitude.

    The unit is nanoseconds from 1e17, microseconds from 1e14, milliseconds from 1e11 and seconds
    below that. Results outside the years 1 to 9999 are null.
    """
    magnitude = F.abs(epoch)
    micros = (
        when(magnitude < 10**11, epoch.cast("long") * MICROS_PER_SECOND)
        .when(magnitude < 10**14, epoch.cast("long") * 1000)
        .when(magnitude < 10**17, epoch.cast("long"))
        .otherwise(floor(epoch / 1000).try_cast("long"))
    )
    elapsed = expr("INTERVAL 1 MICROSECOND") * when(
        micros.between(*_MICROS_RANGE), micros
    )
    return expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed


def token_to_epoch(token: Column) -> Column:
    """Parse a JSON number or a string of digits as an integer epoch; null for any other token."""
    digits = when(~is_quoted(token), token).when(
        token.rlike(_QUOTED_EPOCH_PATTERN), sanitize_decimal_text(token)
    )
    return digits.try_cast("decimal(21,0)")


def parse_timestamp(token: Column, epoch: Column | None = None) -> Column:
    """Parse a token containing an epoch in any unit or `YYYY-MM-DD HH:MM:SS[.f]`; null otherwise.

    Pass a precomputed `token_to_epoch(token)` column as `epoch` to parse the digits only once.
    """
    epoch = token_to_epoch(token) if epoch is None else epoch
    from_string = unquote(token).try_cast("timestamp_ntz")
    return when(epoch.isNotNull(), epoch_to_timestamp(epoch)).when(
        token.rlike(_QUOTED_TIME_PATTERN), from_string
    )


def _interval_since_year_one(timestamp: Column) -> Column:
    # The interval is never negative, so truncation always rounds down.
    return timestamp - expr("TIMESTAMP_NTZ '0001-01-01'")


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the whole seconds from 0001-01-01 to a wall-clock timestamp."""
    return _interval_since_year_one(timestamp).cast("long")


def wall_clock_micros(timestamp: Column) -> Column:
    """Return the microseconds from 0001-01-01 to a wall-clock timestamp."""
    return (
        _interval_since_year_one(timestamp).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, each truncated to the second; negative if `end` is earlier."""
    seconds = wall_clock_seconds(end) - wall_clock_seconds(start)
    return (seconds.cast("decimal(12,0)") / 60).cast("decimal(18,6)")


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes`, which must divide a day evenly."""
    bucket_index = floor(wall_clock_seconds(timestamp) / (60 * minutes))
    return (
        expr("TIMESTAMP_NTZ '0001-01-01'")
        + expr(f"INTERVAL {minutes} MINUTES") * bucket_index
    )


def format_timestamp(timestamp: Column) -> Column:
    """Write a time with all six fraction digits, as in `2025-01-15 08:30:00.000000`."""
    return overlay(lit("0000-00-00 00:00:00.000000"), timestamp.cast("string"), 1)


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def date_key(timestamp: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    day = timestamp.cast("date")
    return (year(day) * 10_000 + month(day) * 100 + F.day(day)).cast("long")


def time_key(timestamp: Column) -> Column:
    """Return the time of day as an HHMM integer key."""
    return (hour(timestamp) * 100 + minute(timestamp)).cast("long")
