"""Date and timestamp parsing, formatting and arithmetic, independent of session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    floor,
    hour,
    lit,
    make_dt_interval,
    to_date,
    try_to_date,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_date_pattern(text: Column) -> Column:
    """Check whether ``text`` matches the yyyy-MM-dd pattern, without validating the date."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z")


def parse_date(text: Column, fmt: str = ISO_DATE) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and matches ``fmt`` exactly."""
    if fmt == ISO_DATE:
        return when(text.rlike(rf"\A(?!0000){_DATE_PATTERN}\z"), text.try_cast("date"))
    parsed_date = try_to_date(text, fmt)
    return when(
        year(parsed_date).between(1, 9999) & (format_date(parsed_date, fmt) == text),
        parsed_date,
    )


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null unless it is valid and exactly yyyy-MM-dd HH:mm:ss."""
    matches_format = text.rlike(rf"\A(?!0000){_DATE_PATTERN} {_TIME_PATTERN}\z")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def format_date(date_col: Column, fmt: str = ISO_DATE) -> Column:
    """Format ``date_col`` as a string."""
    return date_format(date_col, fmt)


def shift_days(date_col: Column, days: Column | int) -> Column:
    """Add a positive or negative number of days to ``date_col``."""
    return date_add(date_col, days)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Avoids date_trunc, which converts through the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def to_utc(instant: Column) -> Column:
    """Convert an instant, such as a file modification time, to a ``timestamp_ntz`` in UTC."""
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=instant.cast("decimal(18,6)")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to seconds since the Unix epoch, rounded down."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
