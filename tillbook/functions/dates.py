"""Parse and format dates and timestamps independently of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, timestamp_add, unix_micros, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\+00:00"


def as_date(day: date | str) -> date:
    """Parse a processing date strictly as yyyy-MM-dd, since it selects partitions to overwrite."""
    try:
        parsed = date.fromisoformat(str(day))
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != str(day):
        raise ValueError(f"not a date written yyyy-MM-dd: {day!r}")
    return parsed


def today_utc() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this is also correct for dates before 1582."""
    return lit(day.isoformat()).cast("date")


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a valid ISO-8601 timestamp ending in +00:00, returning null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{_UTC_TIME_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def instant_text(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC with microsecond precision."""
    return date_format(
        to_utc_timestamp_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
