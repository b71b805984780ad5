"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def now_literal() -> Column:
    """Return the current time as a literal, so every table and task retry sees the same value."""
    return F.lit(datetime.now(UTC))


def now_iso_string() -> Column:
    """Return the current time as an ISO-8601 string literal, for JSON summaries."""
    return F.lit(datetime.now(UTC).isoformat())


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the timestamp's UTC ``week`` (a Monday) or ``month``."""
    return F.trunc(to_utc_ntz(timestamp).cast("date"), period)


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, _MICROS_PER_HOUR))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC like ``2025-01-31 08:05:09.000120``, omitting a zero fraction."""
    text = to_utc_ntz(timestamp).cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset, returning null for any other string."""
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp_ltz"))
