"""Parsing, formatting and arithmetic for timezone-naive timestamps (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `timestamp_diff` convert via the session time zone, which
shifts wall-clock times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Fast path for the service's usual format: casting it directly is several times faster.
_UTC_TIMESTAMP_PATTERN = r"\A[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"

# ISO 8601 in extended or basic format. The last branch is a catch-all that captures nothing.
_ISO_8601_PATTERN = (
    r"(?s)\A(?:(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d))?"
    r"(?:[.,](?<fraction>\d+))?"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d){0,2})?)?"
    r"|.*)\z"
)
_SQL_TIMESTAMP_TEMPLATE = (
    "${year}-${month}-${day} ${hour}:${minute}:${second}.${fraction}"
)


def time_literal(value: datetime | None) -> Column:
    """Return the wall-clock time of `value` as a `timestamp_ntz` literal."""
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 `text` as `timestamp_ntz`, returning null if it is invalid.

    UTC offsets are dropped rather than applied, and fractions are truncated to microseconds.
    """
    sql_text = F.btrim(
        F.regexp_replace(text, _ISO_8601_PATTERN, _SQL_TIMESTAMP_TEMPLATE), F.lit(" :.")
    )
    normalized = F.replace(sql_text, F.lit(":."), F.lit(":00."))
    return (
        F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp_ntz")
    )


def _format_iso_seconds(timestamp: Column) -> Column:
    return F.overlay(F.substring(timestamp.cast("string"), 1, 19), F.lit("T"), 11)


def iso_seconds(timestamp: Column) -> Column:
    """Format `timestamp` as YYYY-MM-DDTHH:MM:SSZ, as the service expects for time range bounds."""
    return F.concat(_format_iso_seconds(timestamp), F.lit("Z"))


def iso_micros(timestamp: Column) -> Column:
    """Format `timestamp` as YYYY-MM-DDTHH:MM:SS.ffffff."""
    fraction = F.rpad(F.substring(timestamp.cast("string"), 21, 6), 6, "0")
    return F.concat(_format_iso_seconds(timestamp), F.lit("."), fraction)


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as YYYY-MM."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / SECOND


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed, unrounded hours from `start` to `end`."""
    return seconds_between(start, end) / 3600


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from `start` to `end`, clamped at 0; null if either is null."""
    days = F.extract(F.lit("DAY"), end - start)
    return F.when(end < start, 0).otherwise(days)


def hours_to_sign(sent_at: Column, finished_at: Column) -> Column:
    """Return the signed elapsed hours, rounded to two decimals using the double's exact value.

    `round` and `bround` use a double's shortest decimal representation instead, which rounds
    54 seconds (just under 0.015 hours) up to 0.02. Adding zero normalizes -0.0 to 0.0.
    """
    formatted = F.call_function(
        "format_number", hours_between(sent_at, finished_at), F.lit("0.00")
    )
    return formatted.cast("double") + 0.0
