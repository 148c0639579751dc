"""Strict date parsing and conversions between UTC and the shop's time zone.

All timestamps are `timestamp_ntz`, and no expression here depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

SHOP_TIMEZONE = "Europe/Berlin"
MICROS_PER_SECOND = 1_000_000

_SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null if invalid."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_local_time(text: Column) -> Column:
    """Parse a local timestamp in strict yyyy-MM-dd HH:mm:ss format; return null if invalid."""
    return F.when(
        matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-ddTHH:mm:ssZ format; return null if invalid."""
    return F.when(
        matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def to_local_time(utc: Column, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_utc(local_time: Column, zone: str = SHOP_TIMEZONE) -> Column:
    """Convert a local timestamp to UTC, resolving ambiguous times (DST overlap) to the earlier instant."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)


def wall_clock_text(utc: Column, zone: str = SHOP_TIMEZONE) -> Column:
    """Format a UTC timestamp as local yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(to_local_time(utc, zone).cast("string"), ".", 1)


def classify_local_time(local_time: Column, zone: str = SHOP_TIMEZONE) -> Column:
    """Classify a local time as 'plain', 'ambiguous' (DST overlap), 'skipped' (DST gap) or 'invalid' (null)."""

    def offset_at(epoch_seconds: Column) -> Column:
        return (
            F.unix_seconds(
                F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
            )
            - epoch_seconds
        )

    local_secs = (local_time - F.expr(_EPOCH)).cast("long")
    old_offset = offset_at(local_secs - _SECONDS_PER_DAY)
    new_offset = offset_at(local_secs + _SECONDS_PER_DAY)
    old_valid = offset_at(local_secs - old_offset) == old_offset
    new_valid = offset_at(local_secs - new_offset) == new_offset
    return (
        F.when(local_time.isNull(), "invalid")
        .when((old_offset == new_offset) | (old_valid != new_valid), "plain")
        .when(old_valid, "ambiguous")
        .otherwise("skipped")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `bucket_seconds` that contains `timestamp`."""
    epoch_micros = (
        seconds_between(F.expr(_EPOCH), timestamp) * MICROS_PER_SECOND
    ).cast("long")
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )
