"""UTC date and time functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

_ISO_MINUTES_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS_PATTERN = _ISO_MINUTES_PATTERN + r":\d\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_time(moment: Column, interval: timedelta) -> Column:
    """Round ``moment`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = unix_micros(moment)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of ``moment``."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor(unix_seconds(moment) / 3_600), lit(24))


def utc_text(moment: Column) -> Column:
    """Format ``moment`` as a UTC string, such as ``2025-03-01 07:05:09.250000``."""
    epoch_seconds = unix_seconds(moment)
    return format_string(
        "%s %02d:%02d:%02d.%06d",
        utc_date(moment).cast("string"),
        utc_hour(moment),
        pmod(floor(epoch_seconds / 60), lit(60)),
        pmod(epoch_seconds, lit(60)),
        pmod(unix_micros(moment), lit(1_000_000)),
    )


def read_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""

    def parse_with_seconds(value: Column) -> Column:
        with_offset = when(
            value.rlike(_ISO_SECONDS_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), value
        ).when(value.rlike(_ISO_SECONDS_PATTERN + r"\z"), concat(value, lit("Z")))
        return with_offset.try_cast("timestamp")

    padded = regexp_replace(text, _ISO_MINUTES_PATTERN, "$0:00")
    return coalesce(parse_with_seconds(text), parse_with_seconds(padded))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))
