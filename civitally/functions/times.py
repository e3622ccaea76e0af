"""Expressions for dates and timezone-naive (wall-clock) timestamps.

Request timestamps have no time zone. Spark's ``to_timestamp``, ``date_format``, ``date_trunc``
and ``timestamp_diff`` convert through the session time zone, which shifts timestamps that fall
in the daylight saving gap. The functions in this module avoid that conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    expr,
    floor,
    lit,
    localtimestamp,
    month,
    octet_length,
    regexp_extract,
    struct,
    substring_index,
    to_csv,
    trunc,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Timestamp format used in the raw table.
US_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_US_TIME = r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:1[0-2]|0?[1-9]):\d\d:\d\d [AaPp][Mm]\z"
_PADDED_LENGTH = len("03/09/2024 08:05:00 PM")
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_ISO_UP_TO_SECONDS = r"\A.{10}(?:.\d\d:\d\d(?::\d\d)?)?"


def try_us_timestamp(text: Column) -> Column:
    """Parse text like ``3/9/2024 8:05:00 PM``, zero-padded or not, as ``timestamp_ntz``."""
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit("M/d/yyyy h:mm:ss aX"))
    parsed = when(
        octet_length(text) == _PADDED_LENGTH, _parse_padded_us_timestamp(text)
    ).otherwise(from_epoch_seconds(unix_seconds(utc_timestamp)))
    return when(text.rlike(_US_TIME), parsed)


def _parse_padded_us_timestamp(text: Column) -> Column:
    """Parse the common zero-padded format by position, three times as fast as by pattern."""

    def byte_substr(start: int, length: int) -> Column:
        return text.cast("binary").substr(start, length).cast("string")

    iso_text = concat(
        concat_ws("-", byte_substr(7, 4), byte_substr(1, 2), byte_substr(4, 2)),
        byte_substr(11, 9),
    )
    is_pm = byte_substr(21, 1).isin("P", "p").cast("int")
    is_hour_12 = (byte_substr(12, 2) == "12").cast("int")
    hour_offset = ((is_pm - is_hour_12) * 12).cast("interval hour")
    return iso_text.try_cast("timestamp_ntz") + hour_offset


def try_us_date(text: Column) -> Column:
    """Parse a US-format timestamp to a date; null if the time component is missing."""
    return try_us_timestamp(text).cast("date")


def us_date_variants(day: dt.date) -> set[str]:
    """Return all US-format strings for the date, with and without zero-padding."""
    widths = (1, 2)
    return {
        f"{day.month:0{m}}/{day.day:0{d}}/{day.year:04}" for m in widths for d in widths
    }


def try_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp as local time, ignoring fractional seconds and UTC offset."""
    local_text = regexp_extract(text, _ISO_UP_TO_SECONDS, 0)
    return when(text.rlike(_ISO_TIME), local_text.try_cast("timestamp_ntz"))


def iso_to_us_text(text: Column) -> Column:
    """Convert an ISO timestamp to the raw table's format; empty string if null or invalid."""
    # The CSV writer is Spark's only formatter that ignores the session time zone. It fails on an
    # all-null row, hence the filler field.
    row = struct(try_iso_timestamp(text).alias("moment"), lit(0).alias("filler"))
    return substring_index(to_csv(row, {"timestampNTZFormat": US_TIME_FORMAT}), ",", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock difference in whole seconds."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock difference in hours, with sub-second precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / HOUR_SECONDS


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole wall-clock seconds since 1970-01-01."""
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds since 1970-01-01 to a ``timestamp_ntz``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def time_slot(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window of ``window_seconds`` containing the timestamp."""
    return floor(epoch_seconds(timestamp) / window_seconds)


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime without time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def run_timestamp(as_of: dt.datetime | None = None) -> Column:
    """Return the timestamp for a run's output: ``as_of`` if given, else the query start time."""
    return localtimestamp() if as_of is None else timestamp_ntz_literal(as_of)


def add_days(day: Column, days: Column | int) -> Column:
    """Add ``days`` to a date; negative values subtract."""
    return date_add(day, days)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def month_number(day: Column) -> Column:
    """Return the month, from 1 (January) to 12 (December)."""
    return month(day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def midnight(day: Column) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")
