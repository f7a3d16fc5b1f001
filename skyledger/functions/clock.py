"""UTC timestamp arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO-8601 timestamp in extended format.
_DATE_HOUR_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# ISO-8601 basic format, excluding the UTC offset.
_ISO_BASIC_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)"
_ISO_EXTENDED_REPLACEMENT = "$1-$2-$3T$4:$5:$6"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of complete windows of ``duration`` between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def window_start_time(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the window at ``index``."""
    return F.timestamp_micros(index * to_micros(duration))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window of ``duration`` containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def window_end(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned window of ``duration`` containing ``timestamp``."""
    return window_start_time(window_index(timestamp, duration) + 1, duration)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_time(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit`` intervals."""
    return micros_between(start, end) / to_micros(unit)


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Check whether ``end`` is at most ``max_gap`` after ``start``."""
    return micros_between(start, end) <= to_micros(max_gap)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast would also accept year-only and time-only strings, and would interpret strings
    without an offset in the session time zone.
    """
    normalised = (
        F.when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
        .when(
            text.rlike(rf"{_ISO_BASIC_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, _ISO_BASIC_PATTERN, _ISO_EXTENDED_REPLACEMENT),
        )
        .when(
            text.rlike(rf"{_ISO_BASIC_PATTERN}\z"),
            F.regexp_replace(text, _ISO_BASIC_PATTERN, f"{_ISO_EXTENDED_REPLACEMENT}Z"),
        )
    )
    return normalised.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. 2025-03-03T04:05:06.000000+00:00."""

    def format_field(unit: timedelta, period: timedelta, width: int) -> Column:
        value = F.call_function(
            "div",
            F.pmod(F.unix_micros(timestamp), F.lit(to_micros(period))),
            F.lit(to_micros(unit)),
        )
        return F.lpad(value.cast("string"), width, "0")

    time_of_day = F.concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    fraction = format_field(timedelta(microseconds=1), SECOND, 6)
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        time_of_day,
        F.lit("."),
        fraction,
        F.lit("+00:00"),
    )
