"""Parsing and bucketing of times. The session's zone must be UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

CALENDAR_TIMEZONE = "America/New_York"
_STANDARD_TIME_OFFSET = timedelta(hours=5)

# Time labels of events without a time of day, and the time at which they are placed.
UNTIMED_LABELS = ("", "All Day", "Tentative", "Day 1", "Day 2")
DEFAULT_EVENT_TIME = "12:00am"

_EVENT_DATE_PATTERN = r"^[A-Za-z]{3} +[0-9]{1,2}, +[0-9]{4} *\z"
_EVENT_TIME_PATTERN = r"^ *(0?[1-9]|1[0-2]):[0-5]?[0-9][AaPp][Mm]\z"
_BAR_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"


def is_untimed(label: Column) -> Column:
    """Whether a time label names no time of day."""
    return label.isNull() | label.isin(*UNTIMED_LABELS)


def parse_event_time(date: Column, label: Column) -> Column:
    """The wall-clock time of ``Jan 5, 2024`` and ``8:30am``; null if either is unreadable."""
    time = F.when(is_untimed(label), DEFAULT_EVENT_TIME).otherwise(label)
    text = F.regexp_replace(F.concat_ws(" ", date, time), " {2,}", " ")
    readable = date.rlike(_EVENT_DATE_PATTERN) & time.rlike(_EVENT_TIME_PATTERN)
    return F.when(readable, F.try_to_timestamp(text, F.lit("MMM d, yyyy h:ma")))


def eastern_to_utc(wall_time: Column) -> Column:
    """The instant of a US Eastern wall time. Skipped and repeated hours are standard time."""
    standard = wall_time + F.lit(_STANDARD_TIME_OFFSET)
    fits = F.from_utc_timestamp(standard, CALENDAR_TIMEZONE) == wall_time
    return F.when(fits, standard).otherwise(
        F.to_utc_timestamp(wall_time, CALENDAR_TIMEZONE)
    )


def to_utc_instant(text: Column, *, fractional_seconds: bool = False) -> Column:
    """The instant of a price file's time, which is UTC unless it has an offset; else null."""
    pattern = rf"^{_BAR_TIME_PATTERN}{_FRACTIONAL_SECONDS_PATTERN if fractional_seconds else ''}{_UTC_OFFSET_PATTERN}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def period_number(time: Column | str, length: timedelta) -> Column:
    """The number of whole periods of ``length`` between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / length.total_seconds())


def period_start(number: Column, length: timedelta) -> Column:
    """The first instant of a numbered period."""
    return F.timestamp_seconds(number * int(length.total_seconds()))


def micros_since_period_start(time: Column | str, length: timedelta) -> Column:
    """The microseconds from the start of its period to ``time``."""
    return F.pmod(F.unix_micros(time), F.lit(length // timedelta(microseconds=1)))


def is_on_the_hour(time: Column | str) -> Column:
    """Whether ``time`` is exactly the start of an hour."""
    return micros_since_period_start(time, HOUR) == 0


def format_month(time: Column | str) -> Column:
    """The month as ``yyyy-MM``, whose text order is its time order."""
    return F.date_format(time, "yyyy-MM")


def format_year(time: Column | str) -> Column:
    """The year as text."""
    return F.year(time).cast("string")


def format_partition_month() -> Column:
    """The ``year`` and ``month`` folder values as ``yyyy-MM``."""
    return F.concat_ws("-", "year", "month")
