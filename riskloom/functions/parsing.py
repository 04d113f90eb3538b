"""Parsing of time and number text as it arrives in health-record exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally a time after T or a space, optionally Z or a +-HH:MM offset (none means UTC).
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}))?(Z|[+-]\d{2}:\d{2})?\z"
# A plain decimal: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """The UTC instant of a time text, or null when the layout or the calendar date is invalid.

    One regular-expression check validates the layout; the parts are then cut by position (cheaper
    than extracting groups) and parsed with the offset, which rejects impossible dates and times.
    """
    has_clock = (F.length(text) >= 19) & F.substring(text, 11, 1).isin("T", " ")
    clock = F.when(has_clock, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    zone = F.when(has_clock, F.substring(text, 20, 6)).otherwise(F.substring(text, 11, 6))
    zone = F.when(zone == "", F.lit("Z")).otherwise(zone)
    normalized = F.concat(F.substring(text, 1, 10), F.lit(" "), clock, zone)
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def parse_number(text: Column) -> Column:
    """The number in a text trimmed of spaces when it is a plain decimal; NaN, commas and words give null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (floor of elapsed hours / 24), independent of the session zone."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER_DAY))
