"""Timestamp parsing and formatting without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# yyyy-MM-dd, optionally followed by a space or T and HH:mm, HH:mm:ss or
# HH:mm:ss with 1 to 6 fraction digits.  Calendar validity is checked by the
# cast that follows.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


# yyyy-MM-dd HH:mm:ss and nothing else.
WHOLE_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(c: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Text to ``timestamp_ntz``; null when null, not of the ``pattern``, or not a valid timestamp."""
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def is_bad_timestamp(c: Column) -> Column:
    """True for a non-null text that does not parse as a timestamp."""
    return c.isNotNull() & parse_timestamp(c).isNull()


def iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when the microseconds are non-zero."""
    # The text of a timestamp without zone is its wall clock, whatever the session's zone.
    text = ts.cast("timestamp_ntz").cast("string")
    whole = F.concat_ws("T", F.substring(text, 1, 10), F.substring(text, 12, 8))
    return F.when(ts.isNull(), None).when(F.length(text) <= 19, whole).otherwise(
        F.concat(whole, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one ``timestamp_ntz`` to another."""
    return (end - start).cast("interval second").cast("bigint")


def month_number(ts: Column) -> Column:
    """Calendar months counted through, so that neighbouring months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_start(number: Column) -> Column:
    """The first day of the month with this number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")


def parse_iso_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with up to six fraction digits as a time without zone; else null."""
    return F.when(text.rlike(_ISO), text.try_cast("timestamp_ntz"))
