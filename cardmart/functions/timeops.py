"""Date cutoffs and time differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_or_after(c, cutoff: dt.date | None) -> Column:
    """True when the timestamp's calendar date is the cutoff or later.

    Written as a comparison with midnight of the cutoff day so that, on a
    stored column, Parquet can skip row groups.  NULL never passes.  A cutoff
    of None keeps every non-NULL timestamp.
    """
    col = _col(c)
    if cutoff is None:
        return col.isNotNull()
    return col >= wall_clock(dt.datetime(cutoff.year, cutoff.month, cutoff.day))


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp_ntz literal of the given wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it (a Python datetime literal would be read as local time).
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _minute_number(c) -> Column:
    """Minutes from 1970-01-01 00:00 to the wall-clock minute of ``c``.

    Built from the calendar date, hour and minute, which Spark reads from a
    timestamp_ntz without any time zone (``timestamp_diff`` on such values
    applies the session zone, and so daylight-saving shifts).
    """
    col = _col(c)
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 24 + F.hour(col)) * 60 + F.minute(col)


def _second_number(c) -> Column:
    """Seconds (with their fraction) from 1970-01-01 to ``c``, zone-free."""
    return (_minute_number(c) * 60).cast("decimal(20,0)") + F.extract(F.lit("SECOND"), _col(c))


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from start to end: both are truncated to the
    minute and subtracted, so 10:00:50 -> 10:01:10 is one minute.  Computed
    on wall-clock minute numbers, so no time zone or daylight-saving change
    enters (``date_trunc`` would turn the value into a zoned timestamp)."""
    return (_minute_number(end) - _minute_number(start)).cast("long")


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero, on wall-clock time."""
    return (_second_number(end) - _second_number(start)).cast("long")


def month_start(c) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
