"""Time arithmetic on site wall-clock timestamps (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_DAY_EPOCH = "1899-12-30"  # day 0 of spreadsheet serial dates


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, typed ``timestamp_ntz``."""
    return F.lit(value).cast("timestamp_ntz")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes from ``start`` to ``end`` with fractional seconds; negative if end is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)


def minutes_to_close(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end; -1 when the run has no end."""
    return F.coalesce(minutes_between(start, end), F.lit(-1.0))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: the difference of both truncated to
    the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))).cast(
        "bigint"
    )


def hours_in_state(since: Column | str, as_of: dt.datetime, offset_hours: int) -> Column:
    """Hours from ``since`` to the report clock shifted by ``offset_hours``."""
    return hours_between(since, ts_lit(as_of + dt.timedelta(hours=offset_hours)))


def legacy_hours_in_state(since: Column | str, as_of: dt.datetime) -> Column:
    """Whole elapsed days divided by 24, rounded half away from zero to one decimal."""
    days = F.timestamp_diff("DAY", _col(since), ts_lit(as_of))
    return F.round(days.cast("decimal(20,0)") / F.lit(24).cast("decimal(2,0)"), 1).cast("double")


def serial_day(ts: Column | str) -> Column:
    """Days from 1899-12-30 to the timestamp's date."""
    return F.datediff(F.to_date(_col(ts)), F.lit(SERIAL_DAY_EPOCH).cast("date"))


def time_of_day(ts: Column | str) -> Column:
    """Time of day cut to whole seconds, 'HH:mm:ss'."""
    return F.date_format(_col(ts), "HH:mm:ss")
