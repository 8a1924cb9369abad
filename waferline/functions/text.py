"""Text column expressions: labels, markup cleanup, prefixes and alarm text fields.

All are built-in Spark expressions, so they run inside whole-stage code generation.
Positions are 1-based, as in SQL; ``F.locate`` gives 0 when the text is not found.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.config import ALARM_CATEGORIES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def work_week_label(year: Column | str, week: Column | str) -> Column:
    """Year followed by the two-digit week: 2026 week 3 gives '202603'."""
    return F.concat(_col(year).cast("string"), F.lpad(_col(week).cast("string"), 2, "0"))


def clean_markup(text: Column | str) -> Column:
    """Every '&nbsp;' becomes a blank, then every '<br>' becomes '; ' (exact, case-sensitive)."""
    return F.replace(F.replace(_col(text), F.lit("&nbsp;"), F.lit(" ")), F.lit("<br>"), F.lit("; "))


def strip_site_prefix(text: Column | str) -> Column:
    """Text after the first blank with leading blanks removed; the whole text if it has no blank."""
    t = _col(text)
    blank = F.locate(" ", t)
    return F.when(blank > 0, F.ltrim(t.substr(blank + 1, F.length(t)))).otherwise(t)


def slice_between(text: Column, start: Column, length: Column, *markers: Column) -> Column:
    """``length`` characters of ``text`` from ``start``; NULL when a marker position is 0 or the
    length is negative. A slice running past the end is cut short."""
    ok = length >= 0
    for m in markers:
        ok = ok & (m > 0)
    return F.when(ok, text.substr(start, length))


def alarm_code(default_text: Column | str) -> Column:
    """Characters 1-7 of the alarm's default text, such as 'IS012-2'."""
    return _col(default_text).substr(1, 7)


def alarm_step_name(details: Column | str) -> Column:
    """From 11 characters past 'Step Name' through 2 characters before the first '*'."""
    d = _col(details)
    step = F.locate("Step Name", d)
    star = F.locate("*", d)
    return slice_between(d, step + 11, star - step - 12, step, star)


def alarm_lot_id(details: Column | str) -> Column:
    """11 characters starting 8 past 'Lot ID'."""
    d = _col(details)
    lot = F.locate("Lot ID", d)
    return slice_between(d, lot + 8, F.lit(11), lot)


def _marker_slice(details: Column, marker: str) -> Column:
    pos = F.locate(marker, details)
    return slice_between(details, pos + 10, F.lit(7), pos)


def alarm_wafer_id(code: Column | str, details: Column | str) -> Column:
    """7 characters starting 10 past the wafer marker: 'Wafer ID' for IS012-2, 'wafer_id' for
    IS012-3; NULL for other codes."""
    c, d = _col(code), _col(details)
    return F.when(c == "IS012-2", _marker_slice(d, "Wafer ID")).when(c == "IS012-3", _marker_slice(d, "wafer_id"))


def alarm_eti_state(details: Column | str) -> Column:
    """Characters from 11 up to, not including, the first ';'."""
    d = _col(details)
    semi = F.locate(";", d)
    return slice_between(d, F.lit(11), semi - 11, semi)


def alarm_category(code: Column | str) -> Column:
    """Category of the three tool-alarm codes; NULL for any other code."""
    c = _col(code)
    expr = None
    for value, label in ALARM_CATEGORIES:
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr
