"""Work-week calendar joins.

Weeks are data (they start Saturdays 19:00 and may be irregular), so a timestamp's week is found by
a point-in-interval join ``begin <= ts < end``. A plain range condition plans as a nested-loop join;
instead the calendar is exploded to the days each week touches and joined on the day, keeping the
range test as a residual. The day table is small and bounded by the calendar's span, so it is
broadcast after a size check and the join is a hash join that never moves the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.text import work_week_label
from waferline.operators.core import broadcast_if_small

BEGIN = "mfg_ww_begin_datetime"
END = "mfg_ww_end_datetime"


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Each week with one row per calendar day it touches (``_day``), plus its label ``ww``."""
    begin, end = F.col(BEGIN), F.col(END)
    days = F.when(end > begin, F.sequence(F.to_date(begin), F.to_date(end))).otherwise(F.array())
    return calendar.select(
        F.col("mfg_ww_seq_no"),
        work_week_label("mfg_year_no", "mfg_ww_no").alias("ww"),
        begin.alias("_ww_begin"),
        end.alias("_ww_end"),
        F.explode(days).alias("_day"),
    )


def join_calendar_range(df: DataFrame, ts_col: str, calendar: DataFrame, keep: tuple[str, ...] = ("ww",)) -> DataFrame:
    """Inner join each row with every week where ``begin <= ts < end``.

    NULL or uncovered times drop out; overlapping weeks repeat the row. ``keep`` names the week
    columns to attach (``ww``, ``mfg_ww_seq_no``).
    """
    days = broadcast_if_small(calendar_days(calendar))
    ts = F.col(ts_col)
    keyed = df.withColumn("_day_key", F.to_date(ts))
    joined = keyed.join(
        days,
        (F.col("_day_key") == days["_day"]) & (days["_ww_begin"] <= ts) & (ts < days["_ww_end"]),
        "inner",
    )
    return joined.select(*[F.col(c) for c in df.columns], *[days[c] for c in keep])


def join_interval_overlap(calendar: DataFrame, bounds: DataFrame, lo: str = "min_update", hi: str = "max_update") -> DataFrame:
    """Weeks overlapping ``[lo, hi]`` inclusive at both ends, from a one-row bounds frame.

    The bounds side is a single aggregate row, so the theta join is a broadcast nested loop over
    the calendar only. NULL bounds give no rows.
    """
    b = F.broadcast(bounds.select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi")))
    cond = (calendar[END] >= b["_lo"]) & (calendar[BEGIN] <= b["_hi"])
    return calendar.join(b, cond, "inner").select(*calendar.columns)
