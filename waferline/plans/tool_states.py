"""Reports over the log of equipment state changes.

A stay is the time a tool spent in one state, from its begin up to its end. Stays that don't end after their
begin are left out. Ids and states are compared without trailing blanks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.config import ReportConfig
from waferline.functions import timecalc as TC
from waferline.functions.classify import recode_state
from waferline.operators.calendar import calendar_days, join_calendar_range
from waferline.operators.core import broadcast_if_small
from waferline.operators.ordered import along_time
from waferline.plans import workflow as W
from waferline.plans.alarms import alarm_storm_sessions

Tbl = Mapping[str, DataFrame]

PRODUCTIVE = "PRODUCTIVE"
FAILED = "UNSCHEDULED_DOWNTIME"
OPEN_END = dt.datetime(9999, 12, 31)
HOUR = 3_600_000_000.0  # microseconds


def stays(t: Tbl, open_until: dt.datetime) -> DataFrame:
    """Tool, state, begin and end of every stay; those that still last end at ``open_until``."""
    return t["equipment_state_history"].select(
        F.rtrim("equip_id").alias("equip_id"),
        F.rtrim("semi_state_id").alias("state"),
        F.col("state_begin_datetime").alias("begin"),
        F.coalesce("state_end_datetime", TC.ts_lit(open_until)).alias("end"),
    ).filter(F.col("begin") < F.col("end"))


def tool_reliability(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Failures of each tool, and its mean times between failures and to repair.

    Unscheduled stays that overlap or touch are one failure, and time that several stays cover counts once.
    """
    rows = along_time(stays(t, cfg.as_of), ["equip_id", "state"], ["begin", "end"], greatest=["end"])
    reached = F.col("greatest_end")
    added = F.greatest(F.timestamp_diff("MICROSECOND", F.greatest("begin", reached), F.col("end")), F.lit(0))
    failed = F.col("state") == FAILED
    totals = rows.groupBy("equip_id").agg(
        F.count(F.when(failed & (reached.isNull() | (F.col("begin") > reached)), 1)).alias("failures"),
        (F.sum(F.when(failed, added).otherwise(0)) / HOUR).alias("down_hours"),
        (F.sum(F.when(F.col("state") == PRODUCTIVE, added).otherwise(0)) / HOUR).alias("productive_hours"),
    )
    any_failure = F.col("failures") > 0
    return totals.withColumns({
        "mtbf_hours": F.when(any_failure, F.col("productive_hours") / F.col("failures")),
        "mttr_hours": F.when(any_failure, F.col("down_hours") / F.col("failures")),
    })


def _observed_states(t: Tbl, times: DataFrame) -> DataFrame:
    """Each observation started on a tool, with every state the tool was in then."""
    tools = t["spc_sample"].select("instance_id", F.rtrim("exval_07").alias("equip_id")).distinct()
    runs = W.observation_runs(t).select("instance_id", F.col("start_").alias("begin")).join(tools, "instance_id")
    asked = runs.join(times.select("equip_id", "state").distinct(), "equip_id")
    events = times.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    seen = along_time(events, ["equip_id", "state"], ["begin", "asked"], greatest=["end"])
    return seen.filter(F.col("asked") & (F.col("greatest_end") > F.col("begin")))


def tool_downtime_weeks(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Hours of each tool in each state per work week, and the observations raised on it meanwhile."""
    times = stays(t, cfg.as_of).withColumn("state", recode_state("state"))
    weeks = broadcast_if_small(calendar_days(t["mfg_week"]))
    days = times.withColumn("day", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))))
    # A stay and a week meet on the first day that both touch, so each part is found once.
    parts = days.join(
        weeks,
        (F.col("day") == F.col("_day"))
        & (F.col("day") == F.greatest(F.to_date("begin"), F.to_date("_ww_begin")))
        & (F.col("begin") < F.col("_ww_end"))
        & (F.col("_ww_begin") < F.col("end")),
    )
    key = ["equip_id", "mfg_ww_seq_no", "state"]
    length = F.timestamp_diff("MICROSECOND", F.greatest("begin", "_ww_begin"), F.least("end", "_ww_end"))
    runs = join_calendar_range(_observed_states(t, times), "begin", t["mfg_week"], ("mfg_ww_seq_no",))
    counted = runs.select(*key, "instance_id").distinct().select(*key, F.lit(0).cast("bigint").alias("length"), F.lit(1).alias("run"))
    return parts.select(*key, length.alias("length"), F.lit(0).alias("run")).unionByName(counted).groupBy(*key).agg(
        (F.sum("length") / HOUR).alias("hours"), F.sum("run").alias("observations")
    )


def alarm_storm_recovery(t: Tbl) -> DataFrame:
    """Each alarm storm with the first moment from its last alarm on at which the tool was productive."""
    storms = alarm_storm_sessions(t).drop("codes")
    up = stays(t, OPEN_END).filter(F.col("state") == PRODUCTIVE)
    events = up.select("equip_id", F.col("begin").alias("at"), "begin", "end").unionByName(
        storms.select("*", F.rtrim("frame_equip_id").alias("equip_id"), F.col("session_end").alias("at")), allowMissingColumns=True
    ).withColumn("storm", F.col("session_end").isNotNull())
    seen = along_time(events, ["equip_id"], ["at", "storm"], greatest=["end"], least=["begin"]).filter("storm")
    recovered = F.when(F.col("greatest_end") > F.col("session_end"), F.col("session_end")).otherwise(F.col("least_begin"))
    return seen.select(*storms.columns, recovered.alias("recovered_at")).withColumn(
        "minutes_to_recovery", TC.minutes_between("session_start", "recovered_at")
    )
