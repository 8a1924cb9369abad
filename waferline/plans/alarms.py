"""Tool-alarm reports: field parsing, the trailing-hour report, daily summaries, storms, links to
observations and the workstation map.

Rows of one ``alarm_id`` are identical re-deliveries, so counts of alarms are counts of distinct
ids. Where a report counts alarms, re-deliveries are first folded into one row per id together
with their number of copies; later aggregates then only sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.config import ALARM_AREA, ALARM_CATEGORIES, ALARM_LEVEL, ReportConfig
from waferline.functions import text as X
from waferline.functions import timecalc as TC
from waferline.operators.core import repeat_rows
from waferline.operators.ordered import along_time, sessionize
from waferline.plans import workflow as W
from waferline.plans.event_store import on_days

Tbl = Mapping[str, DataFrame]

ALARM_COLUMNS = (
    "alarm_id", "ws_group_name", "frame_equip_id", "mfg_area_id", "flag_level_id", "default_text",
    "issue_details", "issue_datetime", "loaded_at",
)
TOOL_ALARM_COLUMNS = (
    "ws_group_name", "frame_equip_id", "step_name", "lot_id", "wafer_id", "eti_state", "alarm_category",
    "minutes_since_alarm_detected",
)


def alarm_trailing_hour(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Alarms issued in the hour before ``as_of``: ``as_of - 1 h < issue_datetime <= as_of``.

    Where the feed is stored by day, only the days of that hour are read."""
    lo = TC.ts_lit(cfg.as_of - dt.timedelta(hours=cfg.alarm_hours))
    hi = TC.ts_lit(cfg.as_of)
    a = on_days(t["alarm_history"], cfg.as_of - dt.timedelta(hours=cfg.alarm_hours), cfg.as_of)
    return a.filter((F.col("issue_datetime") > lo) & (F.col("issue_datetime") <= hi)).select(*ALARM_COLUMNS)


def qualifying_tool_alarms(alarms: DataFrame) -> DataFrame:
    """Level-1 alarms of the three tool-alarm codes in diffusion areas (case-sensitive, blanks kept)."""
    codes = [code for code, _ in ALARM_CATEGORIES]
    return alarms.filter(
        (F.col("flag_level_id") == ALARM_LEVEL)
        & X.alarm_code("default_text").isin(codes)
        & F.col("mfg_area_id").like(ALARM_AREA)
    )


def parse_tool_alarms(alarms: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Step, lot, wafer and state fields, category and age of each alarm row."""
    code = X.alarm_code("default_text")
    age = (
        TC.minute_boundaries("issue_datetime", TC.ts_lit(as_of))
        if as_of is not None
        else TC.minute_boundaries("issue_datetime", F.current_timestamp().cast("timestamp_ntz"))
    )
    return alarms.select(
        "ws_group_name",
        "frame_equip_id",
        X.alarm_step_name("issue_details").alias("step_name"),
        X.alarm_lot_id("issue_details").alias("lot_id"),
        X.alarm_wafer_id(code, "issue_details").alias("wafer_id"),
        X.alarm_eti_state("issue_details").alias("eti_state"),
        X.alarm_category(code).alias("alarm_category"),
        age.alias("minutes_since_alarm_detected"),
    )


def tool_alarms(t: Tbl, cfg: ReportConfig) -> DataFrame:
    """Level-1 diffusion tool alarms of the past hour, parsed and aged. A narrow plan: scan,
    filter, project; no shuffle."""
    return parse_tool_alarms(qualifying_tool_alarms(alarm_trailing_hour(t, cfg)), cfg.as_of)


def alarm_fields(t: Tbl) -> DataFrame:
    """Parsed fields and category of every alarm row, whatever its level, area or time."""
    a = t["alarm_history"]
    code = X.alarm_code("default_text")
    return a.select(
        "alarm_id",
        code.alias("alarm_code"),
        X.alarm_step_name("issue_details").alias("step_name"),
        X.alarm_lot_id("issue_details").alias("lot_id"),
        X.alarm_wafer_id(code, "issue_details").alias("wafer_id"),
        X.alarm_eti_state("issue_details").alias("eti_state"),
        X.alarm_category(code).alias("alarm_category"),
    )


def distinct_alarms(t: Tbl, *cols) -> DataFrame:
    """One row per alarm id with the requested columns (copies are identical) and ``copies``."""
    a = t["alarm_history"]
    return a.groupBy("alarm_id", *cols).agg(F.count(F.lit(1)).alias("copies"))


def alarm_daily_summary(t: Tbl) -> DataFrame:
    """Per issue day, tool and code: distinct alarms, late ones (loaded over an hour after issue)
    and re-delivered copies."""
    late = (F.timestamp_diff("MICROSECOND", F.col("issue_datetime"), F.col("loaded_at")) > 3_600_000_000).alias("late")
    a = t["alarm_history"].select(
        "alarm_id",
        F.to_date("issue_datetime").alias("day"),
        "frame_equip_id",
        X.alarm_code("default_text").alias("alarm_code"),
        late,
    )
    once = a.groupBy("alarm_id", "day", "frame_equip_id", "alarm_code", "late").agg(F.count(F.lit(1)).alias("copies"))
    return once.groupBy("day", "frame_equip_id", "alarm_code").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_alarms"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
    )


def alarm_top_tools(t: Tbl, top: int = 20) -> DataFrame:
    """Top tools per issue day by distinct alarms, ranked by count then tool id.

    Counts are exact: one partial aggregate folds copies, a second counts per (day, tool); the
    ranking window then sees one row per tool and day only."""
    once = distinct_alarms(t, F.to_date("issue_datetime").alias("day"), "frame_equip_id").filter(
        F.col("frame_equip_id").isNotNull()
    )
    per_tool = once.groupBy("day", "frame_equip_id").agg(F.count(F.lit(1)).alias("est_alarms"))
    w = Window.partitionBy("day").orderBy(F.desc("est_alarms"), F.asc("frame_equip_id"))
    ranked = per_tool.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "frame_equip_id", "est_alarms")


def alarm_distinct_lots(t: Tbl) -> DataFrame:
    """Distinct lots each tool alarmed on per issue day (exact distinct count)."""
    a = t["alarm_history"].select(
        F.to_date("issue_datetime").alias("day"), "frame_equip_id", X.alarm_lot_id("issue_details").alias("lot_id")
    )
    a = a.filter(F.col("lot_id").isNotNull())
    return a.groupBy("day", "frame_equip_id").agg(F.countDistinct("lot_id").alias("est_lots"))


STORM_GAP_SECONDS = 600
STORM_MIN_ALARMS = 5


def alarm_storm_sessions(t: Tbl, gap_seconds: int = STORM_GAP_SECONDS, min_alarms: int = STORM_MIN_ALARMS) -> DataFrame:
    """Bursts of at least ``min_alarms`` alarms on one tool, each within ``gap_seconds`` of the
    previous one (exactly the gap still joins)."""
    once = distinct_alarms(t, "frame_equip_id", "issue_datetime", X.alarm_code("default_text").alias("code"))
    once = once.filter(F.col("frame_equip_id").isNotNull())
    s = sessionize(once, "frame_equip_id", "issue_datetime", "alarm_id", gap_seconds, "code")
    s = s.filter(F.col("rows") >= min_alarms)
    return s.select(
        "frame_equip_id",
        "session_start",
        "session_end",
        F.col("rows").cast("bigint").alias("alarms"),
        F.size("tags").cast("bigint").alias("codes"),
    )


def alarm_observation_link(t: Tbl, hours: int = 24) -> DataFrame:
    """Alarms on a run's process tool in the ``hours`` before the run started.

    The tool's alarms are counted along time, and each run reads the count at both ends of its hours, so runs
    and alarms of a noisy tool are never paired.
    """
    tools = t["spc_sample"].filter(F.col("exval_07").isNotNull()).select("instance_id", F.col("exval_07").alias("tool"))
    runs = W.observation_runs(t).select("instance_id", "start_").join(tools.distinct(), "instance_id")
    none = F.lit(0).cast("bigint")
    # Alarms at either end count: at one time, the first end comes before the alarms and the last one after.
    ends = [
        runs.select("instance_id", "tool", at.alias("at"), F.lit(place).alias("place"), none.alias("alarms"),
                    none.alias("level1"), F.lit(None).cast("timestamp_ntz").alias("issued"))
        for place, at in ((0, F.col("start_") - F.expr(f"INTERVAL {hours} HOURS")), (2, F.col("start_")))
    ]
    once = distinct_alarms(t, "frame_equip_id", "issue_datetime", "flag_level_id").select(
        F.lit(None).cast("bigint").alias("instance_id"),
        F.col("frame_equip_id").alias("tool"),
        F.col("issue_datetime").alias("at"),
        F.lit(1).alias("place"),
        F.lit(1).cast("bigint").alias("alarms"),
        F.when(F.col("flag_level_id") == ALARM_LEVEL, 1).otherwise(0).cast("bigint").alias("level1"),
        F.col("issue_datetime").alias("issued"),
    )
    events = once.filter(F.col("tool").isNotNull()).unionByName(ends[0]).unionByName(ends[1])
    seen = along_time(events, ["tool"], ["at", "place"], total=["alarms", "level1"], greatest=["issued"])
    found = seen.filter(F.col("place") != 1).groupBy("instance_id", F.col("tool").alias("process_tool_name")).agg(
        (F.max("total_alarms") - F.min("total_alarms")).alias("alarms"),
        (F.max("total_level1") - F.min("total_level1")).alias("level1_alarms"),
        F.max("greatest_issued").alias("last_alarm"),
    )
    return found.filter(F.col("alarms") > 0)


def workstation_alarm_map(combined: DataFrame, t: Tbl) -> DataFrame:
    """Workstation group and tool of every alarm row, once per combined-report row with the same
    tool and area, and at least once.

    The combined side only decides how often an alarm repeats, so it is reduced to a count per
    (tool, area) and the alarm rows are repeated after a many-to-one join. The counts are small
    (one row per tool and area of the combined report); AQE broadcasts them at run time when
    their measured size allows, else the join stays a sort-merge join."""
    counts = combined.groupBy(F.col("process_tool_name").alias("_tool"), F.col("area").alias("_area")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    a = t["alarm_history"].select("ws_group_name", "frame_equip_id", "mfg_area_id")
    cond = (a["frame_equip_id"] == counts["_tool"]) & (a["mfg_area_id"] == counts["_area"])
    out = repeat_rows(a.join(counts, cond, "left").drop("_tool", "_area"), "_n")
    return out.select(F.col("ws_group_name").alias("workstation"), "frame_equip_id")
