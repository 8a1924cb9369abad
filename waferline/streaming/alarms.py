"""Structured Streaming jobs over the tool-alarm feed.

All read the feed as it is loaded (``loaded_at`` order) and share the batch jobs' column logic,
so a streamed alarm is parsed exactly like one in the batch report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waferline.config import ALARM_LEVEL
from waferline.functions.text import alarm_code
from waferline.plans.alarms import STORM_GAP_SECONDS, STORM_MIN_ALARMS, parse_tool_alarms, qualifying_tool_alarms
from waferline.streaming.state import state_for_cores

# An alarm counts in its hour only if it was loaded before the hour's end plus this lateness.
ALLOWED_LATENESS_HOURS = 2
# Alarms reach the feed up to 48 hours after they were issued; a storm is final an hour after that.
STORM_LATENESS_HOURS = 49


def tool_alarm_rows(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Qualifying tool alarms of a feed, parsed; no time window and no watermark, so late rows
    pass through and re-deliveries stay repeated. Stateless: each micro-batch is a filter and a
    projection."""
    return parse_tool_alarms(qualifying_tool_alarms(feed), as_of)


def start_tool_alarm_stream(
    feed: DataFrame, sink_path: str, checkpoint: str, as_of: dt.datetime | None = None, available_now: bool = False
) -> StreamingQuery:
    """Append parsed tool alarms to a Parquet table.

    The file sink commits each micro-batch to its log together with the source offsets in the
    checkpoint, so a restarted query neither loses nor repeats rows.
    """
    writer = (
        tool_alarm_rows(feed, as_of)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_alarm_counts(feed: DataFrame, lateness_hours: int = ALLOWED_LATENESS_HOURS) -> DataFrame:
    """Distinct alarms and level-1 alarms per tool and issue hour, each hour emitted once final.

    An alarm counts only if loaded before its hour's end plus ``lateness_hours``; later ones are
    dropped row by row. The watermark runs on the hour start with a delay of one hour plus the
    lateness: since the feed arrives in load order and an alarm is never loaded before it is
    issued, every row that still counts reaches the query before the watermark passes its hour.
    The de-duplication of re-deliveries and the hourly aggregate both keep state only for hours
    above the watermark, so state stays bounded. Rows without an alarm id are not alarms; they
    only move the watermark. They are kept out of the counts by the aggregate itself rather than
    by a filter, since the optimizer would push such a filter below the watermark and the row
    would never move it.
    """
    delay = f"{lateness_hours + 1} hours"
    hour = F.date_trunc("hour", F.col("issue_datetime")).cast("timestamp")
    rows = (
        feed.select(
            "alarm_id",
            "frame_equip_id",
            "flag_level_id",
            hour.alias("window_start"),
            F.col("loaded_at").cast("timestamp").alias("_loaded"),
        )
        .withWatermark("window_start", delay)
        .filter(F.col("_loaded") < F.col("window_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS"))
        .dropDuplicates(["alarm_id", "window_start"])
    )
    is_alarm = F.col("alarm_id").isNotNull()
    counts = rows.groupBy("frame_equip_id", "window_start").agg(
        F.count("alarm_id").alias("alarms"),
        F.sum(F.when(is_alarm & (F.col("flag_level_id") == ALARM_LEVEL), 1).otherwise(0)).cast("bigint")
        .alias("level1_alarms"),
    )
    return counts.filter(F.col("alarms") > 0).select(
        "frame_equip_id",
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "alarms",
        "level1_alarms",
    )


def start_hourly_alarm_stream(
    feed: DataFrame, sink_path: str, checkpoint: str, lateness_hours: int = ALLOWED_LATENESS_HOURS,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each final hour's counts to a Parquet table (append mode: an hour is written once)."""
    writer = (
        hourly_alarm_counts(feed, lateness_hours)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_for_cores(feed.sparkSession):
        return writer.start()


def alarm_storms(
    feed: DataFrame, gap_seconds: int = STORM_GAP_SECONDS, min_alarms: int = STORM_MIN_ALARMS,
    lateness_hours: int = STORM_LATENESS_HOURS,
) -> DataFrame:
    """Alarm storms as in the batch report, each emitted once when no alarm can join it any more.

    State holds the alarm ids and open sessions of the last ``lateness_hours`` only. Rows without a tool
    belong to no storm but move the watermark, so they are left out by the counts and not by a filter, which
    the optimizer would push below the watermark.
    """
    alarms = (
        feed.select("alarm_id", "frame_equip_id", alarm_code("default_text").alias("code"),
                    F.col("issue_datetime").cast("timestamp").alias("issued"))
        .withWatermark("issued", f"{lateness_hours} hours")
        .dropDuplicates(["alarm_id", "issued"])
    )
    storms = alarms.groupBy("frame_equip_id", F.session_window("issued", f"{gap_seconds} seconds")).agg(
        F.min("issued").cast("timestamp_ntz").alias("session_start"),
        F.max("issued").cast("timestamp_ntz").alias("session_end"),
        F.count(F.when(F.col("frame_equip_id").isNotNull(), F.col("alarm_id"))).alias("alarms"),
        F.size(F.collect_set("code")).cast("bigint").alias("codes"),
    )
    return storms.filter(F.col("alarms") >= min_alarms).drop("session_window")


def start_alarm_storm_stream(feed: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each finished alarm storm to a Parquet table."""
    writer = (
        alarm_storms(feed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_for_cores(feed.sparkSession):
        return writer.start()
